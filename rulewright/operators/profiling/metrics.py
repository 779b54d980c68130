"""The metric registry.

A metric is a SQL aggregate over the distinct values of a column. It can reference

    n        the number of occurrences of the value
    present  false if the value is missing
    number, text, time, flag
             the value in a numeric, string, datetime or boolean column, respectively; otherwise null

For example, `Metric("zero_share", "numeric", share_of("number = 0"))` defines a new metric.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Flag, auto

from rulewright.functions import moments
from rulewright.functions.moments import count_where
from rulewright.functions.sql import contains_match, matches_fully

# Metrics in this group apply to columns of every type.
BASE_GROUP = "base"

# Placeholder strings for missing values, matched case-insensitively.
PLACEHOLDERS = ("NA", "N/A", "NULL")

_SKEW_EPSILON = 1e-9


class MetricRequirements(Flag):
    """Preprocessing steps a metric requires. The profiler skips steps that no selected metric needs.

    `DISTINCT_VALUES` aggregates to one row per value. `SHAPES` adds a row per shape, with its count in
    `shape_n`. `MIDDLES` adds a row with the `median` and `mode`, and attaches `center` to every value.
    Added rows are null in all other columns.
    """

    NOTHING = 0
    DISTINCT_VALUES = auto()
    SHAPES = auto()
    MIDDLES = auto()


@dataclass(frozen=True)
class Metric:
    """A named aggregate for columns of one semantic type, or of all types (`BASE_GROUP`)."""

    name: str
    applies_to: str
    aggregate: str
    needs: MetricRequirements = MetricRequirements.DISTINCT_VALUES


PRESENT_COUNT = count_where("present")


def share_of(condition: str) -> str:
    """Return SQL for the fraction of non-null values that satisfy `condition`; null if no values are present."""
    return f"try_divide({count_where(f'present AND ({condition})')}, {PRESENT_COUNT})"


def placeholder_share(placeholders: Iterable[str] = PLACEHOLDERS) -> str:
    pattern = "|".join(rf"\Q{placeholder}\E" for placeholder in placeholders)
    return share_of(matches_fully("text", f"(?iu:{pattern})"))


def _cased_share(case: str, other_case: str) -> str:
    has_case = contains_match("text", rf"\p{{Is{case}}}")
    has_other_case = contains_match("text", rf"[\p{{Is{other_case}}}\p{{Lt}}]")
    return share_of(f"{has_case} AND NOT {has_other_case}")


_ROW_COUNT = count_where("true")
_MISSING_COUNT = count_where("NOT present")
_VALUE_COUNT = "IF(present, n, NULL)"
_DISTINCT_COUNT = f"count({_VALUE_COUNT})"
_RAW_ENTROPY = f"log2({PRESENT_COUNT}) - try_divide(sum({_VALUE_COUNT} * log2(n)), {PRESENT_COUNT})"
_ENTROPY = f"IF({_DISTINCT_COUNT} < 2, 0D, least(greatest({_RAW_ENTROPY}, 0D), log2({_DISTINCT_COUNT})))"

_MEAN = moments.mean("number")
_MEDIAN = "max(median)"
_VARIANCE = moments.variance("number")
_RAW_SKEWNESS = (
    f"try_divide(3 * {moments.mean_minus('number', _MEDIAN)}, sqrt({_VARIANCE}))"
)
_SKEWNESS = f"CASE WHEN {_VARIANCE} < double('inf') THEN IF(abs({_RAW_SKEWNESS}) < {_SKEW_EPSILON}, 0D, {_RAW_SKEWNESS}) END"

# The standard profile metrics, in the model's feature order.
METRICS = (
    Metric("row_count", BASE_GROUP, _ROW_COUNT, MetricRequirements.NOTHING),
    Metric("property_count", BASE_GROUP, PRESENT_COUNT, MetricRequirements.NOTHING),
    Metric("absent_property", BASE_GROUP, _MISSING_COUNT, MetricRequirements.NOTHING),
    Metric(
        "value_present",
        BASE_GROUP,
        f"try_divide({PRESENT_COUNT}, {_ROW_COUNT})",
        MetricRequirements.NOTHING,
    ),
    Metric(
        "value_absent",
        BASE_GROUP,
        f"try_divide({_MISSING_COUNT}, {_ROW_COUNT})",
        MetricRequirements.NOTHING,
    ),
    Metric(
        "unique_pattern_count", BASE_GROUP, "count(shape_n)", MetricRequirements.SHAPES
    ),
    Metric("unique_values_count", BASE_GROUP, _DISTINCT_COUNT),
    Metric("top_value_counts", BASE_GROUP, f"max({_VALUE_COUNT})"),
    Metric("bottom_value_counts", BASE_GROUP, f"min({_VALUE_COUNT})"),
    Metric("top_pattern_counts", BASE_GROUP, "max(shape_n)", MetricRequirements.SHAPES),
    Metric(
        "bottom_pattern_counts", BASE_GROUP, "min(shape_n)", MetricRequirements.SHAPES
    ),
    Metric("discrete_entropy", BASE_GROUP, _ENTROPY),
    Metric(
        "unique_values", BASE_GROUP, f"try_divide({_DISTINCT_COUNT}, {PRESENT_COUNT})"
    ),
    Metric("mean", "numeric", _MEAN, MetricRequirements.NOTHING),
    Metric("sum", "numeric", moments.total("number"), MetricRequirements.NOTHING),
    Metric("median", "numeric", _MEDIAN, MetricRequirements.MIDDLES),
    Metric("std_dev", "numeric", f"sqrt({_VARIANCE})", MetricRequirements.MIDDLES),
    Metric(
        "mode",
        "numeric",
        "max(mode)",
        MetricRequirements.DISTINCT_VALUES | MetricRequirements.MIDDLES,
    ),
    Metric("min", "numeric", "min(number)", MetricRequirements.NOTHING),
    Metric("max", "numeric", "max(number)", MetricRequirements.NOTHING),
    Metric("pearson_skewness", "numeric", _SKEWNESS, MetricRequirements.MIDDLES),
    Metric(
        "geometric_mean",
        "numeric",
        moments.geometric_mean("number"),
        MetricRequirements.NOTHING,
    ),
    Metric("variance", "numeric", _VARIANCE, MetricRequirements.MIDDLES),
    Metric(
        "empty_property",
        "string",
        count_where("measure = 0"),
        MetricRequirements.NOTHING,
    ),
    Metric(
        "average_string_length",
        "string",
        f"try_divide(sum(measure * n), {PRESENT_COUNT})",
        MetricRequirements.NOTHING,
    ),
    Metric("string_length_min", "string", "min(measure)", MetricRequirements.NOTHING),
    Metric("string_length_max", "string", "max(measure)", MetricRequirements.NOTHING),
    Metric(
        "lower_case_strings",
        "string",
        _cased_share("Lowercase", "Uppercase"),
        MetricRequirements.NOTHING,
    ),
    Metric(
        "upper_case_strings",
        "string",
        _cased_share("Uppercase", "Lowercase"),
        MetricRequirements.NOTHING,
    ),
    Metric("trivial_values", "string", placeholder_share(), MetricRequirements.NOTHING),
    Metric("min_timestamp", "datetime", "min(measure)", MetricRequirements.NOTHING),
    Metric("max_timestamp", "datetime", "max(measure)", MetricRequirements.NOTHING),
)
METRIC_NAMES = tuple(metric.name for metric in METRICS)


def get_metrics_by_name(*names: str) -> list[Metric]:
    """Return the named standard metrics in the requested order."""
    return [METRICS[METRIC_NAMES.index(name)] for name in names]


def get_metrics_for_type(semantic_type: str) -> list[Metric]:
    """Return the base metrics and those specific to `semantic_type`, in feature order."""
    return [
        metric for metric in METRICS if metric.applies_to in (BASE_GROUP, semantic_type)
    ]
