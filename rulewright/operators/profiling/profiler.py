"""Compute a registry of profiling metrics for all columns at once."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark import errors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulewright.functions import moments, parsing, times
from rulewright.functions.columns import SourceColumn
from rulewright.functions.sql import finite_or_null, quote_name, quote_text
from rulewright.functions.text import digest, surrogate_key
from rulewright.operators.common.anchors import anchors_over, find_anchors, with_anchors
from rulewright.operators.common.lookup import Lookup, null_safe_join
from rulewright.operators.profiling.cells import (
    IS_PRESENT,
    SHAPE,
    count_table_values,
    count_values,
    get_key_columns,
    to_cells,
)
from rulewright.operators.profiling.metrics import (
    BASE_GROUP,
    METRICS,
    Metric,
    MetricRequirements,
    get_metrics_for_type,
    get_metrics_by_name,
)
from rulewright.operators.profiling.semantic_types import (
    CELL_TYPE_TESTS,
    convert_cells,
    resolve_types,
    retype_cells,
    aggregate_type_tests,
    type_class_sql,
)
from rulewright.sources.scratch import materialize, materialize_to_parquet

log = logging.getLogger(__name__)

TYPE_COLUMNS = ("dtype", "semantic_dtype")

# Slices with at most this many cells are profiled in a single task. Larger slices are partitioned by value.
MAX_SLICE_CELLS = 100_000
_CELLS_PER_TASK = 500_000

# Errors caused by an invalid metric rather than a cluster failure.
_METRIC_ERRORS = (
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.SparkRuntimeException,
)

# Numbers that exceed double precision, so distinct values may round to the same double.
_IS_ROUNDED = f"kind = 'bigint' AND abs(measure) >= {2**53} OR kind = 'decimal' AND length(text) >= 15"


def profile_table(
    table: DataFrame,
    table_name: str | None = None,
    *,
    by: Sequence[str] = (),
    metrics: Sequence[Metric] = METRICS,
    drop_nulls_first: bool = False,
) -> DataFrame:
    """Profile a typed table, returning one row of types and metrics per column (and slice).

    An unsliced table is scanned once. With `by`, slice sizes are computed first, followed by one scan for the
    small slices and one for the large slices.
    With `drop_nulls_first`, only values that fail conversion count as missing. Nested and binary values,
    which no metric reads, are counted by their SHA-256 digests.
    """

    def build_text_sql(column: SourceColumn) -> str:
        is_opaque = column.kind == "other"
        return (
            surrogate_key(
                column.text_form,
                MetricRequirements.SHAPES in _get_requirements(metrics),
            )
            if is_opaque
            else column.text_form
        )

    def compute_counts(df: DataFrame, num_tasks: int | None = None) -> DataFrame:
        counts = count_table_values(
            df, table_name, by=by, text_of=build_text_sql, tasks=num_tasks
        )
        return (
            counts.withColumn("n", F.expr(f"IF({IS_PRESENT}, n, 0)"))
            if drop_nulls_first
            else counts
        )

    counts = compute_counts(table)
    if not by:
        return profile_counts(materialize_to_parquet(counts), metrics)
    return _evaluate_metrics(
        _convert_slices(table, by, compute_counts),
        [*get_key_columns(counts), *TYPE_COLUMNS],
        metrics,
    )


def profile_cells(cells: DataFrame, metrics: Sequence[Metric] = METRICS) -> DataFrame:
    """Profile cells from any number of tables, with the same output as `profile_table`."""
    return profile_counts(materialize_to_parquet(count_values(cells)), metrics)


def profile_counts(
    counts: DataFrame, metrics: Sequence[Metric] = METRICS, *, all_text: bool = False
) -> DataFrame:
    """Infer each column's type from its materialized value counts, convert its values and compute the metrics.

    Regexes and parsers run once per distinct value. Metrics are doubles, and are null if they do not apply
    to the column's type or are undefined or infinite. Set `all_text` when every column is stored as a string,
    as in a lake, to save two scans.
    """
    return _evaluate_metrics(
        _convert_counts(counts, all_text),
        [*get_key_columns(counts), *TYPE_COLUMNS],
        metrics,
    )


def _with_type_tests(counts: DataFrame) -> DataFrame:
    """Add `tests` and `number`. Text is speculatively parsed as numeric so one pass finds both types and anchors."""
    number_sql = f"""
        CASE WHEN kind IN ('bigint', 'double', 'decimal') THEN measure
             WHEN {parsing.has_flag("tests", parsing.NUMBER)} THEN {parsing.parse_double("text")} END"""
    return counts.selectExpr("*", f"{CELL_TYPE_TESTS} AS tests").selectExpr(
        "*", f"{number_sql} AS number"
    )


def _convert_counts(counts: DataFrame, all_text: bool = False) -> DataFrame:
    """Convert materialized value counts to their inferred types and attach each column's types and anchors."""
    keys = get_key_columns(counts)
    anchors = find_anchors(
        _with_type_tests(counts),
        [*keys, "kind"],
        "number",
        aggregate_type_tests("tests"),
    )
    typed = anchors.derive(lambda df: resolve_types(df).drop("kind"), keys).attach_to(
        counts
    )
    if not anchors.is_broadcast:
        # Materialize the join so that each kind of metric does not repeat its shuffle and sort.
        typed = materialize_to_parquet(typed)
    flagged = typed.selectExpr(
        "*", "kind = 'string' AND target_type != 'string' AS parsed"
    )
    # Only parsed text is re-aggregated and materialized, since parsing merges values such as '007' and '7'.
    parsed = materialize(
        count_values(convert_cells(flagged.filter("parsed")).drop("layout"))
    )
    unparsed = retype_cells(flagged.filter("NOT parsed")).drop("layout")
    if all_text:
        # Unparsed text is always a string. Using a literal lets Spark prune this scan from the numeric steps.
        unparsed = unparsed.withColumn("semantic_dtype", F.lit("string"))
    return unparsed.unionByName(parsed).drop("parsed")


def _convert_slices(
    table: DataFrame, by: Sequence[str], count: Callable[..., DataFrame]
) -> DataFrame:
    """Count a sliced table's values with `count` and convert them as `_convert_counts` does.

    There may be too many slices to broadcast their types, so small slices are shuffled once and then counted,
    typed and converted within their partitions. The few large slices go through `_convert_counts`.
    """
    slice_sizes = materialize(
        table.groupBy(*by).agg((F.count("*") * len(table.columns)).alias("n"))
    )
    is_large = f"n > {MAX_SLICE_CELLS}"
    large_slices = Lookup(slice_sizes.filter(is_large).drop("n"), by, counting="true")
    num_cells = slice_sizes.filter(f"NOT {is_large}").agg(F.sum("n")).first()[0] or 0
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    counts = count(
        large_slices.attach_to(table, "left_anti"),
        num_cores * (num_cells // (num_cores * _CELLS_PER_TASK) + 1),
    )
    column_window = Window.partitionBy(*get_key_columns(counts))
    column_stats = {
        "tests": F.bit_and("tests").over(column_window),
        **anchors_over(column_window, "number"),
    }
    typed = resolve_types(
        _with_type_tests(counts).withColumns(column_stats).drop("number")
    )
    values = materialize_to_parquet(count_values(convert_cells(typed).drop("layout")))
    if not large_slices.counted:
        return values
    return values.unionByName(
        _convert_counts(
            materialize_to_parquet(count(large_slices.attach_to(table, "left_semi")))
        )
    )


def compute_raw_metrics(cells: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Compute metrics on values as stored, without type inference.

    Value counts are computed only if a metric requires them, so sums, ratios and ranges take a single scan.
    """
    keys = get_key_columns(cells)
    requirements = _get_requirements(metrics)
    values = (
        count_values(cells)
        if MetricRequirements.DISTINCT_VALUES in requirements
        else cells
    )
    if (
        MetricRequirements.DISTINCT_VALUES in requirements
        and requirements != MetricRequirements.DISTINCT_VALUES
    ):
        values = materialize_to_parquet(values)
    if MetricRequirements.MIDDLES in requirements:
        values = with_anchors(values, keys)
    raw_values = values.selectExpr("*", f"{type_class_sql('kind')} AS semantic_dtype")
    return _evaluate_metrics(raw_values, [*keys, "semantic_dtype"], metrics).drop(
        "semantic_dtype"
    )


def compute_numeric_moments(
    table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics for numeric columns in one scan.

    Returns the count, mean, sum, population standard deviation and variance, min, max and geometric mean.
    """
    variance_sql = moments.running_variance("number")
    metrics = [
        *get_metrics_by_name("property_count", "mean", "sum"),
        Metric(
            "std_dev", "numeric", f"sqrt({variance_sql})", MetricRequirements.NOTHING
        ),
        Metric("variance", "numeric", variance_sql, MetricRequirements.NOTHING),
        *get_metrics_by_name("min", "max", "geometric_mean"),
    ]
    return compute_raw_metrics(to_cells(table, by=by, columns=columns), metrics)


def profile_long_text(cells: DataFrame) -> DataFrame:
    """Compute the base and string metrics for text columns whose values are too long to shuffle.

    Full values and their shapes are counted by SHA-256 digest; length and letter case metrics need
    no value counts. The text itself is never shuffled.
    """
    keys = get_key_columns(cells)
    metrics = get_metrics_for_type("string")
    digests_sql = f"stack(2, true, {digest('text')}, false, {digest(SHAPE)})"
    digest_counts = (
        cells.filter(IS_PRESENT)
        .selectExpr(*keys, "n", f"{digests_sql} AS (is_value, digest)")
        .groupBy(*keys, F.col("is_value").alias("present"), "digest")
        .agg(F.sum("n").alias("tally"))
        .selectExpr(
            *keys,
            "present",
            "IF(present, tally, NULL) AS n",
            "IF(present, NULL, tally) AS shape_n",
        )
    )
    frequency_metrics = _aggregate_metrics(
        digest_counts, keys, [metric for metric in metrics if metric.needs]
    )
    raw_metrics = compute_raw_metrics(
        cells, [metric for metric in metrics if not metric.needs]
    )
    return (
        null_safe_join(raw_metrics, frequency_metrics, keys, "left")
        .fillna(
            0.0, ["unique_pattern_count", "unique_values_count", "discrete_entropy"]
        )
        .select(*keys, *(metric.name for metric in metrics))
    )


def _get_requirements(metrics: Sequence[Metric]) -> MetricRequirements:
    return reduce(or_, (metric.needs for metric in metrics), MetricRequirements.NOTHING)


def _evaluate_metrics(
    values: DataFrame, group_keys: list[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Union the values with the auxiliary rows the metrics require and aggregate them together to avoid joins."""
    requirements = _get_requirements(metrics)
    inputs = _select_metric_inputs(values, group_keys)
    if MetricRequirements.SHAPES in requirements:
        shape_counts = (
            values.filter(IS_PRESENT)
            .groupBy(*group_keys, F.expr(SHAPE).alias("shape"))
            .agg(F.sum("n").alias("shape_n"))
        )
        inputs = inputs.unionByName(
            shape_counts.drop("shape"), allowMissingColumns=True
        )
    if MetricRequirements.MIDDLES in requirements:
        inputs = inputs.unionByName(
            _compute_median_and_mode(values, group_keys), allowMissingColumns=True
        )
    if all(metric in METRICS for metric in metrics):
        return _aggregate_metrics(inputs, group_keys, metrics)
    try:
        return materialize(_aggregate_metrics(inputs, group_keys, metrics))
    except _METRIC_ERRORS:
        return _aggregate_metrics(
            inputs,
            group_keys,
            [
                _validate_metric_or_null(metric, inputs, group_keys)
                for metric in metrics
            ],
        )


def _validate_metric_or_null(
    metric: Metric, inputs: DataFrame, group_keys: list[str]
) -> Metric:
    """Evaluate a custom metric in isolation. If it fails, log a warning and replace its aggregate with NULL."""
    try:
        if metric not in METRICS:
            materialize(_aggregate_metrics(inputs, group_keys, [metric]))
        return metric
    except _METRIC_ERRORS as error:
        log.warning(
            "metric %s failed and is null: %s",
            metric.name,
            str(error).strip().splitlines()[0],
        )
        return replace(metric, aggregate="NULL")


def _select_metric_inputs(values: DataFrame, group_keys: list[str]) -> DataFrame:
    """Select the columns that metric expressions can reference."""
    return values.selectExpr(
        *group_keys,
        "center" if "center" in values.columns else "double(NULL) AS center",
        "n",
        "measure",
        f"{IS_PRESENT} AS present",
        "IF(semantic_dtype = 'numeric', measure, NULL) AS number",
        "IF(semantic_dtype = 'string', text, NULL) AS text",
        f"IF(semantic_dtype = 'datetime', {times.from_micros('whole')}, NULL) AS time",
        "IF(semantic_dtype = 'boolean', whole = 1, NULL) AS flag",
    )


def _reaggregate_counts(values: DataFrame, condition: str) -> DataFrame:
    """Sum the counts of duplicate values among rows matching `condition`. Other rows skip the shuffle."""
    group_keys = [name for name in values.columns if name != "n"]
    merged = values.filter(condition).groupBy(*group_keys).agg(F.sum("n").alias("n"))
    return merged.unionByName(values.filter(f"NOT {condition}"))


def _compute_median_and_mode(values: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute the median and the smallest mode of each numeric column, treating its values as doubles."""
    numeric_values = values.filter(
        f"semantic_dtype = 'numeric' AND {IS_PRESENT}"
    ).selectExpr(
        *group_keys, "low", "high", "measure", "n", f"{_IS_ROUNDED} AS may_repeat"
    )
    return (
        _reaggregate_counts(numeric_values, "may_repeat")
        .groupBy(*group_keys)
        .agg(
            F.expr(moments.median("measure")).alias("median"),
            F.expr("min(struct(-n, measure)).measure AS mode"),
        )
    )


def _aggregate_metrics(
    inputs: DataFrame, group_keys: list[str], metrics: Sequence[Metric]
) -> DataFrame:
    def build_output_sql(index: int, metric: Metric) -> str:
        is_applicable = (
            "true"
            if metric.applies_to == BASE_GROUP
            else f"semantic_dtype = {quote_text(metric.applies_to)}"
        )
        return f"IF({is_applicable}, {finite_or_null(f'metric_{index}')}, NULL) AS {quote_name(metric.name)}"

    aggregates = [
        F.expr(f"double({metric.aggregate}) AS metric_{index}")
        for index, metric in enumerate(metrics)
    ]
    output_exprs = [
        build_output_sql(index, metric) for index, metric in enumerate(metrics)
    ]
    return (
        inputs.groupBy(*group_keys)
        .agg(*aggregates)
        .selectExpr(*group_keys, *output_exprs)
    )
