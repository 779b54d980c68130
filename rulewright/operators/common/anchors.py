"""First-pass statistics (anchors) over value counts, used by a second pass for exact medians and stable variances.

An exact median normally needs all of a group's distinct values in one task. Instead, each group gets a
narrow bracket [`low`, `high`] around its middle values. Brackets of large groups are refined with
histograms that are aggregated map-side, so no group is ever fully sorted or collected.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rulewright.functions import moments
from rulewright.operators.common.lookup import Lookup, null_safe_join

MAX_BRACKET_VALUES = 50_000
HISTOGRAM_BUCKETS = 4096


def find_anchors(
    counts: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> Lookup:
    """Compute each group's mean (`center`), median bracket and any `extra_aggs`.

    `counts` is scanned once, plus once per histogram pass needed for high-cardinality groups.
    """
    too_wide = f"bracket_values > {MAX_BRACKET_VALUES}"
    initial_stats = counts.groupBy(*keys).agg(
        F.expr(moments.mean(value_col)).alias("center"),
        *_range_aggregates(value_col),
        *extra_aggs,
    )
    anchors = Lookup(initial_stats, keys, counting=too_wide)
    while anchors.counted:
        wide_brackets = anchors.derive(
            lambda df: df.filter(too_wide).select(*keys, "low", "high")
        )
        other_stats = anchors.facts.filter(too_wide).drop(
            "low", "high", "bracket_values"
        )
        narrowed = null_safe_join(
            other_stats, _narrow_brackets(counts, wide_brackets, value_col), keys
        )
        anchors = Lookup(
            anchors.facts.filter(f"NOT {too_wide}").unionByName(narrowed),
            keys,
            counting=too_wide,
        )
    return anchors.derive(lambda df: df.drop("bracket_values"))


def with_anchors(
    counts: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join each group's `measure` anchors and any `extra_aggs` onto `counts`.

    Pass `source` to compute them from a smaller DataFrame with the same measures. Groups missing from it are dropped.
    """
    return find_anchors(
        counts if source is None else source, keys, "measure", *extra_aggs
    ).attach_to(counts)


def anchors_over(window: WindowSpec, value_col: str) -> dict[str, Column]:
    """Return the anchors as window expressions, for groups small enough to use their full range as the bracket."""
    low = F.min(value_col).over(window)
    high = F.max(value_col).over(window)
    total, count = (
        F.sum(F.expr(term)).over(window)
        for term in (f"{value_col} * n", f"IF({value_col} IS NULL, 0, n)")
    )
    return {
        "center": F.when(low == high, low).otherwise(F.try_divide(total, count)),
        "low": low,
        "high": high,
    }


def _range_aggregates(value_col: str) -> list[Column]:
    """Build aggregates for the minimum, the maximum and an upper bound on the distinct count."""
    max_distinct = f"""
        CASE WHEN {moments.is_constant(value_col)} THEN 1
             WHEN bool_and({value_col} = rint({value_col}))
                 THEN least(count({value_col}), max({value_col}) - min({value_col}) + 1)
             ELSE count({value_col}) END"""
    return [
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        F.expr(max_distinct).alias("bracket_values"),
    ]


def _halved(value_col: str) -> str:
    """Build SQL that clamps a value to the finite range and halves it, so that differences cannot overflow."""
    return f"least(greatest({value_col}, {-sys.float_info.max!r}), {sys.float_info.max!r}) / 2"


def _narrow_brackets(counts: DataFrame, brackets: Lookup, value_col: str) -> DataFrame:
    """Narrow each bracket to the histogram bucket that contains the group's middle ranks.

    Buckets are split both linearly and by order of magnitude, so outliers cost one pass in total, not one each.
    """
    keys = brackets.keys
    position = f"try_divide({_halved('x')} - {_halved('low')}, {_halved('high')} - {_halved('low')})"
    # Each endpoint gets its own bucket, so the next bracket is always strictly smaller.
    bucket_index = f"""
        CASE x WHEN low THEN -1 WHEN high THEN {HISTOGRAM_BUCKETS + 1}
               ELSE floor({position} * {HISTOGRAM_BUCKETS}) END"""
    buckets = (
        brackets.attach_to(counts.select(*keys, value_col, "n"))
        .selectExpr("*", f"{moments.clamp_to_bounds(value_col)} AS x")
        .groupBy(
            *keys,
            F.expr(bucket_index).alias("step"),
            F.sign("x").alias("side"),
            F.rint(F.log2(F.abs("x"))).alias("magnitude"),
        )
        .agg(F.sum("n").alias("n"), *_range_aggregates("x"))
        .filter("low IS NOT NULL")
    )
    window = Window.partitionBy(*keys)
    median_buckets = buckets.withColumns(
        {
            "up_to": F.sum("n").over(window.orderBy("low")),
            "total": F.sum("n").over(window),
        }
    ).filter("up_to >= (total + 1) DIV 2 AND up_to - n <= total DIV 2")
    # If the middle values fall in different buckets, they are the lower bucket's max and the upper bucket's min.
    inner_bounds = F.min("high"), F.max("low")
    return median_buckets.groupBy(*keys).agg(
        F.least(*inner_bounds).alias("low"),
        F.greatest(*inner_bounds).alias("high"),
        F.expr("IF(count(*) = 1, max(bracket_values), 2)").alias("bracket_values"),
    )
