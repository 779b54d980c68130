"""Approximate metrics in bounded memory, for tables whose cardinality is too high for exact value counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.functions import moments
from rulewright.functions.sql import array_expr, finite_or_null
from rulewright.operators.common.lookup import Lookup, lookup_join, null_safe_join
from rulewright.operators.common.ranking import top_per_group
from rulewright.operators.profiling.cells import (
    IS_PRESENT,
    SHAPE,
    get_key_columns,
    text_form,
)
from rulewright.vocabulary import SEED

# HyperLogLog with 2^14 registers has a standard error of 0.8% and is nearly exact at low cardinality.
HLL_PRECISION = 14
# A KLL sketch of this size has a quantile rank error of about 0.4%.
KLL_SIZE = 800
# A frequent-items sketch of this size has a count error below 1/2,000 of the total value count.
MAX_TRACKED_VALUES = 6000
ENTROPY_SAMPLE_SIZE = 8192

_VALUE_HASH = "xxhash64(text, whole, measure)"


def _distinct_sketch(hash_sql: str) -> str:
    return f"hll_sketch_agg(IF({IS_PRESENT}, {hash_sql}, NULL), {HLL_PRECISION})"


def estimate_distinct_counts(cells: DataFrame) -> DataFrame:
    """Estimate distinct values and shapes per column from unaggregated cells. `property_count` is exact."""

    def approx_distinct_sql(hash_sql: str) -> str:
        return (
            f"least(hll_sketch_estimate({_distinct_sketch(hash_sql)}), count(measure))"
        )

    return (
        cells.groupBy(*get_key_columns(cells))
        .agg(
            F.count("measure").alias("property_count"),
            F.expr(approx_distinct_sql(_VALUE_HASH)).alias("unique_values_count"),
            F.expr(approx_distinct_sql(f"xxhash64({SHAPE})")).alias(
                "unique_pattern_count"
            ),
        )
        .selectExpr(
            "*", "try_divide(unique_values_count, property_count) AS unique_values"
        )
    )


def estimate_top_values(cells: DataFrame, k: int = 5) -> DataFrame:
    """Estimate each column's `k` most frequent values from unaggregated cells with a frequent-items sketch.

    Returns `place`, `top_value`, `estimated_count` and the column's exact `present_count`.
    """
    keys = get_key_columns(cells)
    # Without heavy hitters, the sketch returns too few items. Any other values are acceptable in that
    # case, so keep one fallback from each of `k` hash buckets.
    fallbacks_sql = array_expr(
        f"named_struct('item', min(IF(pmod(hash(value), {k}) = {bucket}, value, NULL)), 'count', 1L)"
        for bucket in range(k)
    )
    candidates = (
        cells.filter(IS_PRESENT)
        .selectExpr(*keys, f"{text_form()} AS value")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("present_count"),
            F.expr(
                f"concat(approx_top_k(value, {k}, {MAX_TRACKED_VALUES}), {fallbacks_sql})"
            ).alias("found"),
        )
        .selectExpr(
            *keys, "present_count", "inline(found) AS (top_value, estimated_count)"
        )
        .filter("top_value IS NOT NULL")
        .groupBy(*keys, "present_count", "top_value")
        .agg(F.max("estimated_count").alias("estimated_count"))
    )
    ranked_df = top_per_group(
        candidates, keys, [F.desc("estimated_count"), "top_value"], k
    )
    return ranked_df.select(
        *keys, "place", "top_value", "estimated_count", "present_count"
    )


def estimate_entropy(
    cells: DataFrame, sample_size: int = ENTROPY_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Estimate each column's `discrete_entropy` using about `sample_size` counters. `property_count` is exact.

    Entropy is the expected surprisal, log2(1/p), of a random cell. Cells are sampled, and only the sampled
    values are counted over the full column, so their contribution to the entropy is exact. The remaining
    cells are assigned the mean surprisal of the sampled values, each weighted by its odds of not being sampled.
    """
    keys = get_key_columns(cells)
    column_stats = Lookup(
        cells.groupBy(*keys)
        .agg(F.count("measure").alias("property_count"))
        .selectExpr(
            "*", f"least(try_divide({sample_size}, property_count), 1D) AS rate"
        ),
        keys,
    )
    hashes = cells.filter(IS_PRESENT).selectExpr(*keys, f"{_VALUE_HASH} AS value")
    sampled_hashes = (
        column_stats.attach_to(hashes)
        .filter(F.rand(seed) < F.col("rate"))
        .select(*keys, "value")
        .distinct()
    )
    value_counts = (
        lookup_join(hashes, sampled_hashes, [*keys, "value"], "left_semi")
        .groupBy(*keys, "value")
        .count()
    )
    entropy_sql = """
        sum(share * surprise)
        + (1 - sum(share)) * coalesce(try_divide(sum(share * odds * surprise), sum(share * odds)), 0)"""
    estimates = (
        column_stats.attach_to(value_counts)
        .selectExpr(
            *keys,
            "count / property_count AS share",
            "log2(property_count / count) AS surprise",
            "pow(1 - rate, count) / (1 - pow(1 - rate, count)) AS odds",
        )
        .groupBy(*keys)
        .agg(F.expr(entropy_sql).alias("entropy"))
    )
    clamped_sql = (
        "greatest(least(entropy, log2(property_count)), 0D) AS discrete_entropy"
    )
    return null_safe_join(column_stats.facts, estimates, keys, "left").selectExpr(
        *keys, "property_count", clamped_sql
    )


def build_sketches(cells: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size summary per column and group from unaggregated cells."""
    return cells.groupBy(*get_key_columns(cells)).agg(
        F.sum("n").alias("row_count"),
        F.count("measure").alias("property_count"),
        F.expr(moments.denoised_sum("measure")).alias("measure_sum"),
        F.expr(_distinct_sketch(_VALUE_HASH)).alias("distinct_sketch"),
        F.kll_sketch_agg_double("measure", KLL_SIZE).alias("quantile_sketch"),
    )


def merge_trailing_days(
    summaries: DataFrame, day_col: str, window_days: int = 7
) -> DataFrame:
    """Merge daily summaries into profiles over a trailing `window_days` window, for each `end_day` with data."""
    summary_columns = (
        "row_count",
        "property_count",
        "measure_sum",
        "distinct_sketch",
        "quantile_sketch",
    )
    keys = [
        name for name in summaries.columns if name not in (day_col, *summary_columns)
    ]
    return (
        summaries.selectExpr(
            "*",
            f"explode(sequence({day_col}, date_add({day_col}, {window_days - 1}))) AS end_day",
        )
        .groupBy("end_day", *keys)
        .agg(
            F.max(day_col).alias("last_day"),
            F.sum("row_count").alias("row_count"),
            F.sum("property_count").alias("property_count"),
            F.expr(moments.denoised_sum("measure_sum")).alias("measure_sum"),
            F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
            F.kll_merge_agg_double("quantile_sketch", KLL_SIZE).alias(
                "quantile_sketch"
            ),
        )
        .filter("last_day = end_day")
        .selectExpr(
            "end_day",
            *keys,
            "row_count",
            "property_count",
            f"{finite_or_null('try_divide(measure_sum, property_count)')} AS measure_mean",
            "least(hll_sketch_estimate(distinct_sketch), property_count) AS unique_values_count",
            "IF(property_count > 0, kll_sketch_get_quantile_double(quantile_sketch, 0.5), NULL) AS measure_median",
        )
    )
