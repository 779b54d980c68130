"""Top-k selection and random ordering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulewright.operators.common.lookup import lookup_join
from rulewright.vocabulary import SEED

_BANDS_PER_HALVING = 64


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank as `place`.

    For `k` up to 1,000, Spark applies the limit within each input partition before the shuffle,
    so a huge group shuffles no more rows than a small one.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def seeded_uniform(id_cols: Sequence[Column | str], seed: int = SEED) -> Column:
    """Return a pseudo-random uniform value in (0, 1] determined only by `seed` and `id_cols`."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 11) + 1) / float(
        2**53
    )


def random_order(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    *,
    limit: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add each row's 1-based, seeded random rank within its group (`random_place`) and the `group_size`.

    The order depends on the unique key `id_cols`, not on partitioning or on other groups. Random values
    are bucketed, cumulative counts give each bucket its offset, and each bucket is sorted separately.
    Earlier buckets are smaller: with a `limit`, little more than `limit` rows per group are
    shuffled, and a task sorts about 1% of them.
    """
    bucketed = df.withColumn("_draw", seeded_uniform(id_cols, seed)).withColumn(
        "_band", F.floor(F.log2("_draw") * _BANDS_PER_HALVING)
    )
    bucket_keys = [*group_cols, "_band"]
    # A group has at most a few thousand buckets, regardless of its row count.
    window = Window.partitionBy(*group_cols)
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.count("*").alias("_size"))
        .select(
            *bucket_keys,
            (F.sum("_size").over(window.orderBy("_band")) - F.col("_size")).alias(
                "_offset"
            ),
            F.sum("_size").over(window).alias("group_size"),
        )
    )
    if limit is not None:
        offsets = offsets.filter(F.col("_offset") < limit)
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_draw", *id_cols)
    )
    ranked = (
        lookup_join(bucketed, offsets, bucket_keys)
        .withColumn("random_place", F.col("_offset") + rank_in_bucket)
        .drop("_draw", "_band", "_offset")
    )
    return ranked if limit is None else ranked.filter(F.col("random_place") <= limit)
