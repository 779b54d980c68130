"""Stratified sharding: split a corpus into shuffled shards that each preserve its source proportions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulewright.functions.sql import unused_name
from rulewright.llm.common.texts import quoted_col
from rulewright.operators.common.lookup import lookup_join
from rulewright.operators.common.ranking import seeded_uniform
from rulewright.sources.scratch import materialize
from rulewright.vocabulary import SEED


def interleave_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    seed: int = SEED,
    source_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign each row a 0-based `shard` and a consecutive 0-based `slot` within that shard.

    Rows are ranked within their source in a seeded random order. Row r of a source with n rows gets the
    sort key (r + phase) / n, where a random phase per source keeps small sources from clustering.
    Sorting by that key spreads every source evenly, so any contiguous range, including every shard and
    every part of a shard, matches the source mixture. Shard row counts differ by at most one.

    Both sorts use range partitioning, so a dominant source does not cause skew. The result depends only on
    the rows and the seed. Null is treated as a separate source, rows with equal or null ids are ordered
    by a row hash, and duplicate rows each get their own slot. All columns are shuffled in both sorts,
    so select only those you need first.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        quoted_col(source_col).alias("source"),
        F.xxhash64(F.lit(seed), quoted_col(id_col)).alias("draw"),
        F.xxhash64(F.lit(seed), F.struct("*").cast("string")).alias("tie"),
        # Distinguish duplicate rows by their input partition, so that range partitioning can split them.
        F.spark_partition_id().alias("origin"),
    )
    shuffled_df, n_rows = _with_global_position(
        keyed_df, ["source", "draw", "tie", "origin"]
    )
    source_stats = shuffled_df.groupBy("source").agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    fraction = (
        F.col("position") - F.col("first") + seeded_uniform(["source"], seed)
    ) / F.col("size")
    ranked_df = lookup_join(shuffled_df, source_stats, ["source"]).select(
        "row", fraction.alias("fraction"), F.col("position").alias("tie")
    )
    interleaved_df, _ = _with_global_position(ranked_df, ["fraction", "tie"])

    shard_expr = f"position * {n_shards} div {max(n_rows, 1)}"
    slot_expr = (
        f"position - (({shard_expr}) * {n_rows} + {n_shards - 1}) div {n_shards}"
    )
    temp_col = unused_name("place", docs.columns)
    sharded_df = interleaved_df.selectExpr(
        "row.*",
        f"struct(int({shard_expr}) AS shard, {slot_expr} AS slot) AS {temp_col}",
    )
    return sharded_df.withColumns(
        {name: F.col(temp_col)[name] for name in ("shard", "slot")}
    ).drop(temp_col)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of `interleave_shards` as Parquet partitioned by shard. File names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _with_global_position(df: DataFrame, sort_cols: list[str]) -> tuple[DataFrame, int]:
    """Return `df` with a 0-based global `position` ordered by `sort_cols`, along with the row count."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Checkpoint these nondeterministic ids, so that recomputing a later stage cannot change them.
    sorted_df = materialize(
        sorted_df.withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    partition_stats = materialize(
        sorted_df.groupBy("part").agg(
            F.count("*").alias("size"), F.min("serial").alias("first")
        )
    )
    # The unpartitioned window and the broadcast stay small, with only one row per partition.
    offset = F.sum("size").over(Window.orderBy("part")) - F.col("size") - F.col("first")
    joined_df = sorted_df.join(
        F.broadcast(partition_stats.select("part", offset.alias("shift"))), "part"
    )
    n_rows = partition_stats.agg(F.sum("size")).first()[0] or 0
    return (
        joined_df.select(
            *df.columns, (F.col("serial") + F.col("shift")).alias("position")
        ),
        n_rows,
    )
