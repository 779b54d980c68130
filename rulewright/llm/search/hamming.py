"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012)."""

from collections.abc import Iterator
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewright.llm.common.arrays import sizes_to_offsets, batch_segments, concat_ranges
from rulewright.llm.common.texts import TextBlock, quoted_col
from rulewright.operators.common.ranking import top_per_group
from rulewright.sources.scratch import materialize_to_parquet
from rulewright.sources.shipping import ship_library

# Each task searches one shard of codes for one block of queries.
SHARD_BYTES = 4 * 1024 * 1024
QUERIES_PER_BLOCK = 8192

_MIN_QUERIES_PER_BLOCK = 128
_SEGMENT_BITS = 16
_WORKING_SET = 1_000_000
_EMPTY_KEY = np.iinfo(np.int64).max


def sign_code(vector: Column) -> Column:
    """Quantize a vector to one bit per element, set if the element is positive. Null and NaN map to 0."""

    def hex_byte_at(start: Column) -> Column:
        elements = [F.nanvl(F.get(vector, start + bit), F.lit(0.0)) for bit in range(8)]
        value = sum(
            F.when(element > 0, 128 >> bit).otherwise(0)
            for bit, element in enumerate(elements)
        )
        return F.lpad(F.hex(value), 2, "0")

    byte_starts = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(byte_starts, hex_byte_at), "")),
    )


def nearest_codes(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    code_col: str = "code",
) -> DataFrame:
    """Find each query's `k` nearest corpus rows by Hamming distance.

    Both inputs need an integer id and a binary code. Only `query_id`, `neighbour_id`, `distance` and a
    1-based `rank` are returned. Ties go to the smaller id, and a query that is also in the corpus matches
    itself. If the corpus has fewer than `k` rows, all are returned. Rows and queries with a null id or
    code are dropped, and short codes are zero-padded. Both inputs are deduplicated by id, keeping the
    smallest code.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = corpus.sparkSession
    ship_library(spark)

    def deduplicate_codes(df: DataFrame) -> DataFrame:
        codes = df.select(
            quoted_col(id_col).cast("bigint").alias("id"),
            quoted_col(code_col).alias("code"),
        ).dropna()
        return codes.groupBy("id").agg(F.min("code").alias("code"))

    # Only the k smallest ids per code can be neighbours, so drop the rest to avoid hot buckets.
    index_df = materialize_to_parquet(
        top_per_group(deduplicate_codes(corpus), ["code"], ["id"], k).select(
            "id", "code"
        )
    )
    query_df = materialize_to_parquet(deduplicate_codes(queries))
    (n_rows, row_width), (n_queries, query_width) = (
        df.selectExpr("count(*)", "coalesce(max(length(code)), 0)").first()
        for df in (index_df, query_df)
    )
    width = 2 * ceil(max(row_width, query_width, 1) / 2)
    n_shards = max(ceil(n_rows * width / SHARD_BYTES), 1)
    min_parallel_blocks = min(
        ceil(2 * spark.sparkContext.defaultParallelism / n_shards),
        n_queries // _MIN_QUERIES_PER_BLOCK,
    )
    n_blocks = max(ceil(n_queries / QUERIES_PER_BLOCK), min_parallel_blocks, 1)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        query_idx, row_idx, distances = MultiIndex(
            _segments(shard["code"], width)
        ).nearest(_segments(block["code"], width), k)
        return pa.table(
            {
                "query_id": block["id"].take(query_idx),
                "neighbour_id": shard["id"].take(row_idx),
                "distance": distances,
            }
        )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed_df = df.selectExpr(
            "*", f"int(pmod(xxhash64(id), {n_buckets})) AS {bucket_col}"
        )
        return bucketed_df.selectExpr(
            "*", f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}"
        ).groupBy("shard", "block")

    tiles = group_by_tile(index_df, "shard", n_shards, "block", n_blocks).cogroup(
        group_by_tile(query_df, "block", n_blocks, "shard", n_shards)
    )
    candidates_df = tiles.applyInArrow(
        search_shard, "query_id bigint, neighbour_id bigint, distance int"
    )
    return top_per_group(
        candidates_df, ["query_id"], ["distance", "neighbour_id"], k
    ).withColumnRenamed("place", "rank")


def _segments(codes: pa.ChunkedArray, width: int) -> np.ndarray:
    block = TextBlock.of(codes)
    padded = np.zeros((len(block), width), np.uint8)
    padded[np.arange(width) < block.sizes[:, None]] = block.data
    return padded.view(np.uint16)


@cache
def _flips(radius: int) -> np.ndarray:
    """Return all segment-wide bitmasks with exactly `radius` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << _SEGMENT_BITS)) == radius)


class MultiIndex:
    """An index of codes split into 16-bit segments, with one hash table per segment mapping values to rows."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._rows = [
            np.argsort(values, kind="stable").astype(np.int32) for values in codes.T
        ]
        self._offsets = [
            sizes_to_offsets(np.bincount(values, minlength=1 << _SEGMENT_BITS))
            for values in codes.T
        ]

    def nearest(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's `k` nearest rows as (query index, row index, distance). Ties go to the earlier row.

        Step s increases the search radius of one segment by one bit. Any code not yet seen exceeds the
        radius in every segment, so its total distance is greater than s. A query can therefore stop as
        soon as its k-th verified distance is at most s.
        """
        n_rows, n_segments = self._codes.shape
        k = min(k, n_rows)
        # Encode each neighbour as distance * n_rows + row index, so that keys sort in result order.
        top_k = np.full((len(queries), k), _EMPTY_KEY)
        active_queries = np.arange(len(queries) if k else 0)
        step = 0
        while len(active_queries):
            for query_idx, row_idx in self._probe(
                queries, active_queries, *divmod(step, n_segments)
            ):
                segment_distances = np.bitwise_count(
                    queries[query_idx] ^ self._codes[row_idx]
                )
                keys = segment_distances.sum(axis=1, dtype=np.int64) * n_rows + row_idx
                candidates = np.flatnonzero(keys < top_k[query_idx, -1])
                is_new = (
                    segment_distances[candidates].astype(np.int64) * n_segments
                    + np.arange(n_segments)
                ).min(axis=1) == step
                _merge_top_k(
                    top_k, query_idx[candidates[is_new]], keys[candidates[is_new]]
                )
            active_queries = active_queries[top_k[active_queries, -1] // n_rows > step]
            step = step + 1
        distances, row_idx = np.divmod(top_k.ravel(), max(n_rows, 1))
        return (
            np.repeat(np.arange(len(queries)), k),
            row_idx,
            distances.astype(np.int32),
        )

    def _probe(
        self, queries: np.ndarray, active_queries: np.ndarray, radius: int, segment: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, row) index pairs that differ in exactly `radius` bits of `segment`."""
        flip_masks = _flips(radius)
        offsets = self._offsets[segment]
        for batch in np.array_split(
            active_queries, ceil(len(active_queries) * len(flip_masks) / _WORKING_SET)
        ):
            buckets = (queries[batch, segment, None] ^ flip_masks).ravel()
            starts = offsets[buckets]
            counts = offsets[buckets + 1] - offsets[buckets]
            query_idx = np.repeat(batch, len(flip_masks))
            for start, end in batch_segments(
                sizes_to_offsets(counts), _WORKING_SET // self._codes.shape[1]
            ):
                row_idx = self._rows[segment][
                    concat_ranges(starts[start:end], counts[start:end])
                ]
                yield np.repeat(query_idx[start:end], counts[start:end]), row_idx


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, keys: np.ndarray) -> None:
    """Merge new keys into the sorted rows of `top_k` in place."""
    updated_queries = np.unique(query_idx)
    k = top_k.shape[1]
    query_idx = np.append(query_idx, np.repeat(updated_queries, k))
    keys = np.append(keys, top_k[updated_queries])
    order = np.lexsort([keys, query_idx])
    top_k[updated_queries] = keys[
        order[
            np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
        ]
    ]
