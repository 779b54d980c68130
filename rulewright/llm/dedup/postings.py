"""Find overlap between texts using inverted-index postings of their keys or shingles.

Postings are pre-aggregated within each block of texts before the shuffle, so even a hot key that occurs
in a third of the corpus costs only one posting per block.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.llm.common.arrays import (
    segment_ids,
    batch_segments,
    run_offsets,
    run_starts,
)
from rulewright.llm.common.packets import (
    PACKET_SCHEMA,
    RecordType,
    shuffle_and_apply,
    group_count,
)
from rulewright.llm.common.texts import BLOCK_BYTES, TextBlock
from rulewright.llm.dedup.minhash import SYMBOL, MinHashScheme

POSTINGS_PER_BUCKET = 500_000

_KEY = RecordType("key", np.dtype([("key", "<u8"), ("node", "<i8")]))
_LINK = RecordType("link", np.dtype([("a", "<i8"), ("b", "<i8"), ("keys", "<i4")]))
_SHINGLE = RecordType(
    "shingle", np.dtype([("key", "<u8"), ("node", "<i8"), ("owner", "<i8")])
)
_MULTIPLE_OWNERS = -1


def link_by_shared_keys(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return links that connect all nodes (`node`, `signature`) that share a key.

    For each of its keys, node `a` is linked to one smaller node `b` with that key; `keys` counts the keys per link.
    """
    n_buckets = group_count(
        nodes, nodes.count() * scheme.keys_per_signature, POSTINGS_PER_BUCKET
    )
    block_size = ceil(POSTINGS_PER_BUCKET / scheme.keys_per_signature)

    def link_to_min_node(postings: np.ndarray) -> tuple[np.ndarray, pa.Table]:
        min_nodes = _aggregate_per_key(np.minimum, postings["key"], postings["node"])[0]
        is_linked = min_nodes != postings["node"]
        links = _sum_link_counts(
            _LINK.new(
                is_linked.sum(),
                a=postings["node"][is_linked],
                b=min_nodes[is_linked],
                keys=1,
            )
        )
        return postings.compress(~is_linked), _LINK.pack(links, links["a"] % n_buckets)

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block
            for batch in batches
            for block in pa.table(batch).to_batches(block_size)
        ):
            keys = scheme.keys(
                TextBlock.of(block["signature"])
                .data.view(SYMBOL)
                .reshape(-1, scheme.symbols)
            )
            node_ids = np.repeat(block["node"].to_numpy(), scheme.keys_per_signature)
            postings, links = link_to_min_node(
                _KEY.new(keys.size, key=keys.ravel(), node=node_ids)
            )
            yield from pa.concat_tables(
                [_KEY.pack(postings, postings["key"] % n_buckets), links]
            ).to_batches()

    def match_keys(packets: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [link_to_min_node(_KEY.unpack(packets))[1], _LINK.packets_in(packets)]
        )

    def count_keys(packets: pa.Table) -> pa.Table:
        links = _sum_link_counts(_LINK.unpack(packets))
        return pa.table({name: links[name].copy() for name in links.dtype.names})

    packets_df = nodes.select("node", "signature").mapInArrow(
        emit_packets, PACKET_SCHEMA
    )
    return shuffle_and_apply(
        shuffle_and_apply(packets_df, match_keys),
        count_keys,
        "a bigint, b bigint, keys int",
    )


def count_private_shingles(
    texts: DataFrame, total_shingles: int, scheme: MinHashScheme
) -> DataFrame:
    """Count, as `private`, the shingles of each `node`'s `text` that no other `owner` has. Omits nodes with none."""
    n_buckets = group_count(texts, total_shingles, POSTINGS_PER_BUCKET)

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = TextBlock.of(batch["text"])
            for start, end in batch_segments(block.offsets, BLOCK_BYTES):
                sets = scheme.shingle(block.rows(start, end))
                id_fields = {
                    name: batch[name].to_numpy()[start + segment_ids(sets.offsets)]
                    for name in ("node", "owner")
                }
                postings = _merge_shared_postings(
                    _SHINGLE.new(len(sets.hashes), key=sets.hashes, **id_fields)
                )
                yield from _SHINGLE.pack(
                    postings, postings["key"] % n_buckets
                ).to_batches()

    def count_per_node(packets: pa.Table) -> pa.Table:
        node_ids = _merge_shared_postings(_SHINGLE.unpack(packets))["node"]
        unique_nodes, counts = np.unique(
            node_ids[node_ids != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table({"node": unique_nodes, "private": counts})

    packets_df = texts.select("node", "owner", "text").mapInArrow(
        emit_packets, PACKET_SCHEMA
    )
    return (
        shuffle_and_apply(packets_df, count_per_node, "node bigint, private bigint")
        .groupBy("node")
        .agg(F.sum("private").alias("private"))
    )


def _aggregate_per_key(
    agg_func: np.ufunc, keys: np.ndarray, *columns: np.ndarray
) -> np.ndarray:
    """Aggregate each column by key and return the result for every posting, like a window function."""
    order = np.argsort(keys)
    offsets = run_offsets(run_starts(keys[order]))
    aggregated = np.empty((len(columns), len(keys)), np.int64)
    for result, values in zip(aggregated, columns):
        result[order] = np.repeat(
            agg_func.reduceat(values[order], offsets[:-1]), np.diff(offsets)
        )
    return aggregated


def _sum_link_counts(links: np.ndarray) -> np.ndarray:
    links = links.take(np.lexsort([links["b"], links["a"]]))
    starts = np.flatnonzero(run_starts(links["a"], links["b"]))
    return _LINK.new(
        len(starts),
        a=links["a"][starts],
        b=links["b"][starts],
        keys=np.add.reduceat(links["keys"], starts),
    )


def _merge_shared_postings(postings: np.ndarray) -> np.ndarray:
    """Replace all postings of each shingle that has several owners with a single `_MULTIPLE_OWNERS` sentinel."""
    indices = np.arange(len(postings))
    min_owner, neg_max_owner, first_idx = _aggregate_per_key(
        np.minimum, postings["key"], postings["owner"], -postings["owner"], indices
    )
    is_shared = min_owner != -neg_max_owner
    shared_keys = postings["key"][is_shared & (first_idx == indices)]
    sentinels = _SHINGLE.new(
        len(shared_keys), key=shared_keys, node=_MULTIPLE_OWNERS, owner=_MULTIPLE_OWNERS
    )
    return np.concatenate([postings.compress(~is_shared), sentinels])
