"""Exact substring deduplication by suffix sorting (see `prefix_free`), keeping the first occurrence.

Equal substrings share their first trigger, so suffixes can be sorted independently for each trigger:

1. Parse each shard of the corpus. A *context* is a phrase plus the part of the following parse that its
   suffixes cover. Fingerprint each shard's distinct contexts and shuffle the fingerprints by trigger.
2. Compare fingerprints. If a context occurred earlier, all its suffixes are duplicates. If it is the only
   context for its trigger, none are. Only the rest, at the boundaries of repeats, are *candidates*
   (`_CONTESTED`) for byte-level comparison.
3. Fetch the bytes of the candidate contexts from their shards.
4. Sort their suffixes using the dictionary and parse suffix arrays, so that equal substrings are adjacent.
5. Remove the spans found in steps 1, 2 and 4 from each shard.

The text is shuffled once, and steps 1, 3 and 5 reuse that shuffle output.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulewright.functions.sql import unused_name
from rulewright.llm.common.arrays import (
    merge_spans,
    batch_segments,
    concat_ranges,
    run_offsets,
    run_sizes,
    run_starts,
)
from rulewright.llm.common.packets import PACKET_SCHEMA, RecordType, shuffle_and_apply
from rulewright.llm.common.texts import SPANS_TYPE, TextBlock, quoted_col, spans_per_row
from rulewright.llm.dedup.prefix_free import PHRASE_FIELDS, Parser
from rulewright.operators.common.lookup import lookup_join
from rulewright.sources.scratch import materialize_to_parquet
from rulewright.sources.shipping import ship_library

SHARD_BYTES = 3 * 1024 * 1024
SHARDS_PER_BUCKET = 2

# The boundary of a passage shared by many documents has one context per document, which causes skew. Above
# this limit a trigger is a hot key (`crowded`): its contexts are exploded into individual suffixes, which are
# distributed across all buckets.
MAX_CONTEXTS_PER_TRIGGER = 1000

_MIN_SHARD_BYTES = 128 * 1024
_BYTES_PER_ROW = 64
_SORTED_BYTES = 32 * 1024 * 1024
_NULL_ID = np.iinfo(np.int64).max
_ROW_KEY = ["doc", "draw"]

# Contexts are grouped by `key`. Together, `doc`, `shard` and `start` give the position in the corpus.
_OCCURRENCE_FIELDS = [("key", "<u4"), ("doc", "<i8"), ("shard", "<i4"), *PHRASE_FIELDS]
_FINGERPRINT = RecordType(
    "fingerprint", np.dtype([*_OCCURRENCE_FIELDS, ("context", "<u8")])
)
_CONTESTED = RecordType("contested", np.dtype([*PHRASE_FIELDS, ("crowded", "?")]))
_SPAN = RecordType(
    "span", np.dtype([("shard", "<i4"), ("start", "<i4"), ("end", "<i4")])
)

_RESULT_SCHEMA = (
    f"n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_bytes binary"
)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_bytes`, `n_removed`, `removed_spans` (maximal, in UTF-8 bytes) and the remaining `kept_bytes`.

    A byte is removed if it is part of a `min_bytes`-byte substring that also occurs earlier: in a document
    with a smaller integer id, or at a lower offset in the same document. Substrings never cross document
    boundaries, may overlap, and are matched against the original input. With `whole_characters`, spans
    are expanded to UTF-8 character boundaries.

    Null ids sort last, and ties on id are broken by a hash of the text. Among duplicate rows, one copy
    counts as the first occurrence. Null text is treated as empty.
    """
    annotated_df, result_col = _with_results(
        docs, Parser(min_bytes), whole_characters, id_col, text_col
    )
    return annotated_df.withColumns(
        {
            name: F.col(result_col)[name]
            for name in StructType.fromDDL(_RESULT_SCHEMA).names
        }
    ).drop(result_col)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans reported by `find_repeats`, expanded to character boundaries, from each document.

    Documents left with only whitespace are dropped. Those without repeats are unchanged, even if empty or null.
    """
    annotated_df, result_col = _with_results(
        docs, Parser(min_bytes), True, id_col, text_col
    )
    is_unchanged = F.col(result_col)["n_removed"] == 0
    deduped_text = F.col(result_col)["kept_bytes"].cast("string")
    deduped_df = annotated_df.withColumn(
        text_col, F.when(is_unchanged, quoted_col(text_col)).otherwise(deduped_text)
    )
    return deduped_df.filter(is_unchanged | deduped_text.rlike(r"\S")).drop(result_col)


def _with_results(
    docs: DataFrame, parser: Parser, whole_characters: bool, id_col: str, text_col: str
) -> tuple[DataFrame, str]:
    """Add a `_RESULT_SCHEMA` struct column and return the DataFrame along with that column's name."""
    ship_library(docs.sparkSession)
    aliases = [
        "text" if name == text_col else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    doc_id = F.coalesce(quoted_col(id_col).cast("bigint"), F.lit(_NULL_ID))
    row_hash = F.shiftrightunsigned(F.xxhash64(doc_id, quoted_col(text_col)), 11)
    sharded_df, n_shards = _with_shards(
        docs.select("*", doc_id, row_hash).toDF(*aliases, "doc", "draw")
    )
    job = _RepeatDetectionJob(
        parser, ceil(n_shards / SHARDS_PER_BUCKET), whole_characters
    )

    def apply_to_shards(
        packets_df: DataFrame, func, schema: str | StructType
    ) -> DataFrame:
        grouped = sharded_df.toDF(*sharded_df.columns).groupBy("shard")
        return grouped.cogroup(packets_df.groupBy("to")).applyInArrow(
            lambda rows, packets: func(_Shard(rows), packets), schema
        )

    fingerprints_df = sharded_df.groupBy("shard").applyInArrow(
        lambda rows: job.send_fingerprints(_Shard(rows)), PACKET_SCHEMA
    )
    candidates_df = apply_to_shards(
        shuffle_and_apply(fingerprints_df, job.compare_fingerprints),
        job.send_contested,
        PACKET_SCHEMA,
    )
    schema = StructType(sharded_df.schema.fields[: len(aliases)]).add(
        "results", StructType.fromDDL(_RESULT_SCHEMA)
    )
    annotated_df = apply_to_shards(
        shuffle_and_apply(candidates_df, job.sort_suffixes), job.cut, schema
    )
    result_col = unused_name("results", docs.columns)
    return annotated_df.toDF(*docs.columns, result_col), result_col


def _with_shards(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a `shard` column and return the DataFrame along with the shard count derived from its size in bytes."""
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _BYTES_PER_ROW
    )
    sizes_df = df.groupBy(*_ROW_KEY).agg(
        F.sum(row_bytes).alias("bytes"), F.max(row_bytes).alias("each")
    )
    total_bytes, max_duplicate_bytes = sizes_df.selectExpr(
        "coalesce(sum(bytes), 1)", "coalesce(max(bytes - each), 0)"
    ).first()
    min_shards = min(
        4 * df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _MIN_SHARD_BYTES,
    )
    n_shards = max(ceil(total_bytes / SHARD_BYTES), min_shards)
    # Range-partition on the row hash (`draw`) so the order of rows with equal ids is independent of the shard count.
    shard = F.floor(F.col("draw") / float(2**53) * n_shards)
    if max_duplicate_bytes <= SHARD_BYTES:
        return df.withColumn("shard", shard), n_shards

    # Duplicates of a single row would make its shard too large, so move all but the first to later shards.
    # Results are unaffected because the first copy contains all their substrings. Materialize the DataFrame
    # to keep the nondeterministic ids that distinguish the copies stable.
    df = materialize_to_parquet(df.withColumn("copy", F.monotonically_increasing_id()))
    first_copies_df = (
        df.groupBy(*_ROW_KEY)
        .agg(F.min("copy").alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    overflow_shard = F.when(
        F.col("copy") > F.col("first"),
        n_shards + F.pmod(F.xxhash64("copy"), F.lit(n_shards)),
    )
    df = lookup_join(df, first_copies_df, _ROW_KEY, "left").withColumn(
        "shard", overflow_shard.otherwise(shard)
    )
    return df.drop("copy", "first", "copies"), n_shards


class _Shard:
    """The rows of one shard, sorted so that every step sees the same order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc", "ascending"), ("draw", "ascending")])
        self.texts = TextBlock.of(self.rows["text"])

    def records(
        self,
        kind: RecordType,
        phrases: np.ndarray,
        keys: np.ndarray,
        contexts: np.ndarray,
    ) -> np.ndarray:
        doc_ids = self.rows["doc"].to_numpy()[self.texts.row_at(phrases["start"])]
        position_fields = {
            "doc": doc_ids,
            "shard": self.rows["shard"][0].as_py(),
            **_phrase_fields(phrases),
        }
        return kind.new(
            len(phrases), key=keys >> 32, context=contexts, **position_fields
        )


@dataclass(frozen=True)
class _RepeatDetectionJob:
    """Implements the five deduplication steps. Spans are keyed by shard and forwarded to the final step."""

    parser: Parser
    buckets: int
    whole_characters: bool

    @property
    def _spelled(self) -> RecordType:
        return RecordType(
            "spelled",
            np.dtype(
                [*_OCCURRENCE_FIELDS, ("context", "u1", self.parser.context_bytes)]
            ),
        )

    def send_fingerprints(self, shard: _Shard) -> pa.Table:
        phrases = self.parser.parse(shard.texts)
        return self._send_distinct(
            shard, phrases, *self.parser.fingerprints(shard.texts.data, phrases)
        )

    def compare_fingerprints(self, packets: pa.Table) -> pa.Table:
        distinct, duplicates = _split_by_context(_FINGERPRINT.unpack(packets))
        group_sizes = run_sizes(run_starts(distinct["key"]))
        candidates = distinct[group_sizes > 1]
        group_sizes = group_sizes[group_sizes > 1]
        requests = _CONTESTED.new(
            len(group_sizes),
            crowded=group_sizes > MAX_CONTEXTS_PER_TRIGGER,
            **_phrase_fields(candidates),
        )
        span_packets = [self._spans_of(duplicates), _SPAN.packets_in(packets)]
        return pa.concat_tables(
            [_CONTESTED.pack(requests, candidates["shard"]), *span_packets]
        )

    def send_contested(self, shard: _Shard, packets: pa.Table) -> pa.Table:
        data = shard.texts.data
        requests = _CONTESTED.unpack(packets)
        requests = requests[np.argsort(requests["start"])]
        regular = requests[~requests["crowded"]]
        skewed = requests[requests["crowded"]]
        trigger_hashes, _ = self.parser.fingerprints(data, regular)
        candidates = shard.records(
            self._spelled, regular, trigger_hashes, self.parser.contexts(data, regular)
        )
        output_packets = [
            self._spelled.pack(candidates, trigger_hashes % self.buckets),
            _SPAN.packets_in(packets),
        ]
        batch_size = _SORTED_BYTES // (
            self.parser.reach * 4 * _FINGERPRINT.dtype.itemsize
        )
        for start in range(0, len(skewed), batch_size):
            suffixes = _single_suffixes(skewed[start : start + batch_size])
            _, suffix_hashes = self.parser.fingerprints(data, suffixes)
            output_packets.append(
                self._send_distinct(shard, suffixes, suffix_hashes, suffix_hashes)
            )
        return pa.concat_tables(output_packets)

    def sort_suffixes(self, packets: pa.Table) -> pa.Table:
        _, duplicate_suffixes = _split_by_context(_FINGERPRINT.unpack(packets))
        spans = [self._covered_by(duplicate_suffixes)]
        candidates = self._spelled.unpack(packets)
        candidates = candidates[
            np.lexsort(
                [candidates[field] for field in ("start", "shard", "doc", "key")]
            )
        ]
        group_offsets = run_offsets(run_starts(candidates["key"]))
        for start, end in batch_segments(
            group_offsets, _SORTED_BYTES // (self.parser.reach * self.parser.depth)
        ):
            spans.append(
                self._repeated_suffixes(
                    candidates[group_offsets[start] : group_offsets[end]]
                )
            )
        spans = np.concatenate(spans)
        return pa.concat_tables(
            [_SPAN.pack(spans, spans["shard"]), _SPAN.packets_in(packets)]
        )

    def cut(self, shard: _Shard, packets: pa.Table) -> pa.Table:
        texts, spans = shard.texts, _SPAN.unpack(packets)
        # Spans were merged by shard offset, so a span may cross document boundaries.
        first_rows = texts.row_at(spans["start"])
        n_rows = texts.row_at(spans["end"] - 1) - first_rows + 1
        rows = concat_ranges(first_rows, n_rows)
        spans = np.repeat(spans, n_rows)
        rows, spans = rows[texts.sizes[rows] > 0], spans[texts.sizes[rows] > 0]
        starts = np.maximum(spans["start"], texts.offsets[rows])
        ends = np.minimum(spans["end"], texts.offsets[rows + 1])
        if self.whole_characters:
            is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
            is_continuation_byte[texts.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation_byte[starts]
                ends = ends + is_continuation_byte[ends]
        rows, starts, ends = merge_spans(rows, starts, ends)
        deduped_texts = texts.without(starts, ends)
        results = {
            "n_bytes": texts.sizes,
            "n_removed": texts.sizes - deduped_texts.sizes,
            "removed_spans": spans_per_row(rows, starts, ends, texts.offsets),
            "kept_bytes": deduped_texts.to_arrow().cast(pa.binary()),
        }
        input_table = shard.rows.drop_columns(["doc", "draw", "shard"])
        return input_table.append_column(
            "results", pa.record_batch(results).to_struct_array()
        )

    def _send_distinct(
        self,
        shard: _Shard,
        phrases: np.ndarray,
        keys: np.ndarray,
        context_hashes: np.ndarray,
    ) -> pa.Table:
        """Send each context's first occurrence to its key's bucket and emit removal spans for the duplicates.

        `phrases` must be in text order.
        """
        records = shard.records(_FINGERPRINT, phrases, keys, context_hashes)
        is_first = np.zeros(len(records), bool)
        is_first[np.unique(context_hashes, return_index=True)[1]] = True
        fingerprint_packets = _FINGERPRINT.pack(
            records.compress(is_first), keys[is_first] % self.buckets
        )
        return pa.concat_tables(
            [fingerprint_packets, self._spans_of(records.compress(~is_first))]
        )

    def _repeated_suffixes(self, candidates: np.ndarray) -> np.ndarray:
        """Return the spans of duplicate suffixes, excluding the first occurrence of each.

        Each trigger's contexts must be in corpus order.
        """
        order = self.parser.order_suffixes(candidates, candidates["context"])
        positions = order.phrase * self.parser.depth + order.offset
        group_offsets = run_offsets(order.differs)
        is_duplicate = positions > np.repeat(
            np.minimum.reduceat(positions, group_offsets[:-1]), np.diff(group_offsets)
        )
        starts = (
            candidates["start"][order.phrase[is_duplicate]] + order.offset[is_duplicate]
        )
        return _merge_span_records(
            candidates["shard"][order.phrase[is_duplicate]],
            starts,
            starts + self.parser.depth,
        )

    def _covered_by(self, phrases: np.ndarray) -> np.ndarray:
        return _merge_span_records(
            phrases["shard"],
            phrases["start"],
            phrases["start"] + phrases["count"] + self.parser.depth - 1,
        )

    def _spans_of(self, phrases: np.ndarray) -> pa.Table:
        spans = self._covered_by(phrases)
        return _SPAN.pack(spans, spans["shard"])


def _phrase_fields(records: np.ndarray) -> dict[str, np.ndarray]:
    return {name: records[name] for name, _ in PHRASE_FIELDS}


def _merge_span_records(
    shards: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    shards, starts, ends = merge_spans(shards, starts, ends)
    return _SPAN.new(len(shards), shard=shards, start=starts, end=ends)


def _split_by_context(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split records into the first occurrence of each context, sorted by key, and the duplicates.

    Records whose key appears only once are dropped.
    """
    order = np.argsort(records["key"])
    records = records.take(order[run_sizes(run_starts(records["key"][order])) > 1])
    records = records.take(
        np.lexsort(
            [records[field] for field in ("start", "shard", "doc", "context", "key")]
        )
    )
    is_first = run_starts(records["key"], records["context"])
    return records.compress(is_first), records.compress(~is_first)


def _single_suffixes(phrases: np.ndarray) -> np.ndarray:
    suffixes = np.repeat(phrases, phrases["count"])
    offsets = concat_ranges(0, phrases["count"])
    suffixes["start"] += offsets
    suffixes["lead"] -= offsets
    suffixes["count"] = 1
    return suffixes
