"""Detect and remove benchmark contamination in a text corpus.

Each task builds an FM-index per shard of text (see `fm_index`) and queries it for all benchmark windows,
so the corpus is read once and never shuffled. Words are runs of ASCII letters, digits and non-ASCII
characters, with A-Z lowercased.
"""

import string
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.functions.sql import unused_name
from rulewright.llm.common.arrays import (
    distinct,
    to_list_array,
    merge_spans,
    concat_ranges,
    run_sizes,
    run_starts,
)
from rulewright.llm.common.texts import (
    SPANS_TYPE,
    Results,
    TextBlock,
    Words,
    annotate,
    byte_set,
    quoted_col,
    spans_per_row,
)
from rulewright.llm.filters.fm_index import FmIndex
from rulewright.sources.scratch import materialize

# Approximate size of each benchmark broadcast. Larger benchmarks are processed in multiple passes.
BENCHMARK_PART_BYTES = 8 * 1024 * 1024

_BYTES_PER_ITEM = 32
_WORD_BYTES = byte_set(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)
_SEPARATOR, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark` (`item_id`, `text`).

    A window is `window_words` consecutive words of a benchmark item, or the whole item if it is shorter.
    A document word is a hit if it falls within a match of any window. Adds the columns `n_words`, `n_hit`,
    `item_ids` (distinct, ascending), `hit_spans` (maximal runs of hit words, as UTF-8 byte offsets) and
    `clean_text` (the text with those spans removed).

    Rows are processed independently. Null texts in either input have no words. Benchmark rows that
    share an id, including a null id, are treated as one item with multiple texts.
    """
    annotated_df, results_col = _with_results(docs, benchmark, window_words, text_col)
    new_columns = {
        name: F.col(results_col)[name]
        for name in ("n_words", "n_hit", "item_ids", "hit_spans")
    }
    clean_text = F.coalesce(
        F.col(results_col)["rest"].cast("string"), quoted_col(text_col)
    )
    return annotated_df.withColumns({**new_columns, "clean_text": clean_text}).drop(
        results_col
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from each document's text.

    Fully contaminated documents are dropped. Documents without hits are unchanged, even if empty or null.
    """
    annotated_df, results_col = _with_results(docs, benchmark, window_words, text_col)
    filtered_df = annotated_df.filter(
        f"{results_col}.n_hit = 0 OR {results_col}.n_hit < {results_col}.n_words"
    )
    return filtered_df.withColumn(
        text_col,
        F.coalesce(F.col(results_col)["rest"].cast("string"), quoted_col(text_col)),
    ).drop(results_col)


def _with_results(
    docs: DataFrame, benchmark: DataFrame, window_words: int, text_col: str
) -> tuple[DataFrame, str]:
    """Add a struct column of match results, and return the DataFrame and that column's name."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    n_parts = ceil(total_bytes / BENCHMARK_PART_BYTES)
    ids_type = f"array<{items_df.schema['item_id'].dataType.simpleString()}>"
    schema = f"n_words bigint, n_hit bigint, new_ids {ids_type}, hit_words {SPANS_TYPE}, hit_spans {SPANS_TYPE}, rest binary"

    empty_results = F.array().cast(ids_type).alias("item_ids"), F.array().cast(
        SPANS_TYPE
    ).alias("hit_words")
    results_col = unused_name("results", docs.columns)
    columns = [f"column_{i}" for i in range(len(docs.columns))]
    annotated_df = docs.toDF(*columns).select("*", *empty_results)
    text = F.col(columns[docs.columns.index(text_col)])
    for part in range(n_parts):
        window_index = _WindowIndex(
            items_df.filter(
                f"pmod(xxhash64(item_id, text), {n_parts}) = {part}"
            ).toArrow(),
            window_words,
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(window_index)

        def search(
            texts: TextBlock, earlier: pa.Array, broadcast_index=broadcast_index
        ) -> Results:
            return broadcast_index.value.search(texts, earlier)

        # Checkpoint between passes so that an executor does not hold several benchmark parts at once.
        annotated_df = annotate(
            materialize(annotated_df) if part else annotated_df,
            text,
            schema,
            search,
            F.col("hit_words"),
        )
        annotated_df = annotated_df.withColumn(
            "item_ids", F.array_sort(F.array_union("item_ids", "new_ids"))
        )
    results_struct = F.struct("n_words", "n_hit", "item_ids", "hit_spans", "rest")
    return (
        annotated_df.select(*columns, results_struct).toDF(*docs.columns, results_col),
        results_col,
    )


def _words(texts: TextBlock) -> Words:
    return Words(texts.ascii_lower(), texts.look_up(_WORD_BYTES))


class _WindowIndex:
    """Inverted index from distinct benchmark windows, encoded as rows of symbols, to the items containing them."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _words(TextBlock.of(items["text"]))
        self._vocabulary = words.vocabulary.to_arrow()
        self._item_ids = items["item_id"].combine_chunks()

        window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        ends = concat_ranges(words.offsets[1:] - window_counts, window_counts) + 1
        item_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        windows = np.zeros((len(ends), window_words), np.int32)
        for offset in range(1, window_words + 1):
            in_bounds = ends - offset >= words.offsets[item_indices]
            windows[in_bounds, -offset] = (
                words.codes[ends[in_bounds] - offset] + _FIRST_WORD
            )

        order = np.lexsort(windows.T)
        is_group_start = run_starts(*windows[order].T)
        self._windows = windows[order[is_group_start]]
        self._lengths = np.count_nonzero(self._windows, axis=1)
        self._items = item_indices[order]
        self._item_offsets = np.append(np.flatnonzero(is_group_start), len(order))

    def search(self, texts: TextBlock, earlier: pa.Array) -> Results:
        """Search a shard of texts and merge the matches with the word spans from `earlier` passes."""
        words = _words(texts)
        window_ids, span_starts = self._occurrences(words)
        rows = words.rows[span_starts]
        span_ends = span_starts + self._lengths[window_ids]

        prev_rows = earlier.value_parent_indices().to_numpy()
        prev_spans = earlier.flatten()
        prev_starts, prev_ends = (
            words.offsets[prev_rows] + prev_spans.field(name).to_numpy()
            for name in ("start", "end")
        )
        hit_rows, span_starts, span_ends = merge_spans(
            np.append(rows, prev_rows),
            np.append(span_starts, prev_starts),
            np.append(span_ends, prev_ends),
        )
        n_hit = np.bincount(hit_rows, span_ends - span_starts, len(texts)).astype(
            np.int64
        )
        byte_starts = words.starts[span_starts]
        byte_ends = words.ends[span_ends - 1]
        return {
            "n_words": words.counts,
            "n_hit": n_hit,
            "new_ids": self._ids_per_row(rows, window_ids, len(texts)),
            "hit_words": spans_per_row(hit_rows, span_starts, span_ends, words.offsets),
            "hit_spans": spans_per_row(hit_rows, byte_starts, byte_ends, texts.offsets),
            "rest": texts.without(byte_starts, byte_ends)
            .to_arrow()
            .take(pa.array(np.arange(len(texts)), mask=n_hit == 0)),
        }

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return all window matches as (window index, index of the first matched word in the shard)."""
        benchmark_codes = pc.index_in(
            words.vocabulary.to_arrow(), self._vocabulary
        ).fill_null(_SEPARATOR - _FIRST_WORD)
        symbols = (benchmark_codes.to_numpy() + _FIRST_WORD)[words.codes]
        # Index only runs of benchmark words long enough to contain a window. Collapse the rest into separators.
        is_run_start = run_starts(symbols == _SEPARATOR, words.rows)
        min_length = self._lengths.min(initial=self._windows.shape[1])
        indexed_positions = np.flatnonzero(
            (symbols != _SEPARATOR) & (run_sizes(is_run_start) >= min_length)
        )
        separator_positions = np.flatnonzero(is_run_start[indexed_positions])
        text = np.insert(symbols[indexed_positions], separator_positions, _SEPARATOR)

        is_present = (
            np.bincount(
                np.append(text, 0), minlength=len(self._vocabulary) + _FIRST_WORD
            )
            > 0
        )
        candidates = np.flatnonzero(is_present[self._windows].all(axis=1))
        matches, positions = FmIndex(text, len(is_present)).search(
            self._windows[candidates]
        )
        return (
            candidates[matches],
            np.insert(indexed_positions, separator_positions, -1)[positions],
        )

    def _ids_per_row(
        self, rows: np.ndarray, window_ids: np.ndarray, n_rows: int
    ) -> pa.Array:
        stride = len(self._items) + len(self._item_ids) + 1
        rows, window_ids = np.divmod(distinct(rows * stride + window_ids), stride)
        counts = self._item_offsets[window_ids + 1] - self._item_offsets[window_ids]
        item_indices = self._items[
            concat_ranges(self._item_offsets[window_ids], counts)
        ]
        rows, item_indices = np.divmod(
            distinct(np.repeat(rows, counts) * stride + item_indices), stride
        )
        return to_list_array(
            self._item_ids.take(item_indices),
            np.searchsorted(rows, np.arange(n_rows + 1)),
        )
