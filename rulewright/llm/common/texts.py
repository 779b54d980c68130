"""Texts as blocks of bytes, so that tasks work on whole arrays and never loop over characters."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rulewright.functions.sql import quote_name, unused_name
from rulewright.llm.common.arrays import (
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    batch_segments,
)
from rulewright.sources.shipping import ship_library

# A task holds working arrays for this much text at a time, or for one longer text.
BLOCK_BYTES = 2 * 1024 * 1024

# Half-open ranges that count from 0.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

Results = Mapping[str, np.ndarray | pa.Array]


def byte_set(members: bytes) -> np.ndarray:
    """A lookup table that tells for each byte value whether it is one of `members`."""
    return np.isin(np.arange(256), list(members))


NOT_WHITE_SPACE = ~byte_set(b" \t\n\v\f\r")


@dataclass(frozen=True)
class TextBlock:
    """Byte strings laid end to end: string i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray | list) -> "TextBlock":
        """The bytes of strings or binaries, with null as empty."""
        if isinstance(strings, list):
            strings = pa.array(strings, pa.large_binary())
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        if not len(strings):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self, first: int, end: int) -> "TextBlock":
        offsets = self.offsets[first : end + 1]
        return TextBlock(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """The string that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def look_up(self, table: np.ndarray) -> np.ndarray:
        """Every byte's entry in a table of 256 flags or bytes."""
        return np.frombuffer(
            self.data.tobytes().translate(table.tobytes()), table.dtype
        )

    def ascii_lower(self) -> "TextBlock":
        return TextBlock(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "TextBlock":
        """The strings less some spans of `data`, which are in order, disjoint and each within one string."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        kept = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return TextBlock(self.data[kept], self.offsets - removed_before)

    def to_arrow(self, kind: pa.DataType = pa.large_binary()) -> pa.Array:
        """The strings as `large_binary` or `large_string`, without a copy."""
        return pa.Array.from_buffers(
            kind, len(self), [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        )

    def to_list(self) -> list[bytes]:
        return self.to_arrow().to_numpy(zero_copy_only=False).tolist()

    def factorize(self) -> tuple["TextBlock", np.ndarray]:
        """The distinct strings, and for every string its number among them."""
        encoded = self.to_arrow().dictionary_encode()
        return TextBlock.of(encoded.dictionary), encoded.indices.to_numpy()


class Words:
    """The maximal runs of a block's bytes that are flagged `inside`, also cut between texts and at `cuts`.

    `starts` and `ends` are byte positions in the block, `offsets` tell where each text's words begin,
    and `codes` are the words' numbers in `vocabulary`, the block's distinct words.
    """

    def __init__(
        self, block: TextBlock, inside: np.ndarray, cuts: np.ndarray | None = None
    ):
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[block.offsets] = False
        if cuts is not None:
            joined[cuts] = False
        self.starts = np.flatnonzero(inside & ~joined[:-1])
        self.ends = np.flatnonzero(inside & ~joined[1:]) + 1
        self.offsets = np.searchsorted(self.starts, block.offsets)
        self.vocabulary, self.codes = TextBlock(
            block.data[inside], sizes_to_offsets(self.ends - self.starts)
        ).factorize()

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The text of each word."""
        return segment_ids(self.offsets)


def spans_per_row(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Ordered spans of a flat array as a column of `SPANS`, each counted from the start of its own row."""
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(rows, np.arange(len(offsets))))


def quoted_col(column: str) -> Column:
    """A top-level column, whatever characters its name holds."""
    return F.col(quote_name(column))


def sanitize_utf8(column: str) -> Column:
    """A text column with U+FFFD in place of bytes that are not UTF-8."""
    return F.make_valid_utf8(quoted_col(column).cast("string"))


def annotate(
    rows: DataFrame,
    text: Column,
    schema: str,
    compute: Callable[..., Results],
    *extras: Column,
) -> DataFrame:
    """Add the columns of `schema`, which `compute(block, *extras)` gives for each `TextBlock` of `text`.

    Only `text` and `extras` travel to Python, so the other columns may have any name and type.
    """
    ship_library(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(fields))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *others = batch.flatten()
            whole = TextBlock.of(texts)
            for first, end in batch_segments(whole.offsets, BLOCK_BYTES):
                results = compute(
                    whole.rows(first, end), *(other[first:end] for other in others)
                )
                columns = [
                    pa.array(results[field.name]).cast(field.type)
                    for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    inputs = F.struct(
        *(
            column.alias(f"input_{place}")
            for place, column in enumerate([text, *extras])
        )
    )
    results = unused_name("results", [*rows.columns, *fields.names])
    # No filter is pushed through a generator, so filtering on a result does not compute it twice.
    computed = rows.withColumn(
        results, F.explode_outer(F.array(F.arrow_udf(run, fields)(inputs)))
    )
    return computed.withColumns(
        {name: F.col(results)[name] for name in fields.names}
    ).drop(results)
