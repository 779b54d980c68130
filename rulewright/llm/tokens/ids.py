"""Token ids for a block of texts, and a cache that avoids re-encoding repeated pieces of text."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rulewright.llm.common.arrays import to_list_array, sizes_to_offsets
from rulewright.llm.common.texts import TextBlock

ID = np.dtype("<u4")

_BYTES_PER_ENTRY = 110
_CACHE_RETAIN_RATIO = 0.7


def id_type(packed: bool) -> str:
    """Return the Spark type of a token id column: an array, or binary (little-endian uint32) if `packed`."""
    return "binary" if packed else "array<int>"


@dataclass(frozen=True)
class Tokens:
    """A ragged array of token ids. The ids of text i are `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sequences: list[list[int]]) -> "Tokens":
        ids = np.array([token for sequence in sequences for token in sequence], ID)
        return cls(
            ids,
            sizes_to_offsets(
                np.array([len(sequence) for sequence in sequences], np.int64)
            ),
        )

    @classmethod
    def unpack(cls, packed: TextBlock) -> "Tokens":
        return cls(packed.data.view(ID), packed.offsets // ID.itemsize)

    def pack(self) -> TextBlock:
        return TextBlock(
            np.ascontiguousarray(self.ids, ID).view(np.uint8),
            self.offsets * ID.itemsize,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ended_by(self, end_id: int) -> "Tokens":
        return Tokens(
            np.insert(self.ids, self.offsets[1:], end_id),
            self.offsets + np.arange(len(self.offsets)),
        )

    def to_arrow(self, packed: bool) -> pa.Array:
        """Convert the ids to an Arrow array matching `id_type(packed)`."""
        if packed:
            return self.pack().to_arrow().cast(pa.binary())
        return to_list_array(self.ids.astype(np.int32), self.offsets)


class Encoder(Protocol):
    """A tokenizer that can be serialized and sent to Spark tasks."""

    vocabulary_size: int

    def encode(self, texts: TextBlock) -> Tokens: ...


class PieceCache:
    """A cache of token ids by piece, limited to `capacity` bytes.

    Eviction is LIFO, because frequent pieces tend to be seen first.
    """

    def __init__(self, encode_fn: Callable[[list[bytes]], Tokens], capacity: int):
        self._encode, self._capacity = encode_fn, capacity
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(
        self, vocabulary: TextBlock, codes: np.ndarray, offsets: np.ndarray
    ) -> Tokens:
        """Tokenize dictionary-encoded pieces: `codes` index into `vocabulary`, and `offsets` delimit the texts."""
        pieces = vocabulary.to_arrow()
        encoded = pa.array(
            [*map(self._known.get, vocabulary.to_list())], pa.large_binary()
        )
        if encoded.null_count:
            cache_misses = TextBlock.of(pieces.filter(encoded.is_null())).to_list()
            new_ids = self._encode(cache_misses).pack()
            encoded = pc.replace_with_mask(
                encoded, encoded.is_null(), new_ids.to_arrow()
            )
            self._remember(cache_misses, new_ids)
        piece_tokens = Tokens.unpack(TextBlock.of(encoded.take(codes)))
        return Tokens(piece_tokens.ids, piece_tokens.offsets[offsets])

    def _remember(self, pieces: list[bytes], ids: TextBlock) -> None:
        self._known.update(zip(pieces, ids.to_list(), strict=True))
        self._bytes += (
            sum(map(len, pieces)) + len(ids.data) + _BYTES_PER_ENTRY * len(pieces)
        )
        if self._bytes > self._capacity:
            while self._bytes > self._capacity * _CACHE_RETAIN_RATIO:
                piece, packed = self._known.popitem()
                self._bytes -= len(piece) + len(packed) + _BYTES_PER_ENTRY
