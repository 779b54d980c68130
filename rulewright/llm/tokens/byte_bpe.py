"""Byte-level BPE encoding and decoding from a rank table. Ids match tiktoken's `encode_ordinary`."""

import base64
import heapq
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rulewright.llm.common.arrays import to_list_array, sizes_to_offsets
from rulewright.llm.common.texts import (
    Results,
    TextBlock,
    annotate,
    quoted_col,
    sanitize_utf8,
)
from rulewright.llm.tokens.ids import ID, PieceCache, Tokens, id_type
from rulewright.llm.tokens.pretokenize import split_pieces

# Vectorized merging is cheap, so only the most frequent pieces are worth caching.
CACHE_BYTES = 16 * 1024 * 1024

# Pieces up to this length use the vectorized matrix merge; longer ones are merged individually with a heap.
_MATRIX_BYTES = 48
_NO_MERGE = np.iinfo(np.int32).max


class ByteBpe:
    """A tokenizer defined by a mapping from token bytes to merge rank. The rank is also the token id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self.vocabulary_size = max(ranks.values()) + 1

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        """Load a `.tiktoken` file, where each line holds a base64-encoded token and its rank."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def __reduce__(self):
        return ByteBpe, (self._ranks,)

    def encode(self, texts: TextBlock) -> Tokens:
        pieces, offsets = split_pieces(texts)
        return self._cache.encode(*pieces.factorize(), offsets)

    def spell(self, ids: np.ndarray) -> TextBlock:
        """Look up the bytes of each token id."""
        tokens = self._tokens.take(np.minimum(ids, self.vocabulary_size))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        return TextBlock.of(tokens)

    def decode(self, tokens: Tokens) -> TextBlock:
        token_bytes = self.spell(tokens.ids)
        return TextBlock(token_bytes.data, token_bytes.offsets[tokens.offsets])

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._merge, CACHE_BYTES)

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(id_to_token.get, range(self.vocabulary_size + 1)), pa.large_binary()
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self._ranks[bytes([value])] for value in range(256)], np.int32)

    @cached_property
    def _pairs(self) -> np.ndarray:
        """The merge table: row 0 holds the sorted keys of all mergeable token pairs, row 1 the merged ranks."""
        ranks = self._ranks
        pairs = [
            (ranks[token[:split]] * self.vocabulary_size + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return np.array([*sorted(pairs), (self.vocabulary_size**2, _NO_MERGE)]).T.copy()

    def _rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys, ranks = self._pairs
        keys = left.astype(np.int64) * self.vocabulary_size + right
        indices = np.searchsorted(pair_keys, keys)
        return np.where(pair_keys[indices] == keys, ranks[indices], _NO_MERGE).astype(
            np.int32
        )

    def _merge(self, pieces: list[bytes]) -> Tokens:
        """Repeatedly merge each piece's lowest-ranked, leftmost pair. Pieces in the vocabulary skip merging."""
        block = TextBlock.of(pieces)
        starts, sizes = block.offsets[:-1], block.sizes
        # Allocate one slot per byte; each piece writes its ids starting at its own byte offset.
        slots = np.full(len(block.data), -1, np.int32)
        slots[starts] = [self._ranks.get(piece, -1) for piece in pieces]
        needs_merge = slots[starts] < 0
        for piece_idx in np.flatnonzero(needs_merge & (sizes > _MATRIX_BYTES)):
            ids = self._merge_by_heap(pieces[piece_idx])
            slots[starts[piece_idx] : starts[piece_idx] + len(ids)] = ids
        use_matrix = needs_merge & (sizes <= _MATRIX_BYTES)
        self._merge_by_matrix(
            self._byte_ids[block.data], starts[use_matrix], sizes[use_matrix], slots
        )
        filled_idx = np.flatnonzero(slots >= 0)
        return Tokens(
            slots[filled_idx].astype(ID), np.searchsorted(filled_idx, block.offsets)
        )

    def _merge_by_matrix(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        slots: np.ndarray,
    ) -> None:
        """Merge short pieces in vectorized passes, writing their ids to `slots`.

        Each pass applies one merge to all pieces of the same width. The next pass batches the results
        with the pieces that were already one token shorter.
        """
        max_width = int(sizes.max(initial=0))
        slot_starts = np.zeros(0, np.int64)
        ids = ranks = np.zeros((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_starts = starts[sizes == width]
            new_ids = symbols[new_starts[:, None] + np.arange(width)]
            # Column j holds the merge rank of tokens j and j + 1.
            new_ranks = self._rank_of_pairs(new_ids, np.roll(new_ids, -1, axis=1))
            slot_starts, ids, ranks = (
                np.append(slot_starts, new_starts),
                np.vstack([ids, new_ids]),
                np.vstack([ranks, new_ranks]),
            )
            ranks[:, -1] = _NO_MERGE
            can_merge = ranks.min(axis=1) != _NO_MERGE
            slots[slot_starts[~can_merge, None] + np.arange(width)] = ids[~can_merge]
            slot_starts, ids, ranks = (
                slot_starts[can_merge],
                ids[can_merge],
                ranks[can_merge],
            )
            rows, merge_idx = np.arange(len(slot_starts)), ranks.argmin(axis=1)
            ids[rows, merge_idx] = merged_ids = ranks[rows, merge_idx]
            ranks[rows, merge_idx - 1] = self._rank_of_pairs(
                ids[rows, merge_idx - 1], merged_ids
            )
            ranks[rows, merge_idx] = self._rank_of_pairs(
                merged_ids, ids[rows, (merge_idx + 2) % width]
            )
            keep_mask = np.arange(width) != merge_idx[:, None] + 1
            ids, ranks = (
                matrix[keep_mask].reshape(len(rows), width - 1)
                for matrix in (ids, ranks)
            )

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Merge a single piece using a min-heap of candidate pairs.

        Tokens form a linked list of byte ranges. A heap entry is stale once either of its tokens changes.
        """
        size = len(piece)
        token_ends: list[int | None] = [*range(1, size + 1), None]
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            end = token_ends[token_ends[start]]
            if (
                end is not None
                and (rank := self._ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := token_ends[start]) is not None and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = (
                    end,
                    None,
                    start,
                )
                push_candidate(start)
                if start:
                    push_candidate(prev_starts[start])
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(token_ends)
            if end is not None
        ]


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteBpe,
    *,
    text_col: str = "text",
    packed: bool = False,
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize `text_col`, adding `token_ids` (see `id_type` for `packed`) and `n_tokens`.

    `offsets` adds `token_starts`, each token's byte offset in the text. `round_trip` adds the same `decoded`
    column as `decode_ids`, without sending the ids to Python a second time.

    Rows are processed independently, with no shuffle. Null or empty text produces no tokens,
    special tokens are not used, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: TextBlock) -> Results:
        tokens = tokenizer_bc.value.encode(texts)
        results = {"token_ids": tokens.to_arrow(packed), "n_tokens": tokens.counts}
        if offsets:
            starts = tokenizer_bc.value.spell(tokens.ids).offsets[:-1] - np.repeat(
                texts.offsets[:-1], tokens.counts
            )
            results["token_starts"] = to_list_array(starts, tokens.offsets)
        if round_trip:
            results["decoded"] = tokenizer_bc.value.decode(tokens).to_arrow()
        return results

    optional_fields = ["token_starts array<int>"] * offsets + [
        "decoded binary"
    ] * round_trip
    schema = ", ".join(
        [f"token_ids {id_type(packed)}", "n_tokens bigint", *optional_fields]
    )
    return annotate(docs, sanitize_utf8(text_col), schema, encode)


def decode_ids(
    docs: DataFrame, tokenizer: ByteBpe, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode a packed or array column of token ids, adding the binary column `decoded`.

    A null array decodes to empty bytes, null ids are skipped, and an out-of-vocabulary id raises an error.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_packed(packed: TextBlock) -> Results:
        return {"decoded": tokenizer_bc.value.decode(Tokens.unpack(packed)).to_arrow()}

    def decode_lists(_: TextBlock, id_lists: pa.Array) -> Results:
        tokens = Tokens(
            id_lists.flatten().to_numpy().view(ID),
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        return decode_packed(tokens.pack())

    if isinstance(docs.select(quoted_col(ids_col)).schema[0].dataType, BinaryType):
        return annotate(docs, quoted_col(ids_col), "decoded binary", decode_packed)
    # Blocks are sized by text bytes, so pass placeholder text with one byte per id.
    placeholder_text = F.repeat(F.lit(" "), F.size(quoted_col(ids_col)))
    return annotate(
        docs,
        placeholder_text,
        "decoded binary",
        decode_lists,
        F.array_compact(quoted_col(ids_col)).cast("array<int>"),
    )
