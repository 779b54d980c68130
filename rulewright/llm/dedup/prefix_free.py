"""Prefix-free parsing (Boucher et al., Algorithms for Molecular Biology 2019) for fixed-depth suffix sorting.

A *trigger* is a string of `width` bytes whose minimum rolling hash is at its first or last position
(a closed syncmer; Edgar, PeerJ 2021). This depends only on the string itself and, unlike hash-modulo
sampling, bounds the gap between triggers: every string of `depth` bytes contains a complete trigger.

A *phrase* runs from the start of one trigger to the end of the next. Its proper suffixes of at least
`width` bytes form a prefix-free set, and every suffix of the corpus begins with exactly one of them.
Corpus suffixes can therefore be sorted by the suffix array of the phrase dictionary, with ties broken
by the suffix array of the parse that follows the phrase.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rulewright.llm.common.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    splitmix64,
)
from rulewright.llm.common.texts import TextBlock

# One occurrence of a phrase. It owns the `count` consecutive suffixes from `start` that have at least
# `depth` bytes left in their text. Its closing trigger begins `lead` bytes after `start`.
PHRASE_FIELDS = [("start", "<i4"), ("count", "<i2"), ("lead", "<i2")]

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 128 * 1024


@dataclass(frozen=True)
class SuffixOrder:
    """Sorted corpus suffixes, each starting `offset` bytes after the start of `phrase`.

    `differs` flags suffixes whose first `depth` bytes differ from those of the previous suffix.
    """

    phrase: np.ndarray
    offset: np.ndarray
    differs: np.ndarray


@dataclass(frozen=True)
class Parser:
    """Parses texts into phrases and sorts their suffixes by the first `depth` bytes."""

    depth: int

    def __post_init__(self):
        if not 4 <= self.depth <= 1000:
            raise ValueError("the length of a repeat must be from 4 to 1000 bytes")

    @property
    def hashed_bytes(self) -> int:
        return min(8, self.depth // 4)

    @property
    def width(self) -> int:
        return (self.depth + self.hashed_bytes + 1) // 2

    @property
    def reach(self) -> int:
        """The maximum number of bytes a phrase's suffix can extend on either side of its trigger."""
        return self.depth - self.width

    @property
    def context_bytes(self) -> int:
        return self.depth + self.reach

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start position of every trigger."""
        hashes_per_trigger = self.width - self.hashed_bytes + 1
        positions = [np.zeros(0, np.int64)]
        for chunk_start in range(0, len(data) - self.width + 1, _CHUNK_BYTES):
            hashes = self._rolling_hashes(
                data[chunk_start : chunk_start + _CHUNK_BYTES + self.width - 1]
            )
            minima, window_size = hashes, 1
            while step := min(window_size, hashes_per_trigger - window_size):
                minima = np.minimum(minima[:-step], minima[step:])
                window_size = window_size + step
            is_trigger = (minima == hashes[: len(minima)]) | (
                minima == hashes[hashes_per_trigger - 1 :]
            )
            positions.append(chunk_start + np.flatnonzero(is_trigger))
        return np.concatenate(positions)

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute base-256 Karp-Rabin hashes by reading overlapping words, then mix them by multiplication."""
        padded = np.append(data, np.zeros(8, np.uint8))
        words = np.ndarray(len(data) - self.hashed_bytes + 1, "<u8", padded, strides=1)
        return (words * (_ODD_MULTIPLIER << (64 - 8 * self.hashed_bytes)) >> 32).astype(
            np.uint32
        )

    def parse(self, texts: TextBlock) -> np.ndarray:
        """Return the phrase occurrences (`PHRASE_FIELDS`) that own at least one suffix, in text order."""
        triggers = self.triggers(texts.data)
        rows = texts.row_at(triggers)
        first = np.maximum(np.append(-1, triggers)[:-1] + 1, texts.offsets[rows])
        last = np.minimum(triggers, texts.offsets[rows + 1] - self.depth)
        has_suffix = first <= last
        return np.rec.fromarrays(
            [
                field[has_suffix]
                for field in (first, last - first + 1, triggers - first)
            ],
            PHRASE_FIELDS,
        )

    def contexts(self, data: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """Return one row per phrase with the bytes its suffixes cover. The trigger starts at column `reach`."""
        if not len(phrases):
            return np.zeros((0, self.context_bytes), np.uint8)
        triggers = phrases["start"].astype(np.int64) + phrases["lead"]
        min_start = int(phrases["start"].min())
        padded = np.pad(data[min_start : triggers.max() + self.depth], self.reach)
        rows = sliding_window_view(padded, self.context_bytes)[triggers - min_start]
        start_cols = self.reach - phrases["lead"]
        masks = _prefix_masks(self.context_bytes)
        return (
            rows
            & masks[start_cols + phrases["count"] + self.depth - 1]
            & ~masks[start_cols]
        )

    def fingerprints(
        self, data: np.ndarray, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of each phrase's closing trigger and of its full context."""
        trigger_hashes, context_hashes = np.zeros((2, len(phrases)), np.uint64)
        batch_size = 8 * _CHUNK_BYTES // self.context_bytes
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(phrases), batch_size)
        ):
            rows = self.contexts(data, phrases[batch])
            extent = phrases["lead"][batch].astype(np.uint64) << 16 | phrases["count"][
                batch
            ].astype(np.uint64)
            trigger_hashes[batch] = _hash_rows(
                rows[:, self.reach : self.depth], np.zeros_like(extent)
            )
            context_hashes[batch] = _hash_rows(rows, splitmix64(extent))
        return trigger_hashes, context_hashes

    def order_suffixes(self, phrases: np.ndarray, contexts: np.ndarray) -> SuffixOrder:
        """Sort the suffixes owned by `phrases`, using the corresponding rows of `contexts`."""
        leads = phrases["lead"].astype(np.int64)
        counts = phrases["count"].astype(np.int64)
        phrase_ids = segment_ids(sizes_to_offsets(counts))
        offsets = concat_ranges(0, counts)
        bytes_to_trigger = leads[phrase_ids] - offsets

        # Deduplicate phrases so that the suffixes of each distinct phrase are sorted only once.
        phrase_keys = _ranks(contexts[:, : self.depth]) * (self.reach + 1) + leads
        _, entries, entry_ids = np.unique(
            phrase_keys, return_index=True, return_inverse=True
        )
        dictionary_ranks, entry_offsets = self._rank_dictionary(
            contexts[entries, : self.depth], leads[entries]
        )
        suffix_ranks = dictionary_ranks[
            entry_offsets[entry_ids[phrase_ids]] + bytes_to_trigger
        ]
        # Phrases are also prefix-free, so parse suffixes sort in the same order as their underlying bytes.
        parse_ranks = _ranks(contexts[:, self.reach :])

        order = np.argsort(suffix_ranks * len(phrases) + parse_ranks[phrase_ids])
        phrase_ids = phrase_ids[order]
        offsets = offsets[order]
        bytes_to_trigger = bytes_to_trigger[order]
        trailing_bytes = (
            contexts[phrase_ids, self.depth :]
            & _prefix_masks(self.reach)[self.reach - bytes_to_trigger]
        )
        return SuffixOrder(
            phrase_ids,
            offsets,
            run_starts(suffix_ranks[order], _as_strings(trailing_bytes)),
        )

    def _rank_dictionary(
        self, entries: np.ndarray, leads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the dictionary's inverse suffix array and each entry's offset into it.

        Each entry's suffixes are listed shortest first. Equal suffixes share a rank.
        """
        offsets = sizes_to_offsets(leads + 1)
        # No suffix is a prefix of another, so padding never affects the sort order.
        suffixes = sliding_window_view(
            np.pad(entries, ((0, 0), (0, self.reach))), self.depth, axis=1
        )
        return (
            _ranks(
                suffixes[segment_ids(offsets), self.reach - concat_ranges(0, leads + 1)]
            ),
            offsets,
        )


def _prefix_masks(width: int) -> np.ndarray:
    """Return a table of byte masks where row n keeps the first n of `width` bytes."""
    return np.tri(width + 1, width, -1, np.uint8) * np.uint8(255)


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def _ranks(rows: np.ndarray) -> np.ndarray:
    """Return the dense lexicographic rank of each row of bytes."""
    strings = _as_strings(rows)
    order = np.argsort(strings)
    ranks = np.empty(len(rows), np.int64)
    ranks[order] = np.cumsum(run_starts(strings[order])) - 1
    return ranks


def _hash_rows(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    for word in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8").T:
        hashes = splitmix64(hashes ^ word)
    return hashes
