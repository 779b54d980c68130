"""Shingle sets, b-bit MinHash signatures (Li and König, WWW 2010), and a Hamming join on the signatures."""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise, product
from math import comb

import numpy as np
import xxhash

from rulewright.llm.common.arrays import (
    distinct,
    sizes_to_offsets,
    segment_ids,
    batch_segments,
    concat_ranges,
    run_starts,
    splitmix64,
)
from rulewright.llm.common.texts import NOT_WHITE_SPACE, TextBlock, Words

# A signature stores 16 bits of each minimum hash.
SYMBOL = np.dtype("<u2")

_MAX_CHUNKS, _MAX_CHUNK_SYMBOLS = 64, 8
_CACHED_SHINGLES = 32_768
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored as sorted 64-bit hashes: the set for text i is `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]


@dataclass(frozen=True)
class MinHashScheme:
    """Matches texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    A signature has `chunks` chunks of `chunk_symbols` symbols. If two signatures differ in at most
    `max_distance` symbols, then by the pigeonhole principle some chunk has at most `chunk_errors` mismatches.
    Masking every combination of that many symbols in every chunk guarantees that the two share a key
    (Norouzi, Punjani and Fleet, CVPR 2012). A lower `percent` needs more chunks; see `for_similarity`.
    """

    percent: int = 75
    shingle_words: int = 5
    chunks: int = 40
    chunk_symbols: int = 5
    chunk_errors: int = 1

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and 0 <= self.chunk_errors < self.chunk_symbols
        ):
            raise ValueError(
                "the similarity is a percentage, and a chunk needs more symbols than errors"
            )

    @classmethod
    def for_similarity(
        cls, percent: int, shingle_words: int = 5, miss_probability: float = 2.5e-6
    ) -> "MinHashScheme":
        """Return the scheme with the longest, then fewest, chunks whose false negative rate is within `miss_probability`."""
        for chunk_symbols, chunks in product(
            range(_MAX_CHUNK_SYMBOLS, 1, -1), range(1, _MAX_CHUNKS + 1)
        ):
            scheme = cls(percent, shingle_words, chunks, chunk_symbols)
            if scheme.miss_probability <= miss_probability:
                return scheme
        raise ValueError(
            f"a similarity of {percent}% needs more than {_MAX_CHUNKS} chunks"
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        return self.chunks * comb(self.chunk_symbols, self.chunk_errors)

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the similarity threshold exceeds `max_distance` (2e-6 by default)."""
        p_mismatch = 1 - self.percent / 100
        n = self.symbols
        return sum(
            comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(self.max_distance + 1, n + 1)
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        return (
            splitmix64(
                np.arange(1, self.symbols + 1, dtype=np.uint64) * _ODD_MULTIPLIER
            ).astype(np.uint32)
            | 1
        )

    def similar(
        self, intersection_size: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def shingle(self, texts: TextBlock) -> ShingleSets:
        """Build shingle sets, splitting on ASCII whitespace and lowercasing A-Z. A text with too few words is one shingle."""
        words = Words(texts.ascii_lower(), texts.look_up(NOT_WHITE_SPACE))
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary.to_list()), np.uint64
        )
        # Zero-pad each text so that a short one still fills a whole shingle.
        padding = self.shingle_words - 1
        padded_hashes = np.insert(
            word_hashes[words.codes], np.repeat(words.offsets[1:], padding), 0
        )
        hashes = np.zeros(max(len(padded_hashes) - padding, 0), np.uint64)
        for position in range(self.shingle_words):
            hashes = (
                hashes * _ODD_MULTIPLIER
                + padded_hashes[position : position + len(hashes)]
            )
        hashes = splitmix64(hashes)
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(words.counts - padding, words.counts > 0)
        sets = [
            distinct(hashes[start : start + count])
            for start, count in zip(starts.tolist(), counts.tolist())
        ]
        return ShingleSets(
            np.concatenate([hashes[:0], *sets]),
            sizes_to_offsets(np.array([*map(len, sets)], np.int64)),
        )

    def sign(self, sets: ShingleSets) -> np.ndarray:
        """Compute MinHash signatures, one row of symbols per set. An empty set's signature is meaningless."""
        non_empty_rows = np.flatnonzero(sets.sizes)
        offsets = sizes_to_offsets(sets.sizes[non_empty_rows])
        values = sets.hashes.astype(np.uint32) | 1
        minima = np.zeros((len(sets.sizes), self.symbols), np.uint64)
        for start, end in batch_segments(offsets, _CACHED_SHINGLES):
            batch_values, set_starts = (
                values[offsets[start] : offsets[end]],
                offsets[start:end] - offsets[start],
            )
            batch_minima = [
                np.minimum.reduceat(batch_values * factor, set_starts)
                for factor in self._permutations
            ]
            minima[non_empty_rows[start:end]] = np.transpose(batch_minima)
        return splitmix64(minima).astype(SYMBOL)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of 64-bit keys per signature, one for each chunk and combination of masked symbols."""
        chunks = signatures.reshape(len(signatures), self.chunks, self.chunk_symbols)
        keys = []
        for mask_idx, unmasked in enumerate(
            combinations(
                range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
            )
        ):
            key = np.arange(self.chunks, dtype=np.uint64) + mask_idx * self.chunks
            for position in unmasked:
                key = key * _ODD_MULTIPLIER + chunks[:, :, position]
            keys.append(splitmix64(key))
        return np.hstack(keys)

    def link(self, sets: ShingleSets, labels: np.ndarray) -> np.ndarray:
        """Self-join non-empty sets in memory and return `labels` with the clusters of matching sets merged.

        Each set probes the index with its keys. Candidates from other clusters are filtered by signature
        distance and then verified on the full sets, so a group of duplicates is verified in a single probe.
        """
        sizes, labels = sets.sizes, labels.copy()
        _, shingle_ids, doc_freqs = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        # The number of a set's shingles that occur in other sets is an upper bound on any intersection.
        n_shared = np.add.reduceat(
            doc_freqs[shingle_ids] > 1, sets.offsets[:-1], dtype=np.int64
        )
        eligible_rows = np.flatnonzero(self.similar(n_shared, sizes, n_shared))
        signatures = self.sign(sets)
        index = _KeyIndex(self.keys(signatures[eligible_rows]))
        in_probe_set = np.zeros(len(doc_freqs), bool)
        for position, row in enumerate(eligible_rows):
            candidates = eligible_rows[index.later_partners(position)]
            candidates = candidates[labels[candidates] != labels[row]]
            candidates = candidates[
                self.similar(
                    np.minimum(n_shared[row], n_shared[candidates]),
                    sizes[row],
                    sizes[candidates],
                )
            ]
            candidates = candidates[
                (signatures[candidates] != signatures[row]).sum(axis=1)
                <= self.max_distance
            ]
            if len(candidates):
                probe_shingles = shingle_ids[sets.offsets[row] : sets.offsets[row + 1]]
                in_probe_set[probe_shingles] = True
                hits = in_probe_set[
                    shingle_ids[
                        concat_ranges(sets.offsets[candidates], sizes[candidates])
                    ]
                ]
                in_probe_set[probe_shingles] = False
                intersection_sizes = np.add.reduceat(
                    hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
                )
                matches = candidates[
                    self.similar(intersection_sizes, sizes[row], sizes[candidates])
                ]
                labels[np.isin(labels, labels[matches])] = labels[row]
        return labels


class _KeyIndex:
    """An inverted index from each key to the sorted list of rows that contain it."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys, axis=None, kind="stable")
        offsets = np.append(np.flatnonzero(run_starts(keys.take(order))), keys.size)
        self._rows = order // keys.shape[1]
        self._places = np.argsort(order).reshape(keys.shape)
        self._later = offsets[1:][segment_ids(offsets)][self._places] - self._places - 1

    def later_partners(self, row: int) -> np.ndarray:
        shares_key = np.zeros(len(self._places), bool)
        shares_key[
            self._rows[concat_ranges(self._places[row] + 1, self._later[row])]
        ] = True
        return np.flatnonzero(shares_key)
