"""An FM-index (Ferragina and Manzini, FOCS 2000) over integer symbols, with vectorized batch queries."""

import numpy as np

from rulewright.llm.common.arrays import concat_ranges, run_starts

# Suffix array sampling interval: only text positions that are multiples of this are stored.
SAMPLE_STEP = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on tied suffixes. `text` must end in a unique sentinel."""
    order = np.argsort(text)
    rank = np.empty(len(text), np.int64)
    unresolved = np.arange(len(text))
    is_group_start = run_starts(text[order])
    prefix_length = 1
    while len(unresolved):
        rank[order[unresolved]] = np.maximum.accumulate(
            np.where(is_group_start, unresolved, 0)
        )
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = order[unresolved]
        keys = rank[tied] * len(text) + rank[tied + prefix_length]
        key_order = np.argsort(keys)
        order[unresolved], is_group_start, prefix_length = (
            tied[key_order],
            run_starts(keys[key_order]),
            2 * prefix_length,
        )
    return order


class _BitVector:
    """Bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet tree level, where this level's zeros precede its ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class FmIndex:
    """The Burrows-Wheeler transform of a text, stored in a wavelet tree. Symbols must be in [1, `alphabet_size`).

    The tree uses the wavelet matrix layout (Claude, Navarro and Ordóñez, Information Systems 2015) and
    partitions on the least significant bit first. This puts the leaves in symbol order, so the rank queries
    along a root-to-leaf traversal perform one complete last-to-first (LF) mapping step.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int):
        text = np.append(text, 0)
        suffixes = suffix_array(text)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._size = len(text)
        self._sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._levels = []
        symbols = text[suffixes - 1].astype(np.int32)
        for level in range((alphabet_size - 1).bit_length()):
            bits = symbols >> level & 1 == 1
            self._levels.append(_BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as (row of `patterns`, text position). Short patterns must be left-padded with zeros."""
        bounds = np.repeat([[0], [self._size]], len(patterns), axis=1)
        active = np.arange(len(patterns))
        for symbols in patterns.T[::-1]:
            active = active[
                (symbols[active] > 0) & (bounds[0, active] < bounds[1, active])
            ]
            active_bounds = bounds[:, active]
            active_symbols = symbols[active]
            for level, bits in enumerate(self._levels):
                active_bounds = bits.descend(active_bounds, active_symbols >> level & 1)
            bounds[:, active] = active_bounds
        counts = bounds[1] - bounds[0]
        return np.repeat(np.arange(len(patterns)), counts), self._locate(
            concat_ranges(bounds[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until each reaches a sample."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            for bits in self._levels:
                rows = bits.descend(rows, bits.at(rows))
        return positions
