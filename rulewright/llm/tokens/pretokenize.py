r"""Regex-free pre-tokenization for byte-level BPE.

Splits text into the same pieces as the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which also encodes the limited lookahead the pattern needs.
Each class defines a transition function of a small finite automaton. Function composition is associative, so
a parallel prefix scan computes the state before every code point in a few array passes (Ladner and
Fischer, JACM 1980). The state and class together determine whether a new piece starts there.
"""

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rulewright.llm.common.texts import TextBlock

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _CharClass(IntEnum):
    OTHER = 0
    LETTER = 1
    NUMBER = 2
    WHITE = 3
    # Whitespace directly before non-whitespace: a space prefixes the next piece; any other is its own piece.
    LAST_SPACE = 4
    LAST_WHITE = 5
    # An apostrophe that starts a one- or two-letter contraction suffix.
    QUOTE_1 = 6
    QUOTE_2 = 7


class _State(IntEnum):
    BETWEEN = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    WHITES = 4
    AFTER_SPACE = 5
    OWES_1 = 6
    OWES_2 = 7


_RUN_STATES = {
    _CharClass.OTHER: _State.OTHERS,
    _CharClass.LETTER: _State.LETTERS,
    _CharClass.NUMBER: _State.NUMBERS,
}


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the code point starts a new piece."""
    if state in (_State.OWES_1, _State.OWES_2):
        return (_State.BETWEEN if state == _State.OWES_1 else _State.OWES_1), False
    if char_class in _RUN_STATES:
        return _RUN_STATES[char_class], state not in (
            _RUN_STATES[char_class],
            _State.AFTER_SPACE,
        )
    if char_class == _CharClass.WHITE:
        return _State.WHITES, state != _State.WHITES
    if char_class in (_CharClass.LAST_SPACE, _CharClass.LAST_WHITE):
        return (
            _State.AFTER_SPACE
            if char_class == _CharClass.LAST_SPACE
            else _State.BETWEEN
        ), True
    if state in (_State.OTHERS, _State.AFTER_SPACE):
        return _State.OTHERS, False
    return (_State.OWES_1 if char_class == _CharClass.QUOTE_1 else _State.OWES_2), True


class _Automaton:
    """The transition functions and all their compositions, indexed so that composition is a table lookup.

    An input symbol is a character class, offset by `len(_CharClass)` at the start of a text to reset the state.
    """

    def __init__(self):
        transitions = [
            [
                _transition(_State.BETWEEN if is_text_start else state, char_class)
                for state in _State
            ]
            for is_text_start in (False, True)
            for char_class in _CharClass
        ]
        generators = [tuple(state for state, _ in row) for row in transitions]
        functions = list(dict.fromkeys(generators))
        for function in functions:
            functions += {_then(function, generator) for generator in generators} - set(
                functions
            )
        function_ids = {function: idx for idx, function in enumerate(functions)}
        self._function_of = np.array(
            [function_ids[generator] for generator in generators], np.uint16
        )
        self._composed = np.array(
            [[function_ids[_then(f, g)] for g in functions] for f in functions],
            np.uint16,
        )
        self._state_after = np.array(
            [function[_State.BETWEEN] for function in functions], np.uint8
        )
        self._opens = np.array(
            [[starts_piece for _, starts_piece in row] for row in transitions]
        )

    def opens_piece(self, symbols: np.ndarray) -> np.ndarray:
        states = self._state_after.take(self._scan(self._function_of.take(symbols)))
        return self._opens.take(symbols * len(_State) + np.roll(states, 1))

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute the composition of every prefix: recursively scan adjacent pairs, then fill in the even indices."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], functions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)


def _then(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


_automaton = cache(_Automaton)


@cache
def code_point_classes() -> np.ndarray:
    """Build a lookup table that classifies every code point as letter, number, whitespace or other."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = TextBlock(data, _character_offsets(data)).to_arrow(pa.large_string())
    classes = np.full(len(code_points), _CharClass.OTHER, np.uint8)
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = (
        _CharClass.LETTER
    )
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = (
        _CharClass.NUMBER
    )
    classes[_WHITE_SPACE] = _CharClass.WHITE
    return classes


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def split_pieces(texts: TextBlock) -> tuple[TextBlock, np.ndarray]:
    """Split valid UTF-8 texts, returning the pieces as zero-copy slices and each text's offset into them."""
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_offsets = _character_offsets(texts.data)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.searchsorted(byte_offsets, texts.offsets)] = True
    symbols = _classify(code_points, is_boundary) + is_boundary[:-1] * np.uint8(
        len(_CharClass)
    )
    offsets = byte_offsets[
        np.flatnonzero(np.append(_automaton().opens_piece(symbols), True))
    ]
    return TextBlock(texts.data, offsets), np.searchsorted(offsets, texts.offsets)


def _classify(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return each code point's class. `is_boundary` marks the start of each text and the end of the last."""
    classes = code_point_classes().take(code_points)
    is_whitespace = classes == _CharClass.WHITE.value
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), _CharClass.LAST_SPACE, _CharClass.LAST_WHITE
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = (
            _CharClass.QUOTE_1 if len(suffix) == 1 else _CharClass.QUOTE_2
        )
    return classes
