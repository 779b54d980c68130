"""Adapter for using Hugging Face `tokenizers` as encoders in Spark tasks."""

import string
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from rulewright.llm.common.arrays import sizes_to_offsets
from rulewright.llm.common.texts import NOT_WHITE_SPACE, TextBlock, Words, byte_set
from rulewright.llm.tokens.ids import ID, PieceCache, Tokens

CACHE_BYTES = 128 * 1024 * 1024

_LETTERS = byte_set(string.ascii_letters.encode())
_PUNCTUATION_CHARS = ".,!?;:"
_PUNCTUATION_BYTES = byte_set(_PUNCTUATION_CHARS.encode())
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  a\ttest, e.g. of\r\n12 Wörter... \u0301x " + "a".join(
    _PUNCTUATION_CHARS
)


class LibraryTokenizer:
    """An encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Set `by_word` for a tokenizer that drops whitespace and ends a word at any of `.,!?;:`. Each
    distinct word is then encoded once and cached, which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = False):
        self._definition = tokenizer_json
        self._by_word = by_word
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = TextBlock.of([_PROBE_TEXT])
        if not np.array_equal(self.encode(probe).ids, self._encode_whole(probe).ids):
            raise ValueError(
                "this tokenizer does not encode words independently of each other"
            )

    @classmethod
    def from_file(cls, path: str | Path, by_word: bool = False) -> "LibraryTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"), by_word)

    def __reduce__(self):
        return LibraryTokenizer, (self._definition, self._by_word)

    @cached_property
    def vocabulary_size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: TextBlock) -> Tokens:
        if not self._by_word:
            return self._encode_whole(texts)
        punctuation_idx = np.flatnonzero(texts.look_up(_PUNCTUATION_BYTES))
        words = Words(
            texts,
            texts.look_up(NOT_WHITE_SPACE),
            punctuation_idx[_LETTERS[texts.data[punctuation_idx - 1]]],
        )
        return self._cache.encode(words.vocabulary, words.codes, words.offsets)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_words, CACHE_BYTES)

    def _encode_whole(self, texts: TextBlock) -> Tokens:
        encode = self._tokenizer.encode
        return Tokens.of(
            [
                encode(text.decode(), add_special_tokens=False).ids
                for text in texts.to_list()
            ]
        )

    def _encode_words(self, words: list[bytes]) -> Tokens:
        """Encode words in space-joined batches, which is fastest, then map tokens back to words by offset."""
        ids, counts = [], []
        for batch in batched(map(bytes.decode, words), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_starts = sizes_to_offsets(np.array([len(word) + 1 for word in batch]))
            ids += encoding.ids
            counts.append(
                np.diff(
                    np.searchsorted(
                        [end - 1 for _, end in encoding.offsets], word_starts
                    )
                )
            )
        return Tokens(np.array(ids, ID), sizes_to_offsets(np.concatenate(counts)))
