import sys

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from rulewright.llm.common.texts import TextBlock
from rulewright.llm.queries import multilingual_bpe
from rulewright.llm.tokens import byte_bpe
from rulewright.llm.tokens.byte_bpe import ByteBpe, decode_ids, encode_texts
from rulewright.llm.tokens.pretokenize import code_point_classes, split_pieces
from tests.llm.brute_force import SPLIT_PATTERN, build_tiktoken_encoding, utf8
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    clashing_columns_preserved,
    with_clashing_columns,
)

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def to_sequences(tokens):
    return [
        sequence.tolist() for sequence in np.split(tokens.ids, tokens.offsets[1:])[:-1]
    ]


@given(st.lists(st.text("''  \n\tstrevmldSé9½!\u2003", max_size=25), max_size=6))
@settings(max_examples=400, deadline=None)
def test_pretokenization_matches_split_regex(texts):
    pieces, offsets = split_pieces(TextBlock.of(texts))
    actual = [
        [piece.decode() for piece in pieces.to_list()[start:end]]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    "pattern, member", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " ")]
)
def test_code_point_classes_match_tiktoken(pattern, member):
    reference = build_tiktoken_encoding(BYTE_RANKS, pattern)
    classes = code_point_classes()
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    matched = reference.decode(reference.encode_ordinary(all_chars))
    assert np.flatnonzero(classes == classes[ord(member)]).tolist() == list(
        map(ord, matched)
    )


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(
        st.text("ab", max_size=8) | st.text("ab", min_size=45, max_size=70), max_size=6
    ),
)
@settings(max_examples=150, deadline=None)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + index for index, token in enumerate(tokens)
    }
    reference = build_tiktoken_encoding(ranks)
    assert to_sequences(ByteBpe(ranks).encode(TextBlock.of(texts))) == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHE_BYTES", 20_000)
    tokenizer = multilingual_bpe()
    reference = build_tiktoken_encoding()
    for text in (generate_prose(seed, 100) for seed in range(6)):
        assert to_sequences(tokenizer.encode(TextBlock.of([text]))) == [
            reference.encode_ordinary(text)
        ]


def test_encode_decode_round_trips_edge_case_rows(documents):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, generate_prose(1, 400_000)),
    ]
    tokenizer = multilingual_bpe()
    reference = build_tiktoken_encoding()
    docs_df = with_clashing_columns(documents(rows), "n_tokens", "decoded")
    actual = decode_ids(
        encode_texts(docs_df, tokenizer, offsets=True), tokenizer
    ).collect()
    assert [
        (row.doc_id, row.text) for row in actual
    ] == rows and clashing_columns_preserved(actual)
    for row in actual:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (len(row.token_ids), utf8(row.text))
        assert (
            row.token_starts
            == np.cumsum(
                [0, *map(len, reference.decode_tokens_bytes(row.token_ids))]
            ).tolist()[:-1]
        )


def test_handles_empty_input_null_token_ids_and_invalid_utf8(spark, documents):
    tokenizer = ByteBpe(BYTE_RANKS)
    assert encode_texts(documents([]), tokenizer).collect() == []
    token_ids_df = spark.sql(
        "SELECT * FROM VALUES (array(104, NULL, 105)), (NULL) AS t(token_ids)"
    )
    assert [row.decoded for row in decode_ids(token_ids_df, tokenizer).collect()] == [
        b"hi",
        b"",
    ]
    # Deliberately malformed input: 0xFF is not valid UTF-8.
    assert encode_texts(
        spark.sql("SELECT string(X'61FF') AS text"), tokenizer
    ).first().token_ids == [97, 239, 191, 189]


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    with pytest.raises(ValueError, match="not in the vocabulary"):
        ByteBpe(BYTE_RANKS).spell(np.array([1, 999]))
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
