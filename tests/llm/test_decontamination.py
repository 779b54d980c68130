import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulewright.llm.filters import decontamination
from rulewright.llm.filters.fm_index import FmIndex
from rulewright.sources.tables import create_local_df
from tests.llm.brute_force import compute_contamination, utf8, without
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    clashing_columns_preserved,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4), min_size=1),
)
@settings(max_examples=200, deadline=None)
def test_fm_index_finds_all_occurrences(text, phrases):
    padded = np.array([[0] * (4 - len(phrase)) + phrase for phrase in phrases])
    matches = FmIndex(np.array(text, np.int64), 6).search(padded)
    assert sorted(zip(*matches)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize(
    "part_bytes, short_items",
    [(10**6, []), (200, [(5, "Short item"), (6, "日本語のテキスト")])],
)
def test_find_contamination_matches_brute_force(
    spark, documents, monkeypatch, part_bytes, short_items
):
    monkeypatch.setattr(decontamination, "BENCHMARK_PART_BYTES", part_bytes)
    words = generate_prose(0, 40).split()

    def slice_text(start, end):
        return " ".join(words[start:end])

    benchmark_items = [
        (1, slice_text(0, 25)),
        (10, slice_text(10, 30)),
        (1, slice_text(28, 40)),
        (None, slice_text(0, 10)),
        (3, None),
        (4, "?!"),
        *short_items,
    ]
    texts = [
        slice_text(0, 40),
        f"x {slice_text(3, 12)} y",
        f"x, {slice_text(3, 13).title().replace(' ', ' -- ')}! y",
        slice_text(0, 5),
        slice_text(5, 10),
    ]
    texts += [
        f"{generate_prose(1, 400_000)} {slice_text(12, 24)} short ITEM {generate_prose(2, 9)} {slice_text(30, 40)}",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, slice_text(0, 11)), (0, texts[0])]
    docs_df = with_clashing_columns(documents(rows), "n_hit", "item_ids", "rest")
    actual = decontamination.find_contamination(
        docs_df, create_local_df(spark, benchmark_items, BENCHMARK_SCHEMA)
    ).collect()
    assert [
        (row.doc_id, row.text) for row in actual
    ] == rows and clashing_columns_preserved(actual)
    for row, (n_words, n_hit, item_ids, spans) in zip(
        actual, compute_contamination([text for _, text in rows], benchmark_items)
    ):
        assert (row.n_words, row.n_hit, list(map(tuple, row.hit_spans))) == (
            n_words,
            n_hit,
            spans,
        )
        assert row.item_ids == sorted(
            item_ids, key=lambda item_id: (item_id is None, item_id)
        )
        assert utf8(row.clean_text) == without(utf8(row.text), spans)


def test_removes_contaminated_spans_and_preserves_clean_documents(spark, documents):
    benchmark_text = "one two three four five six seven eight nine ten eleven"
    rows = [
        (1, f"Before. {benchmark_text}. After."),
        (2, f"{benchmark_text}!"),
        (3, "one two three"),
        (4, None),
        (5, ""),
    ]
    clean_df = decontamination.remove_contamination(
        documents(rows), create_local_df(spark, [(1, benchmark_text)], BENCHMARK_SCHEMA)
    )
    assert list(map(tuple, clean_df.collect())) == [(1, "Before. . After."), *rows[2:]]


def test_handles_empty_corpus_or_benchmark(spark, documents):
    empty_benchmark_df = create_local_df(spark, [], BENCHMARK_SCHEMA)
    benchmark_df = create_local_df(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    assert (
        decontamination.find_contamination(documents([]), benchmark_df).collect() == []
    )
    row = decontamination.find_contamination(
        documents([(1, "a b")]), empty_benchmark_df
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.clean_text) == (2, 0, [], "a b")
