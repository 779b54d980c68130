import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulewright.llm.common.texts import TextBlock
from rulewright.llm.dedup import repeats
from rulewright.llm.dedup.prefix_free import Parser
from tests.llm.brute_force import find_repeated_spans, utf8, without
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
    clashing_columns_preserved,
    with_clashing_columns,
)


def assert_matches_brute_force(result_rows, input_rows, min_length):
    """Assert that the result matches the brute-force reference. `input_rows` must be in corpus order."""
    spans_per_doc = find_repeated_spans([text for _, text in input_rows], min_length)
    expected = [
        (doc_id, spans, without(utf8(text), spans))
        for (doc_id, text), spans in zip(input_rows, spans_per_doc)
    ]
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(
        row.n_bytes == len(utf8(row.text)) == row.n_removed + len(row.kept_bytes)
        for row in result_rows
    )


@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"\0", b"abab", b"aaaaaaa", b"cab"])).map(
            b"".join
        )
    ),
    st.integers(4, 40),
)
@settings(max_examples=300, deadline=None)
def test_prefix_free_parsing_sorts_all_suffixes(texts, depth):
    parser, block = Parser(depth), TextBlock.of(texts)
    phrases = parser.parse(block)
    order = parser.order_suffixes(phrases, parser.contexts(block.data, phrases))
    actual = [
        block.data[start : start + depth].tobytes()
        for start in phrases["start"][order.phrase] + order.offset
    ]
    assert actual == sorted(
        text[start : start + depth]
        for text in texts
        for start in range(len(text) - depth + 1)
    )
    assert order.differs.tolist() == [
        current != previous for previous, current in zip([None, *actual], actual)
    ]


def test_finds_repeats_in_duplicate_edited_and_edge_case_rows(documents, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 20_000)
    base = generate_prose(0, 300)
    passage = "x" + "".join(
        generate_prose(1, 200).encode("ascii", "ignore").decode().split()
    )
    texts = [
        base,
        base,
        replace_random_words(base, 1, 6),
        generate_prose(2, 40_000),
        f"({passage[:100]})",
        f"[{passage[:99]}]",
    ]
    texts += [
        f"<{passage[:100]}>",
        passage[200:260],
        passage[260:320],
        passage[200:320],
        "ab" * 200,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts, -3),
        (90, generate_prose(3, 50)),
        (90, generate_prose(3, 50)),
        (None, base + generate_prose(4, 50)),
    ]
    actual = repeats.find_repeats(
        with_clashing_columns(documents(rows[::-1]), "n_bytes", "shard")
    ).collect()
    assert_matches_brute_force(actual, rows, 100)
    assert clashing_columns_preserved(actual)
    assert [
        row.n_removed
        for row in sorted(actual, key=lambda row: row.doc_id or 0)
        if row.doc_id in (2, 3, 6)
    ] == [0, 100, 0]


def test_spans_do_not_merge_across_document_boundaries(documents):
    rows = list(
        enumerate(
            [
                generate_prose(0, 50),
                generate_prose(0, 50),
                "",
                None,
                generate_prose(0, 50),
                generate_prose(0, 50) + " more",
            ]
        )
    )
    assert_matches_brute_force(
        repeats.find_repeats(documents(rows)).collect(), rows, 100
    )


def test_finds_passage_repeated_in_thousands_of_documents(documents, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 50_000)
    rows = [
        (
            doc_id,
            f"{doc_id:04x}{generate_prose(doc_id, 2)} a notice on every page {doc_id * 7919 % 10007}",
        )
        for doc_id in range(5000)
    ]
    assert_matches_brute_force(
        repeats.find_repeats(documents(rows), 24).collect(), rows, 24
    )


def test_duplicate_rows_are_distributed_across_shards(documents, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 20_000)
    passage = generate_prose(0, 40)
    rows = [
        (1, passage),
        *[(2, generate_prose(1, 40) + passage)] * 300,
        (3, generate_prose(1, 40)),
        *[(None, "short")] * 900,
    ]
    assert_matches_brute_force(
        repeats.find_repeats(documents(rows)).collect(), rows, 100
    )
    sharded_df, _ = repeats._with_shards(
        documents(rows).selectExpr("text", "doc_id AS doc", "0L AS draw")
    )
    assert max(size for _, size in sharded_df.groupBy("shard").count().collect()) < 150


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(documents):
    shared = generate_prose(5, 40)
    rows = [
        (1, f"é{shared}é"),
        (2, f"start ©{shared}è end"),
        (3, f" {shared} "),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = repeats.remove_repeats(documents(rows))
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        rows[0],
        (2, "start  end"),
        (4, None),
        (5, ""),
    ]


def test_handles_empty_input_and_rejects_invalid_length(documents):
    assert repeats.find_repeats(documents([])).collect() == []
    with pytest.raises(ValueError):
        repeats.find_repeats(documents([]), 3)
