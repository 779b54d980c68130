from collections import Counter

import numpy as np
import pytest

from rulewright.llm.common.texts import TextBlock
from rulewright.llm.dedup import near_duplicates
from rulewright.llm.dedup.minhash import MinHashScheme
from rulewright.operators.common import lookup
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
    clashing_columns_preserved,
    with_clashing_columns,
)


def assert_matches_brute_force(documents, texts):
    actual = near_duplicates.near_duplicate_classes(
        documents(enumerate(texts))
    ).collect()
    expected = brute_force.find_near_duplicate_components(dict(enumerate(texts)))
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in actual
    } == expected
    assert len(actual) == len(texts) and all(
        row.kept == (row.doc_id == row.component_id) for row in actual
    )
    return [component_id for _, component_id in expected.values()]


@pytest.mark.parametrize(
    "scheme",
    [MinHashScheme(), MinHashScheme(chunks=6, chunk_symbols=8, chunk_errors=2)],
)
def test_signatures_within_max_distance_always_share_a_key(scheme):
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 2**16, (500, scheme.symbols), dtype=np.uint16)
    # Worst case: all chunks except one exceed the per-chunk error limit by one.
    errors = (
        rng.random((500, scheme.chunks, scheme.chunk_symbols)).argsort(axis=2)
        <= scheme.chunk_errors
    )
    errors = errors.reshape(500, -1)
    assert not (scheme.keys(signatures) == scheme.keys(signatures ^ errors)).any()
    errors[np.arange(500), (errors * rng.random(errors.shape)).argmax(axis=1)] = False
    assert (errors.sum(axis=1) == scheme.max_distance).all()
    assert (
        (scheme.keys(signatures) == scheme.keys(signatures ^ errors)).any(axis=1).all()
    )


def test_signature_distances_at_threshold_are_binomial():
    scheme = MinHashScheme()
    texts = [
        " ".join(f"w{pair}x{word}" for word in range(size))
        for pair in range(2000)
        for size in (34, 44)
    ]
    signatures = scheme.sign(scheme.shingle(TextBlock.of(texts)))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(scheme.symbols / 4, rel=0.02)
    assert distances.var() == pytest.approx(scheme.symbols * 3 / 16, rel=0.15)
    assert scheme.miss_probability < 1e-5


def test_clusters_transitive_matches_and_edge_case_texts(documents):
    words = generate_prose(0, 200).split()
    # With 30, 40, 53 and 72 shingles, every adjacent pair except the last meets the similarity threshold.
    chain = [" ".join(words[: size + 4]) for size in (30, 40, 53, 72)]
    long_text = generate_prose(1, 60_000)
    texts = [
        *chain,
        "Two  WORDS",
        "two\nwords",
        "two words too",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 1, 900),
        *EDGE_CASE_TEXTS,
        None,
        "",
    ]
    assert assert_matches_brute_force(documents, texts)[:11] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
    ]


@pytest.mark.parametrize(
    "broadcast_bytes, key_share", [(0, 0.05), (lookup.MAX_BROADCAST_BYTES, 0.6)]
)
def test_finds_all_near_duplicates_in_large_cluster(
    documents, monkeypatch, broadcast_bytes, key_share
):
    monkeypatch.setattr(near_duplicates, "_CIRCLE_KEY_SHARE", key_share)
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 6000)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    base = generate_prose(0, 150)
    texts = [replace_random_words(base, seed, 1 + seed % 8) for seed in range(150)] + [
        base
    ] * 100
    # Build pairs that share the base passage with all documents but are near-duplicates only of each other.
    overlapping_texts = [f"{base} {generate_prose(seed, 80)}" for seed in range(1, 60)]
    cluster_sizes = Counter(
        assert_matches_brute_force(
            documents,
            [
                *texts,
                *overlapping_texts,
                *(replace_random_words(text, 7, 2) for text in overlapping_texts[:30]),
            ],
        )
    )
    assert (
        max(cluster_sizes.values()) > 150
        and list(cluster_sizes.values()).count(2) == 30
    )


def test_keeps_one_row_per_cluster(documents):
    a, b, c, d = (generate_prose(seed, 100) for seed in range(4))
    rows = [
        (None, a),
        (7, replace_random_words(a, 1, 1)),
        (9, a),
        (3, b),
        (3, b),
        (3, c),
        (None, d),
        (None, replace_random_words(d, 1, 1)),
    ]
    docs_df = with_clashing_columns(
        documents([*rows, (4, None), (5, None)]), "kept", "component_id"
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and clashing_columns_preserved(
        actual
    )
    assert Counter(row.doc_id for row in actual) == {7: 1, 3: 2, None: 1, 4: 1, 5: 1}


def test_handles_empty_input(documents):
    assert near_duplicates.drop_near_duplicates(documents([])).collect() == []


def test_for_similarity_bounds_miss_probability_or_raises():
    assert MinHashScheme.for_similarity(75) == MinHashScheme()
    assert MinHashScheme(50).miss_probability > 0.9
    assert all(
        MinHashScheme.for_similarity(percent).miss_probability < 3e-6
        for percent in (30, 50, 90, 100)
    )
    with pytest.raises(ValueError, match="chunks"):
        MinHashScheme.for_similarity(1)
