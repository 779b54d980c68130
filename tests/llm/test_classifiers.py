"""Tests for the toxicity and quality classifiers. All toxic terms and low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rulewright.llm.common.texts import TextBlock
from rulewright.llm.filters import quality, toxicity
from rulewright.llm.filters.lexicon import FOLDS, MILD, STRONG, Lexicon, learn_lexicon
from rulewright.llm.filters.positive_unlabelled import fit_positive_unlabelled
from rulewright.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    clashing_columns_preserved,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
NOISE_TRANSFORMS = [
    lambda text: text.upper().replace(" ", "?! "),
    lambda text: " ".join(f"<{word}>" for word in text.split()),
    lambda text: " ".join(text.split()[:6] * 20),
    lambda text: " ".join(f"{word} {len(word) * 9973}" for word in text.split()),
]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_prose(seed, 120).split()
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["zork", "zorking", "zorker", "grelt", "snarp"]),
        )
    return " ".join(words)


def test_toxicity_features_match_hand_computed_values():
    lexicon = Lexicon.of({"zork-": [STRONG] * (FOLDS + 1), "meh": [MILD] * (FOLDS + 1)})
    texts = TextBlock.of(["YOU z0rker! sooo very, very meh “zorks”", "", "you"])
    features = toxicity.toxicity_features(texts, lexicon, np.full(3, FOLDS))
    assert dict(zip(toxicity.FEATURES, features[0])) == {
        "strong_terms": 2,
        "strong_density": 2 / 7,
        "listed_density": 3 / 7,
        "second_person_density": 1 / 7,
        "addressed_density": 1 / 7,
        "capital_rate": 3 / 43,
        "exclamation_rate": 1 / 43,
        "punctuation_rate": 2 / 43,
        "disguised_word_rate": 1 / 7,
        "stretched_letter_rate": 1 / 43,
    }
    assert not features[1].any() and features[2].sum() == 1


def test_lexicon_keeps_longest_stem_when_counts_tie(spark):
    toxic_rows = [
        (1, doc_id % FOLDS, ["grelting", f"zork{doc_id:02d}", "plain"])
        for doc_id in range(50)
    ]
    non_toxic_rows = [
        (0, doc_id % FOLDS, ["plain", "calm", "mild"]) for doc_id in range(500)
    ]
    lexicon = learn_lexicon(
        create_local_df(
            spark,
            toxic_rows + non_toxic_rows,
            "label int, fold int, words array<string>",
        )
    )
    tiers = lexicon.tiers_of(
        pa.array(["grelting", "greltings", "zorkish", "great", "zorro", "plain"])
    )
    assert tiers[:, FOLDS].tolist() == [STRONG, STRONG, STRONG, 0, 0, 0]


def test_toxicity_model_classifies_held_out_and_edge_case_rows(
    spark, documents, tmp_path
):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 6 == 0
                else generate_prose(doc_id, 120)
            ),
        )
        for doc_id in range(900)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (5000, 1),
    ]
    docs_df = with_clashing_columns(
        documents([*rows, rows[0], (None, None)]), "fold", "words"
    )
    toxicity.fit_toxicity(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA), max_examples=500
    ).save(spark, str(tmp_path))
    model = toxicity.ToxicityModel.load(spark, str(tmp_path))
    assert {"zork-", "grelt"} <= set(model.lexicon.terms.to_pylist())

    obfuscated_row = (
        None,
        f"{generate_prose(1, 60)} Z0RKISH {generate_prose(2, 60)} gr3lt sn@rp",
    )
    test_rows = [
        *rows[600:],
        obfuscated_row,
        *((1, text) for text in [*EDGE_CASE_TEXTS, generate_prose(3, 400_000)]),
    ]
    scored_rows = model.score(
        with_clashing_columns(
            documents(test_rows), "score", "prediction", "probability"
        )
    ).collect()
    assert [row.score >= 0.5 for row in scored_rows] == [
        doc_id is None or doc_id % 6 == 0 for doc_id, _ in test_rows
    ]
    assert clashing_columns_preserved(scored_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.score for row in scored_rows if not row.text] == [0, 0]


def test_fit_toxicity_handles_empty_or_single_class_training_data(spark, documents):
    docs_df = documents([(1, "some text"), (2, None)])
    for labels, expected_score in [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]:
        model = toxicity.fit_toxicity(
            docs_df, create_local_df(spark, labels, LABEL_SCHEMA)
        )
        assert [row.score for row in model.score(docs_df).collect()] == [
            expected_score,
            0,
        ]
    model = toxicity.fit_toxicity(
        documents([]), create_local_df(spark, [(1, 1)], LABEL_SCHEMA)
    )
    assert model.score(documents([])).collect() == []


def test_quality_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "one one", "one", "a b a b a b a b"]
    batch_features, _ = quality.text_features(TextBlock.of(texts))
    assert np.array_equal(
        batch_features,
        [quality.text_features(TextBlock.of([text]))[0][0] for text in texts],
    )


def test_fit_quality_learns_classifier_and_prior_without_negative_labels(
    spark, documents, tmp_path
):
    def make_text(doc_id):
        prose = generate_prose(doc_id, 40 + doc_id % 200)
        return NOISE_TRANSFORMS[doc_id // 4 % 4](prose) if doc_id % 4 == 0 else prose

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(1200)]
    docs_df = with_clashing_columns(
        documents([*rows[:800], rows[1], (None, make_text(1)), (2, None)]),
        "positive",
        "score",
    )
    model = quality.fit_quality(
        docs_df,
        documents([(doc_id, None) for doc_id in [*range(1, 800, 4), 1, None, 5000]]),
    )
    model.save(spark, str(tmp_path / "quality.json"))
    model = quality.QualityModel.load(spark, str(tmp_path / "quality.json"))
    assert model.classifier.prior == pytest.approx(0.75, abs=0.05)

    scored_rows = model.score(
        documents([*rows[800:], *enumerate(EDGE_CASE_TEXTS)])
    ).collect()
    assert (
        np.mean(
            [(row.score >= 0.5) == (row.doc_id % 4 > 0) for row in scored_rows[:400]]
        )
        >= 0.99
    )
    assert all(0 <= row.score <= 1 for row in scored_rows) and [
        row.score for row in scored_rows[400:403]
    ] == [0, 0, 0]
    filtered_df = model.keep_good(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and clashing_columns_preserved(filtered_df.collect())
        and 595 <= filtered_df.count() <= 605
    )


def test_clamping_prevents_all_positive_predictions_with_overestimated_prior(spark):
    rng = np.random.default_rng(0)
    points = np.append(rng.normal(0, 1, 1000), rng.normal(12, 1, 1000))
    rows = [([float(point)], index < 300) for index, point in enumerate(points)]
    model = fit_positive_unlabelled(
        create_local_df(spark, rows, "features array<double>, positive boolean"),
        np.zeros(1),
        0.52,
    )
    positive_score, negative_score = model.probability(np.array([[0.0], [12.0]]))
    assert 0.9 < positive_score < 0.9999 and negative_score < 0.5


def test_fit_quality_handles_no_trusted_documents(documents):
    docs_df = documents([(1, "some text"), (2, "")])
    assert [
        row.score
        for row in quality.fit_quality(docs_df, documents([])).score(docs_df).collect()
    ] == [0.5, 0]
    assert (
        quality.fit_quality(documents([]), docs_df).keep_good(documents([])).collect()
        == []
    )
