"""Score text quality with a classifier trained only on trusted and unlabelled documents."""

import json
import string
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewright.functions.sql import unused_name
from rulewright.llm.common.arrays import (
    count_per_segment,
    distinct,
    to_list_array,
    splitmix64,
)
from rulewright.llm.common.texts import (
    NOT_WHITE_SPACE,
    Results,
    TextBlock,
    Words,
    annotate,
    byte_set,
    quoted_col,
)
from rulewright.llm.filters.positive_unlabelled import PuModel, fit_positive_unlabelled
from rulewright.operators.common.lookup import lookup_join
from rulewright.sources import files
from rulewright.sources.scratch import materialize_to_parquet

# Byte classes. The fraction of a text's bytes in each class is a feature.
_BYTE_KINDS = {
    "capitals": byte_set(string.ascii_uppercase.encode()),
    "digits": byte_set(string.digits.encode()),
    "line_breaks": byte_set(b"\n"),
    "stops": byte_set(b".,;:"),
    "exclamations": byte_set(b"!?"),
    "brackets": byte_set(b"<>[]{}"),
    "symbols": byte_set(b"#$%&*+=@^_`~\\"),
    "dividers": byte_set(b"|/\t"),
}
_WORD_FEATURES = (
    "short_words",
    "long_words",
    "letterless_words",
    "words_ending_in_signs",
    "doubled_words",
    "repeated_pairs",
    "repeated_runs_of_five",
)
FEATURES = (*_BYTE_KINDS, *_WORD_FEATURES)

_RESOLUTION = np.array([0.005] * len(_BYTE_KINDS) + [0.04] * len(_WORD_FEATURES))
_LETTERS = byte_set(string.ascii_letters.encode() + bytes(range(0x80, 0x100)))
# Additive smoothing: these pseudocounts of typical text stabilize the ratios for very short texts.
_EXTRA_BYTES, _EXTRA_WORDS = 40, 6
_TYPICAL_SHORT_WORD_RATIO = 0.35


def text_features(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of `FEATURES` (all ratios) and the word count for each text."""
    words = Words(texts, texts.look_up(NOT_WHITE_SPACE))
    vocabulary, codes = words.vocabulary, words.codes

    def count_words(mask: np.ndarray) -> np.ndarray:
        return count_per_segment(mask, words.offsets)

    letter_counts = count_per_segment(vocabulary.look_up(_LETTERS), vocabulary.offsets)
    counts = {
        "short_words": count_words((vocabulary.sizes <= 3)[codes])
        + _TYPICAL_SHORT_WORD_RATIO * _EXTRA_WORDS,
        "long_words": count_words((vocabulary.sizes > 20)[codes]),
        "letterless_words": count_words((letter_counts == 0)[codes]),
        "words_ending_in_signs": count_words(~_LETTERS[texts.data[words.ends - 1]]),
        "doubled_words": count_words(
            (codes[1:] == codes[:-1]) & (words.rows[1:] == words.rows[:-1])
        ),
        "repeated_pairs": _count_repeated_ngrams(words, 2),
        "repeated_runs_of_five": _count_repeated_ngrams(words, 5),
    }
    byte_counts = [
        count_per_segment(texts.look_up(byte_class), texts.offsets)
        for byte_class in _BYTE_KINDS.values()
    ]
    ratios = [count / (texts.sizes + _EXTRA_BYTES) for count in byte_counts]
    ratios += [counts[name] / (words.counts + _EXTRA_WORDS) for name in _WORD_FEATURES]
    return np.column_stack(ratios).astype(np.float32), words.counts


def _count_repeated_ngrams(words: Words, n: int) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier one in the same text."""
    starts = np.flatnonzero(
        words.rows[n - 1 :] == words.rows[: max(len(words.rows) - n + 1, 0)]
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(n):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words.codes[
            starts + offset
        ].astype(np.uint64)
    # Pack the row index into the high bits so that a single sort deduplicates the n-grams of every text.
    row_bits = len(words.counts).bit_length()
    keys = distinct(
        words.rows[starts].astype(np.uint64) << (64 - row_bits)
        | splitmix64(hashes) >> row_bits
    )
    distinct_counts = np.bincount(
        (keys >> (64 - row_bits)).astype(np.int64), minlength=len(words.counts)
    )
    return np.maximum(words.counts - n + 1, 0) - distinct_counts


@dataclass(frozen=True)
class QualityModel:
    """Scores text quality from 0 to 1. Falls back to 0.5 if there were no trusted documents to fit `classifier`."""

    classifier: PuModel | None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        fields = self.classifier and {
            name: np.asarray(value).tolist()
            for name, value in asdict(self.classifier).items()
        }
        files.write_atomically(
            spark,
            path,
            json.dumps({"features": FEATURES, "classifier": fields}).encode(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        saved = json.loads(files.read_text(spark, path))
        if tuple(saved["features"]) != FEATURES:
            raise ValueError(f"{path} was fitted on other features")
        fields = saved["classifier"]
        return cls(
            fields
            and PuModel(
                *(np.array(fields[name]) for name in ("centre", "scale", "weights")),
                fields["prior"],
            )
        )

    def score(
        self, docs: DataFrame, *, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add `score_col`, the probability that each document is high quality. Null, empty or blank texts score 0."""
        classifier = self.classifier
        temp_col = unused_name("score", [*docs.columns, score_col])

        def compute_scores(texts: TextBlock) -> Results:
            features, n_words = text_features(texts)
            return {
                temp_col: np.where(
                    n_words > 0,
                    classifier.probability(features) if classifier else 0.5,
                    0.0,
                )
            }

        scored_df = annotate(
            docs, quoted_col(text_col), f"{temp_col} double", compute_scores
        )
        return scored_df.withColumn(score_col, F.col(temp_col)).drop(temp_col)

    def keep_good(
        self, docs: DataFrame, threshold: float = 0.5, *, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least `threshold`, unchanged."""
        score_col = unused_name("score", docs.columns)
        return (
            self.score(docs, text_col=text_col, score_col=score_col)
            .filter(F.col(score_col) >= threshold)
            .drop(score_col)
        )


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model with all `docs` as unlabelled data and those whose id is in `trusted` as positives.

    No negative examples are needed (see `positive_unlabelled`). `prior`, the fraction of high-quality
    documents, is estimated if omitted. Duplicate rows count separately, null ids are never trusted, and
    texts without words are excluded.
    """

    def extract_features(texts: TextBlock) -> Results:
        features, n_words = text_features(texts)
        return {
            "features": to_list_array(
                features.ravel(), np.arange(len(texts) + 1) * len(FEATURES)
            ),
            "n_words": n_words,
        }

    texts_df = docs.select(
        quoted_col(id_col).alias("id"), quoted_col(text_col).alias("text")
    )
    features_df = annotate(
        texts_df,
        F.col("text"),
        "features array<float>, n_words bigint",
        extract_features,
    )
    # Materialize before the join so that features are computed only once, regardless of the join plan.
    features_df = materialize_to_parquet(
        features_df.filter("n_words > 0").select("id", "features")
    )
    positives_df = (
        trusted.select(quoted_col(id_col).alias("id"), F.lit(True).alias("positive"))
        .dropna()
        .distinct()
    )
    training_df = lookup_join(features_df, positives_df, ["id"], "left").selectExpr(
        "features", "positive IS NOT NULL AS positive"
    )
    return QualityModel(
        fit_positive_unlabelled(materialize_to_parquet(training_df), _RESOLUTION, prior)
    )
