"""Score toxicity using gradient-boosted trees over dense features, with isotonic calibration."""

import json
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewright.functions.sql import unused_name
from rulewright.llm.common.arrays import count_per_segment, distinct, to_list_array
from rulewright.llm.common.texts import (
    Results,
    TextBlock,
    annotate,
    byte_set,
    quoted_col,
    sanitize_utf8,
)
from rulewright.llm.filters.lexicon import (
    FOLDS,
    LETTERS,
    MILD,
    STRONG,
    Lexicon,
    learn_lexicon,
    lower_case_words,
    normalize_lookalikes,
)
from rulewright.sources import files
from rulewright.sources.scratch import materialize, materialize_to_parquet
from rulewright.sources.tables import create_local_df
from rulewright.vocabulary import SEED

FEATURES = (
    "strong_terms",
    "strong_density",
    "listed_density",
    "second_person_density",
    "addressed_density",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "disguised_word_rate",
    "stretched_letter_rate",
)

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = pa.array(
    "you your yours yourself yourselves u ur du dich dir dein deine euch "
    "tu toi ton tes vous votre vos tú tus usted ustedes vosotros".split()
)
# A toxic term counts as addressed to someone if a second-person pronoun is within this many words.
_PROXIMITY_WORDS = 3
_CAPITALS = byte_set(string.ascii_uppercase.encode())
_EXCLAMATIONS = byte_set(b"!?")
_PUNCTUATION = byte_set(string.punctuation.encode())

_CALIBRATION_FOLD = 0
_EXAMPLES_PER_TASK = 50_000
_RARE_WORD_LENGTH = 10


def toxicity_features(
    texts: TextBlock, lexicon: Lexicon, fold_indices: np.ndarray
) -> np.ndarray:
    """Compute a row of `FEATURES` for each text. `fold_indices` selects each text's column of `lexicon.tiers`."""
    words = lower_case_words(texts)
    vocabulary, rows = words.vocabulary, words.rows
    normalized_words = normalize_lookalikes(vocabulary)
    tier = lexicon.tiers_of(normalized_words)[words.codes, fold_indices[rows]]
    is_pronoun = pc.is_in(normalized_words, _SECOND_PERSON).to_numpy(
        zero_copy_only=False
    )[words.codes]
    context_indices = np.clip(
        np.flatnonzero(is_pronoun)[:, None]
        + np.arange(-_PROXIMITY_WORDS, _PROXIMITY_WORDS + 1),
        0,
        len(rows) - 1,
    )
    near_pronoun = np.zeros(len(rows), bool)
    near_pronoun[context_indices[rows[context_indices] == rows[is_pronoun, None]]] = (
        True
    )
    nonletter_counts = count_per_segment(
        ~vocabulary.look_up(LETTERS), vocabulary.offsets
    )
    data = texts.data

    def rate_per_word(mask: np.ndarray) -> np.ndarray:
        return count_per_segment(mask, words.offsets) / np.maximum(words.counts, 1)

    def rate_per_byte(mask: np.ndarray) -> np.ndarray:
        return count_per_segment(mask, texts.offsets) / np.maximum(texts.sizes, 1)

    triple_starts = np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    elongation_starts = triple_starts[
        LETTERS[data[triple_starts]]
        & (texts.row_at(triple_starts) == texts.row_at(triple_starts + 2))
    ]
    features = {
        "strong_terms": count_per_segment(tier == STRONG, words.offsets),
        "strong_density": rate_per_word(tier == STRONG),
        "listed_density": rate_per_word(tier >= MILD),
        "second_person_density": rate_per_word(is_pronoun),
        "addressed_density": rate_per_word(near_pronoun & (tier > 0)),
        "capital_rate": rate_per_byte(texts.look_up(_CAPITALS)),
        "exclamation_rate": rate_per_byte(texts.look_up(_EXCLAMATIONS)),
        "punctuation_rate": rate_per_byte(texts.look_up(_PUNCTUATION)),
        "disguised_word_rate": rate_per_word(
            ((nonletter_counts > 0) & (2 * nonletter_counts <= vocabulary.sizes))[
                words.codes
            ]
        ),
        "stretched_letter_rate": np.diff(
            np.searchsorted(elongation_starts, texts.offsets)
        )
        / np.maximum(texts.sizes, 1),
    }
    return np.column_stack([features[name] for name in FEATURES])


@dataclass(frozen=True)
class ToxicityModel:
    """Scores toxicity from 0 to 1. Falls back to `base_rate` without `trees`, which need examples of both classes."""

    lexicon: Lexicon
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory. The lexicon (`lexicon.json`) is written last."""
        if self.trees is not None:
            PipelineModel([self.trees, self.calibration]).save(f"{path}/stages")
        terms = dict(zip(self.lexicon.terms.to_pylist(), self.lexicon.tiers.tolist()))
        files.write_atomically(
            spark,
            f"{path}/lexicon.json",
            json.dumps({"terms": terms, "base_rate": self.base_rate}).encode(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        saved = json.loads(files.read_text(spark, f"{path}/lexicon.json"))
        stages = (
            PipelineModel.load(f"{path}/stages").stages
            if files.exists(spark, f"{path}/stages")
            else []
        )
        return cls(Lexicon.of(saved["terms"]), saved["base_rate"], *stages)

    def score(
        self, docs: DataFrame, *, text_col: str = "text", score_col: str = "score"
    ) -> DataFrame:
        """Add `score_col`, the probability that each document is toxic. Null or empty texts score 0."""
        has_text = F.octet_length(quoted_col(text_col)) > 0
        if self.trees is None:
            return docs.withColumn(
                score_col, F.when(has_text, self.base_rate).otherwise(0.0)
            )
        columns = [f"column_{i}" for i in range(len(docs.columns))]
        df = docs.select("*", sanitize_utf8(text_col)).toDF(*columns, "text")
        df = self.calibration.transform(
            _raw_scores(self.trees, _with_features(df, self.lexicon, F.lit(FOLDS)))
        )
        temp_col = unused_name("score", [*docs.columns, score_col])
        scored_df = df.select(*columns, "prediction").toDF(*docs.columns, temp_col)
        return scored_df.withColumn(
            score_col, F.when(has_text, F.col(temp_col)).otherwise(0.0)
        ).drop(temp_col)

    def keep_harmless(
        self, docs: DataFrame, threshold: float = 0.5, *, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        score_col = unused_name("score", docs.columns)
        return (
            self.score(docs, text_col=text_col, score_col=score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    trees: int = 12,
    depth: int = 3,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on a seeded sample of at most `max_examples` documents labelled 0 or 1 in `labels`.

    The lexicon is also learned from the data, in any language. Training features use out-of-fold lexicons,
    so the trees see how the lexicon performs on unseen text. One fold is held out from the trees for
    calibration. Near-duplicates usually share a fold and count once when learning the lexicon.

    Null ids and labels are ignored. An id is toxic if any of its labels is 1, and its maximum text value is used.
    """
    texts_df = docs.select(
        quoted_col(id_col).alias("id"), sanitize_utf8(text_col).alias("text")
    )
    labels_df = labels.select(
        quoted_col(id_col).alias("id"), quoted_col(label_col).cast("int").alias("label")
    )
    examples_df = _sample_examples(texts_df, labels_df, max_examples, seed)
    lexicon = learn_lexicon(
        examples_df.groupBy("family", "fold", "label").agg(
            F.min_by("words", "id").alias("words")
        )
    )
    features_df = materialize_to_parquet(
        _with_features(examples_df, lexicon, F.col("fold")).select(
            "id", "fold", "label", "features"
        )
    )
    n_examples, base_rate, n_classes = features_df.selectExpr(
        "count(*)",
        "coalesce(avg(label), 0)",
        f"size(collect_set(IF(fold != {_CALIBRATION_FOLD}, label, NULL)))",
    ).first()
    if n_classes < 2:
        return ToxicityModel(lexicon, base_rate)

    # Boosting runs many short jobs. Use few partitions and a fixed row order to keep them fast and deterministic.
    features_df = materialize(
        features_df.coalesce(n_examples // _EXAMPLES_PER_TASK + 1).sortWithinPartitions(
            "id"
        )
    )
    estimator = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.2,
        minInstancesPerNode=5,
        maxBins=128,
        seed=seed,
    )
    model = estimator.fit(features_df.filter(F.col("fold") != _CALIBRATION_FOLD))
    holdout_df = _raw_scores(
        model, features_df.filter(F.col("fold") == _CALIBRATION_FOLD)
    ).select("raw", "label")
    # Anchor both ends of the calibration curve so that it stays reasonable where the fold has no examples.
    endpoints_df = create_local_df(
        docs.sparkSession, [(0.0, 0), (1.0, 1)], "raw double, label int"
    )
    return ToxicityModel(
        lexicon,
        base_rate,
        model,
        IsotonicRegression(featuresCol="raw").fit(holdout_df.union(endpoints_df)),
    )


def _sample_examples(
    texts_df: DataFrame, labels_df: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample examples with `id`, `label`, `text`, distinct `words`, `family` (near-duplicate group key) and `fold`."""
    labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels_df = labels_df.join(
        texts_df.select("id").distinct(), "id", "left_semi"
    )
    sampled_labels_df = materialize(
        matched_labels_df.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(
            sample_size
        )
    )
    sample_df = (
        texts_df.join(F.broadcast(sampled_labels_df), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )

    def extract_distinct_words(block: TextBlock) -> Results:
        words = lower_case_words(block)
        rows, codes = np.divmod(distinct(words.rows << 32 | words.codes), 1 << 32)
        offsets = np.searchsorted(rows, np.arange(len(block) + 1))
        return {
            "words": to_list_array(
                normalize_lookalikes(words.vocabulary).take(codes), offsets
            )
        }

    rare_words_expr = f"filter(words, word -> length(word) >= {_RARE_WORD_LENGTH})"
    minhash = F.expr(
        f"coalesce(array_min(transform({rare_words_expr}, word -> xxhash64(word))), xxhash64(text))"
    )
    sample_df = annotate(
        sample_df, F.col("text"), "words array<string>", extract_distinct_words
    ).withColumn("family", minhash)
    return materialize_to_parquet(
        sample_df.withColumn(
            "fold", F.pmod(F.xxhash64(F.lit(seed), "family"), F.lit(FOLDS))
        )
    )


def _with_features(df: DataFrame, lexicon: Lexicon, fold_index: Column) -> DataFrame:
    broadcast_lexicon = df.sparkSession.sparkContext.broadcast(lexicon)

    def extract_features(texts: TextBlock, fold_indices: pa.Array) -> Results:
        features = toxicity_features(
            texts, broadcast_lexicon.value, fold_indices.to_numpy()
        )
        return {
            "features": to_list_array(
                features.ravel(), np.arange(len(texts) + 1) * len(FEATURES)
            )
        }

    features_df = annotate(
        df, F.col("text"), "features array<double>", extract_features, fold_index
    )
    return features_df.withColumn("features", array_to_vector("features"))


def _raw_scores(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("raw")
    )
