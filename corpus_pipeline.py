"""Convert raw documents to token ids: quality filtering, two deduplication passes, decontamination, tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage takes the
session, the previous stage's output and the data folder. All stages except the last preserve their
input columns, including any extra ones, and recompute `n_chars` where text was removed. Empty input
produces empty output.

When run as a script, it checkpoints each stage in the output folder and resumes from there on restart.
"""

import sys
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewright.functions.sql import unused_name
from rulewright.llm.dedup.near_duplicates import drop_near_duplicates
from rulewright.llm.dedup.repeats import remove_repeats
from rulewright.llm.filters.decontamination import remove_contamination
from rulewright.llm.queries import multilingual_bpe, quality_model, table
from rulewright.llm.tokens.byte_bpe import encode_texts
from rulewright.session import build_session
from rulewright.sources.scratch import materialize_to_parquet
from rulewright.sources.store import Store
from rulewright.sources.tables import repartition_if_needed


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null and blank texts. Duplicates get the same result."""
    docs = repartition_if_needed(docs)
    return quality_model(docs, table(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster. All blank texts are kept."""
    return drop_near_duplicates(repartition_if_needed(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first occurrence, and drop documents left empty.

    Null ids sort last, duplicate rows count as later occurrences, and null or empty input texts are kept.
    """
    return _apply_and_update_n_chars(docs, remove_repeats)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents left with no words. Null or empty input texts are kept."""
    return _apply_and_update_n_chars(
        repartition_if_needed(docs),
        lambda df: remove_contamination(df, table(spark, sf_dir, "benchmark")),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens` to every row. Null or empty texts produce no tokens."""
    return encode_texts(repartition_if_needed(docs), multilingual_bpe())


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, store: Store) -> DataFrame:
    """Like `run`, but checkpoint each result under its stage name so that a restart skips completed stages.

    Rejects a store that contains results for different inputs. Writes and returns `stage_report`: the
    `documents` and `text_bytes` remaining after each `step`.
    """
    inputs = {
        name: table(spark, sf_dir, name)
        for name in ("documents", "labels", "benchmark")
    }
    store.claim("pipeline", **inputs)
    docs = inputs["documents"]
    stage_stats = [_size(docs, 0, "input")]
    for step, (name, stage) in enumerate(STAGES, 1):
        docs = store.table(name).ensure(partial(stage, spark, docs, sf_dir))
        stage_stats.append(_size(docs, step, name))
    return (
        store.table("stage_report")
        .ensure(lambda: reduce(DataFrame.union, stage_stats))
        .orderBy("step")
    )


def _size(docs: DataFrame, step: int, stage_name: str) -> DataFrame:
    agg_exprs = (
        "count(*) AS documents",
        "coalesce(sum(octet_length(text)), 0) AS text_bytes",
    )
    return docs.selectExpr(f"{step} AS step", f"'{stage_name}' AS stage", *agg_exprs)


def _apply_and_update_n_chars(docs: DataFrame, transform) -> DataFrame:
    """Apply `transform` and recompute `n_chars` for the texts it shortened."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    bytes_before_col = unused_name("bytes_before", docs.columns)
    transformed_df = transform(
        docs.withColumn(bytes_before_col, F.octet_length("text"))
    )
    updated_n_chars = F.when(
        F.octet_length("text") < F.col(bytes_before_col),
        F.length("text").cast(docs.schema["n_chars"].dataType),
    )
    return transformed_df.withColumn(
        "n_chars", updated_n_chars.otherwise(F.col("n_chars"))
    ).drop(bytes_before_col)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    session = build_session()
    run_resumable(session, sys.argv[1], Store(session, sys.argv[2])).show()
