"""Queries that run each corpus operator on a folder of sample tables and report one row per document.

Reports contain counts and hashes instead of full texts and ids, so that two runs are easy to compare. The
folder contains the Parquet tables `documents`, `labels`, `benchmark`, `pages` and `embeddings`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewright.llm.dedup.near_duplicates import near_duplicate_classes
from rulewright.llm.dedup.repeats import find_repeats
from rulewright.llm.extraction.main_text import extract_main_text
from rulewright.llm.filters.decontamination import find_contamination
from rulewright.llm.filters.quality import QualityModel, fit_quality
from rulewright.llm.filters.toxicity import fit_toxicity
from rulewright.llm.search.hamming import nearest_codes, sign_code
from rulewright.llm.tokens.byte_bpe import ByteBpe, encode_texts
from rulewright.llm.tokens.library_tokenizer import LibraryTokenizer
from rulewright.llm.tokens.sharding import interleave_shards
from rulewright.llm.tokens.token_files import read_token_files, write_token_files
from rulewright.sources.scratch import new_scratch_path
from rulewright.sources.tables import repartition_if_needed

END_OF_DOCUMENT = 2
SHARDS = 16
NEIGHBOURS = 10


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def multilingual_bpe() -> ByteBpe:
    return ByteBpe.from_file(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model with the documents labelled good as positives, holding out a third for testing."""
    return fit_quality(
        docs, labels.filter((F.col("quality") == 1) & ~_held_out_for_quality())
    )


def token_planes(spark: SparkSession, folder: str) -> DataFrame:
    """Write tokenized documents to plane files, read them back, and report each document's offset and checksum."""
    tokenizer = LibraryTokenizer.from_file(
        tokenizer_file("word_bpe_49k.json"), by_word=True
    )
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        table(spark, folder, "documents"),
        output_path,
        tokenizer,
        end_id=END_OF_DOCUMENT,
    )
    documents = read_token_files(spark, output_path, packed=True)
    return documents.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(repartition_if_needed(table(spark, folder, "pages")))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates an earlier 100-byte span of the corpus, and hash the rest."""
    return find_repeats(
        table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = table(spark, folder, "documents")
    is_held_out = _id_checksum() % 5 == 0
    model = fit_toxicity(docs, table(spark, folder, "labels").filter(~is_held_out))
    return _predictions(model.score(repartition_if_needed(docs)), is_held_out)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report hashes of each document's byte-level BPE ids and of the decoded bytes."""
    docs = repartition_if_needed(table(spark, folder, "documents"))
    return encode_texts(
        docs, multilingual_bpe(), packed=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def hamming_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every fiftieth embedding by Hamming distance between sign bits."""
    codes = table(spark, folder, "embeddings").select(
        "vec_id", sign_code(F.col("embedding")).alias("code")
    )
    return nearest_codes(codes, codes.filter("vec_id % 50 = 0"), NEIGHBOURS)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    overlap = find_contamination(
        repartition_if_needed(table(spark, folder, "documents")),
        table(spark, folder, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicate_classes(
        repartition_if_needed(table(spark, folder, "documents"))
    )


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of sixteen shards with equal row counts, stratified by source."""
    docs = table(spark, folder, "documents").selectExpr(
        "doc_id",
        "source",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return interleave_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on positive examples and the unlabelled corpus."""
    docs = repartition_if_needed(table(spark, folder, "documents"))
    return _predictions(
        quality_model(docs, table(spark, folder, "labels")).score(docs),
        _held_out_for_quality(),
    )


def _id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string"))


def _held_out_for_quality() -> Column:
    return _id_checksum() % 3 == 1


def _predictions(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )
