"""Tests for the corpus CLI. All texts are synthetic, including the low-quality samples and the toxic term."""

import pytest

from rulewright.llm.cli import main
from rulewright.llm.queries import tokenizer_file
from rulewright.llm.tokens.token_files import read_token_files
from rulewright.sources.tables import create_local_df
from tests.llm.brute_force import build_tiktoken_encoding
from tests.llm.corpora import DOCUMENT_SCHEMA, replace_random_words, generate_prose


@pytest.fixture
def saved(spark, tmp_path):
    def write_parquet(name, rows, schema=DOCUMENT_SCHEMA):
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return tmp_path / name

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a CLI command and returns its output path."""

    def run_command(command, *args):
        main([command, *map(str, args), "--out", str(tmp_path / command)])
        return str(tmp_path / command)

    return run_command


def test_pipeline_converts_html_to_token_files(spark, saved, run):
    first_text = generate_prose(1, 200)
    second_text = generate_prose(2, 80)
    benchmark_text = generate_prose(3, 12).rstrip(".")
    texts = [
        first_text,
        replace_random_words(first_text, 1, 9),
        f"{second_text}({first_text[:150]})",
        f"Before {benchmark_text} after",
    ]
    pages_path = saved(
        "pages",
        enumerate(f"<nav>Home</nav><p>{text}" for text in texts),
        "doc_id long, html string",
    )
    deduplicated_path = run(
        "cut-repeats",
        run("drop-copies", run("extract-text", pages_path), "--percent", 60),
    )
    clean_path = run(
        "decontaminate",
        deduplicated_path,
        "--benchmark",
        saved("items", [(1, benchmark_text)], "item_id long, text string"),
    )

    expected_texts = {0: first_text, 2: f"{second_text}()", 3: "Before  after"}
    expected_ids = {
        doc_id: build_tiktoken_encoding().encode_ordinary(text)
        for doc_id, text in expected_texts.items()
    }
    ranks_path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    parquet_df = spark.read.parquet(run("tokenize", clean_path, "--ranks", ranks_path))
    token_files_df = read_token_files(
        spark, run("write-tokens", clean_path, "--vocabulary", ranks_path)
    )
    assert [
        dict(df.select("doc_id", "token_ids").collect())
        for df in (parquet_df, token_files_df)
    ] == [expected_ids, expected_ids]
    with pytest.raises(SystemExit):
        run("extract-text", pages_path)


def test_trained_models_filter_low_quality_and_toxic_documents(spark, saved, run):
    def make_text(doc_id):
        prose = generate_prose(doc_id, 80)
        return {0: prose.upper().replace(" ", "!! "), 1: f"you grelt {prose}"}.get(
            doc_id % 5, prose
        )

    docs_path = saved("docs", [(doc_id, make_text(doc_id)) for doc_id in range(300)])
    trusted_path = saved("trusted", zip(range(2, 300, 5)), "doc_id long")
    labels_path = saved(
        "labels",
        [(doc_id, int(doc_id % 5 == 1)) for doc_id in range(200)],
        "doc_id long, toxic int",
    )
    high_quality_path = run(
        "drop-junk",
        docs_path,
        "--model",
        run("learn-quality", docs_path, "--trusted", trusted_path),
    )
    non_toxic_path = run(
        "drop-toxic",
        high_quality_path,
        "--model",
        run("learn-toxicity", docs_path, "--labels", labels_path),
    )
    assert dict(spark.read.parquet(non_toxic_path).collect()) == {
        doc_id: make_text(doc_id) for doc_id in range(300) if doc_id % 5 > 1
    }


def test_shard_and_search_commands(spark, saved, run):
    rows = [
        (1, "a", [1.0, 1.0]),
        (2, "a", [1.0, -1.0]),
        (3, "b", [-1.0, -1.0]),
        (4, "b", [2.0, 3.0]),
    ]
    schema = "doc_id long, source string, embedding array<double>"
    shards_df = spark.read.parquet(
        run("shard", saved("docs", rows, schema), "--shards", 2)
    )
    assert sorted(shards_df.select("shard", "source").collect()) == [
        (0, "a"),
        (0, "b"),
        (1, "a"),
        (1, "b"),
    ]

    schema = schema.replace("doc_id", "vec_id")
    results_path = run(
        "search",
        saved("all", rows, schema),
        "--queries",
        saved("one", rows[:1], schema),
        "--neighbours",
        3,
    )
    assert [
        row.neighbour_id
        for row in spark.read.parquet(results_path).orderBy("rank").collect()
    ] == [1, 4, 2]
