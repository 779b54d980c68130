from collections import Counter

import pyarrow.parquet as pq
import pytest

from rulewright.llm.tokens.sharding import interleave_shards, write_shards
from rulewright.sources.tables import create_local_df
from tests.llm.corpora import clashing_columns_preserved, with_clashing_columns

SOURCE_SCHEMA = "doc_id bigint, source string"


@pytest.fixture
def corpus(spark):
    sources = (
        ["web"] * 3000
        + ["books"] * 700
        + [None] * 301
        + [f"site{site}" for site in range(200)]
    )
    return create_local_df(spark, enumerate(sources), SOURCE_SCHEMA)


def test_each_shard_preserves_source_distribution(spark, corpus):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = interleave_shards(corpus, 7).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(row.doc_id for row in rows) == list(range(4201))
    for shard in range(7):
        shard_rows = sorted(
            (row for row in rows if row.shard == shard), key=lambda row: row.slot
        )
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows))) and len(
            shard_rows
        ) in (600, 601)
        counts = Counter(row.source for row in shard_rows)
        assert [counts["web"], counts["books"], counts[None]] == pytest.approx(
            [3000 / 7, 100, 43], rel=0.04
        )
        web_ids = [row.doc_id for row in shard_rows if row.source == "web"]
        assert web_ids != sorted(web_ids) and min(web_ids) < 100 and max(web_ids) > 2900


def test_order_depends_on_seed_not_partitioning(corpus):
    baseline = set(interleave_shards(corpus, 4).collect())
    assert baseline == set(interleave_shards(corpus.repartition(5), 4).collect())
    assert len(baseline & set(interleave_shards(corpus, 4, seed=1).collect())) < 50


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    docs_df = with_clashing_columns(
        create_local_df(spark, [(1, "a"), (1, "a"), (None, None)], SOURCE_SCHEMA),
        "shard",
        "place",
        "tie",
    )
    rows = interleave_shards(docs_df, 5).collect()
    assert (
        len({row.shard for row in rows}) == 3
        and {row.slot for row in rows} == {0}
        and clashing_columns_preserved(rows)
    )
    assert (
        interleave_shards(create_local_df(spark, [], SOURCE_SCHEMA), 5).collect() == []
    )


def test_duplicate_rows_get_distinct_slots(spark):
    duplicates_df = spark.range(400, numPartitions=4).selectExpr(
        "1L AS doc_id", "'web' AS source"
    )
    assignments = interleave_shards(duplicates_df, 8).select("shard", "slot").collect()
    assert sorted(assignments) == [
        (shard, slot) for shard in range(8) for slot in range(50)
    ]


def test_written_shards_are_in_slot_order(corpus, tmp_path):
    write_shards(interleave_shards(corpus, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(2100))
