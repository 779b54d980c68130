import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulewright.llm.search import hamming
from rulewright.sources.tables import create_local_df
from tests.llm.brute_force import nearest

CODE_SCHEMA = "vec_id bigint, code binary"


@pytest.mark.parametrize(
    "segments, rows, k",
    [(1, 300, 5), (4, 2000, 10), (9, 100, 3), (2, 4, 10), (2, 0, 1)],
)
def test_multi_index_returns_exact_nearest_neighbours(segments, rows, k):
    rng = np.random.default_rng(segments)
    codes, queries = (
        rng.integers(0, 2**16, (size, segments), dtype=np.uint16) for size in (rows, 30)
    )
    codes[rows // 2 :: 3] = queries[0]
    actual = set(zip(*hamming.MultiIndex(codes).nearest(queries, k)))
    int_codes = [
        {i: int.from_bytes(code.tobytes()) for i, code in enumerate(matrix)}
        for matrix in (codes, queries)
    ]
    assert actual == {row[:3] for row in nearest(*int_codes, k)}


def test_search_stops_early_once_top_k_is_final(monkeypatch):
    radii, original_flips = [], hamming._flips
    monkeypatch.setattr(
        hamming, "_flips", lambda radius: radii.append(radius) or original_flips(radius)
    )
    codes = np.array([[1, 1, 1, 3], [255, 255, 255, 255]], np.uint16)
    assert hamming.MultiIndex(codes).nearest(np.zeros((1, 4), np.uint16), 1)[
        2
    ].tolist() == [5]
    assert radii == [0, 0, 0, 0, 1, 1]


def test_sharded_search_with_skewed_codes_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hamming, "SHARD_BYTES", 1000)
    monkeypatch.setattr(hamming, "QUERIES_PER_BLOCK", 20)
    rng = random.Random(0)
    codes = {
        vec_id: 77 if vec_id % 3 == 0 else rng.getrandbits(40) for vec_id in range(1500)
    }
    rows = [(vec_id, code.to_bytes(5)) for vec_id, code in codes.items()]
    codes_df = create_local_df(
        spark, [*rows, rows[1], (None, bytes(5)), (2000, None)], CODE_SCHEMA
    ).withColumn("distance", F.lit(1))
    actual = hamming.nearest_codes(
        codes_df, codes_df.filter("vec_id % 25 = 0"), 7
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        nearest(codes, {vec_id: codes[vec_id] for vec_id in range(0, 1500, 25)}, 7)
    )


def test_handles_fewer_rows_than_k_short_codes_and_empty_input(spark):
    codes_df = create_local_df(
        spark, [(1, b"\x01"), (2, b"\x01\x03\x01"), (3, b"")], CODE_SCHEMA
    )
    empty_df = create_local_df(spark, [], CODE_SCHEMA)
    result_df = hamming.nearest_codes(codes_df, codes_df.filter("vec_id = 1"), 5)
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 0, 1),
        (1, 2, 3, 3),
        (1, 3, 1, 2),
    ]
    assert (
        hamming.nearest_codes(empty_df, codes_df).collect()
        == hamming.nearest_codes(codes_df, empty_df).collect()
        == []
    )


def test_sign_code_sets_bits_for_positive_components(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.1, -0.0, 3.0],),
        ([],),
        (None,),
    ]
    codes_df = create_local_df(spark, vectors, "v array<float>").select(
        hamming.sign_code(F.col("v"))
    )
    assert [code for (code,) in codes_df.collect()] == [b"\x86\x80", None, None]
