import io

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rulewright.llm.common.texts import TextBlock
from rulewright.llm.queries import tokenizer_file
from rulewright.llm.tokens.ids import Tokens
from rulewright.llm.tokens.library_tokenizer import LibraryTokenizer
from rulewright.llm.tokens.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from rulewright.llm.tokens.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, with_clashing_columns
from tests.support import session_setting


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json")))


@pytest.fixture(scope="module")
def by_word():
    return LibraryTokenizer.from_file(tokenizer_file("word_bpe_49k.json"), by_word=True)


def build_plane_file(sequences, layout, max_token_id):
    buffer = io.BytesIO()
    writer = PlaneWriter(buffer, layout, max_token_id)
    for doc_id, sequence in enumerate(sequences):
        writer.append(pa.array([doc_id or None], pa.int64()), Tokens.of([sequence]))
    writer.finish()
    return buffer


@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=20), max_size=6),
    st.integers(1, 19),
    st.sampled_from([1, 8]),
)
@settings(deadline=None)
def test_documents_round_trip_via_indexed_reads(sequences, ids_per_block, plane_bits):
    reader = PlaneReader(
        build_plane_file(sequences, PlaneLayout(ids_per_block, plane_bits), 2**32 - 1)
    )
    assert [
        reader.read(*span).tolist() for span in zip(reader.offsets, reader.offsets[1:])
    ] == sequences
    assert reader.doc_ids.to_pylist() == [
        doc_id or None for doc_id in range(len(sequences))
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_compress_skewed_ids_better_than_plain_integers(plane_bits):
    ids = np.minimum(np.random.default_rng(0).geometric(0.002, 200_000), 49_999).astype(
        "<u2"
    )
    plane_file = build_plane_file(
        [ids.tolist()], PlaneLayout(plane_bits=plane_bits), 49_999
    )
    assert len(plane_file.getvalue()) < 0.9 * len(zstandard.compress(ids.tobytes()))


def test_rejects_corrupt_files_and_out_of_range_ids():
    content = build_plane_file([list(range(1000))], PlaneLayout(), 999).getvalue()
    with pytest.raises(ValueError, match="not a whole file"):
        PlaneReader(io.BytesIO(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(
            io.BytesIO(content[:100] + bytes([content[100] ^ 1]) + content[101:])
        ).read(0, 10)
    with pytest.raises(ValueError, match="exceeds"):
        build_plane_file([[1000]], PlaneLayout(), 999)


@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aZs'.,!1 \n\x1c\x85\u0301İΣ字", "<|endoftext|>"])
        ).map("".join),
        max_size=5,
    )
)
@settings(max_examples=300, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(library, by_word, texts):
    expected = Tokens.of(
        [library.encode(text, add_special_tokens=False).ids for text in texts]
    )
    actual = by_word.encode(TextBlock.of(texts))
    assert (actual.ids.tolist(), actual.offsets.tolist()) == (
        expected.ids.tolist(),
        expected.offsets.tolist(),
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="independently"):
        LibraryTokenizer.from_file(path, by_word=True)
    actual = LibraryTokenizer.from_file(path).encode(TextBlock.of(["a  b"]))
    assert actual.ids.tolist() == Tokenizer.from_file(str(path)).encode("a  b").ids


def test_edge_case_rows_are_written_in_doc_id_order(
    spark, documents, library, by_word, tmp_path
):
    rows = [
        (-5, generate_prose(1, 30_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    output_dir = str(tmp_path / "token files")
    docs_df = with_clashing_columns(documents(rows[::-1]), "start")
    manifest_df = write_token_files(
        docs_df, output_dir, by_word, end_id=2, layout=PlaneLayout(1000, 1)
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        (doc_id, [*library.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert [(row.doc_id, row.token_ids) for row in actual] == expected
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual)]
    ).tolist()[:-1]
    assert sum(entry.n_documents for entry in manifest_df.collect()) == len(rows)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, by_word)


def test_start_offsets_are_contiguous_across_files(spark, documents, by_word, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        manifest_df = write_token_files(
            documents([(doc_id, "a b") for doc_id in range(200)]),
            str(tmp_path),
            by_word,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert manifest_df.count() > 1
    assert {
        row.doc_id: row.start
        for row in read_token_files(spark, str(tmp_path)).collect()
    } == {doc_id: 2 * doc_id for doc_id in range(200)}


def test_duplicate_rows_are_distributed_across_files(spark, by_word, tmp_path):
    duplicates_df = spark.range(400, numPartitions=4).selectExpr(
        "1L AS doc_id", "'a b' AS text"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        manifest_df = write_token_files(duplicates_df, str(tmp_path), by_word)
    assert [entry.n_documents for entry in manifest_df.collect()] == [100] * 4


def test_rejects_incomplete_output_and_handles_empty_input(
    spark, documents, by_word, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    assert write_token_files(documents([]), str(tmp_path), by_word).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
