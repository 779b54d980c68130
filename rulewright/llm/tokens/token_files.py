"""Read and write a tokenised corpus as a directory of plane files (see `plane_format`) using Spark tasks.

The directory's `manifest` Parquet table lists the files in corpus order. It is written last, so a
directory without it is incomplete. Tasks access the files through pyarrow: a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulewright.llm.common.arrays import batch_segments
from rulewright.llm.common.texts import (
    BLOCK_BYTES,
    TextBlock,
    quoted_col,
    sanitize_utf8,
)
from rulewright.llm.tokens.ids import Encoder, Tokens, id_type
from rulewright.llm.tokens.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from rulewright.sources import files
from rulewright.sources.shipping import ship_library

_WRITE_STATS_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
_TOKENS_PER_BATCH = 1_000_000


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    *,
    end_id: int | None = None,
    layout: PlaneLayout = PlaneLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents into a new directory, sorted by ascending integer id, and return the manifest.

    If given, `end_id` is appended to each document. Each range partition is encoded, compressed and
    streamed to one file; task retries are idempotent. Duplicate rows are kept. Null ids sort last, ties
    are broken by a hash of the text, and null text is treated as empty.
    """
    spark = docs.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    ship_library(spark)
    folder_uri = files.qualify_path(spark, folder)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    max_token_id = max(encoder.vocabulary_size - 1, end_id or 0)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, path = _open_folder(folder_uri)
        fs.create_dir(path)
        file_name = f"tokens-{TaskContext.get().partitionId():09d}.planes"
        temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as file:
            writer = PlaneWriter(file, layout, max_token_id)
            for batch in chain([first_batch], batches):
                texts = TextBlock.of(batch["text"])
                for start, end in batch_segments(texts.offsets, BLOCK_BYTES):
                    tokens = broadcast_encoder.value.encode(texts.rows(start, end))
                    writer.append(
                        batch["id"][start:end],
                        tokens if end_id is None else tokens.ended_by(end_id),
                    )
            writer.finish()
            stats = {
                "n_documents": writer.n_documents,
                "n_tokens": writer.n_tokens,
                "n_bytes": file.tell(),
            }
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])

    texts_df = docs.select(
        quoted_col(id_col).cast("bigint").alias("id"),
        sanitize_utf8(text_col).alias("text"),
    )
    # Add the source partition id as a tie-breaker so that range partitioning can split duplicate rows.
    texts_df = texts_df.withColumn("origin", F.spark_partition_id())
    sort_keys = F.asc_nulls_last("id"), F.xxhash64("text"), "origin"
    stats_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _WRITE_STATS_SCHEMA)
    )
    # The unpartitioned window is safe because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    stats_df.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per `file` with `n_documents`, `n_tokens`, `n_bytes` and its global token offset `start`."""
    return spark.read.schema(f"{_WRITE_STATS_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, `n_tokens` and `token_ids` (see `id_type`)."""
    if not files.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"no finished token files in {folder}")
    ship_library(spark)
    folder_uri = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open_folder(folder_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                reader = PlaneReader(file)
                for start, end in batch_segments(reader.offsets, _TOKENS_PER_BATCH):
                    offsets = reader.offsets[start : end + 1]
                    tokens = Tokens(
                        reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    metadata = {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                    }
                    yield pa.record_batch(
                        {
                            **metadata,
                            "n_tokens": tokens.counts,
                            "token_ids": tokens.to_arrow(packed),
                        }
                    )

    manifest = read_manifest(spark, folder)
    files_df = manifest.select("file", "start").repartition(max(manifest.count(), 1))
    return files_df.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {id_type(packed)}",
    )


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a pyarrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
