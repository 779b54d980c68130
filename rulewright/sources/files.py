"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Read the row group count from a Parquet file's footer."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        _locate(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it, so readers never see a partial write."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")
