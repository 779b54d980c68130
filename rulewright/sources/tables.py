"""Batch and streaming readers for input tables."""

import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rulewright.functions.sql import quote_name
from rulewright.sources import files
from rulewright.sources.store import StoredTable

FILE_FORMATS = ("parquet", "orc", "json")

# Repartitioning pays off if a table has at least this many bytes per core and would use at most 1/4 of the cores.
_SPREAD_BYTES_PER_CORE = 64 * 1024
_REPARTITION_BYTES_PER_CORE = 4


def _MIN_PARALLELISM_GAIN(spark: SparkSession, source: str) -> bool:
    # True if `source` should be treated as a catalog name rather than a path.
    return "/" not in source and not files.exists(spark, source)


def _infer_format(path: str) -> str:
    suffix = path.rstrip("/").rpartition(".")[2]
    return suffix if suffix in FILE_FORMATS else "parquet"


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a catalog table or view by name, or a `StoredTable`, directory or file by path.

    The format defaults to Parquet unless the path's extension is another of the `FILE_FORMATS`.
    """
    if _MIN_PARALLELISM_GAIN(spark, source):
        return spark.table(source)
    table = StoredTable(spark, source)
    return (
        table.read()
        if table.exists()
        else spark.read.format(_infer_format(source)).load(source)
    )


def to_sql_relation(spark: SparkSession, source: str) -> str:
    """Return the SQL relation for a `read_table` source. Stored tables are pinned to their current version."""
    if _MIN_PARALLELISM_GAIN(spark, source):
        return source
    table = StoredTable(spark, source)
    return (
        table.relation()
        if table.exists()
        else f"{_infer_format(source)}.{quote_name(files.qualify_path(spark, source))}"
    )


def get_table_name(source: str) -> str:
    """Return a source's table name: its catalog name, or its path's basename without the format extension."""
    name = source.rstrip("/").rpartition("/")[2]
    stem, _, suffix = name.rpartition(".")
    return stem if stem and suffix in FILE_FORMATS else name


def read_named_tables(
    spark: SparkSession, sources: Iterable[str]
) -> dict[str, DataFrame]:
    """Read sources into a dict keyed by table name. Use `NAME=source` to set a name explicitly."""
    tables = {}
    for source in sources:
        alias_match = re.fullmatch(r"([\w.]+)=(.+)", source)
        name, source = (
            alias_match.groups() if alias_match else (get_table_name(source), source)
        )
        if name in tables:
            raise ValueError(
                f"two tables would be filed as {name}; name one of them, as in other_{name}={source}"
            )
        tables[name] = read_table(spark, source)
    return tables


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet from a directory or a single file, using an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark can only stream a single file if its path is a glob pattern.
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small in-memory DataFrame via Arrow, so reading it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a table with very few Parquet row groups across all cores before expensive per-row work.

    Each row group is read by one task, so such a table would leave most cores idle. Large tables have
    enough row groups and are never shuffled here.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    input_files = [] if df.isStreaming else df._jdf.inputFiles()
    if not 0 < len(input_files) * _REPARTITION_BYTES_PER_CORE <= num_cores:
        return df
    paths = [unquote(path) for path in input_files if path.endswith(".parquet")]
    if (
        sum(files.get_file_size(spark, path) for path in paths)
        < num_cores * _SPREAD_BYTES_PER_CORE
    ):
        return df
    num_row_groups = sum(files.count_row_groups(spark, path) for path in paths)
    return (
        df.repartition(num_cores)
        if num_row_groups * _REPARTITION_BYTES_PER_CORE <= num_cores
        else df
    )
