"""Lossless CSV I/O that preserves nulls, empty strings, quotes, line breaks and surrounding whitespace."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rulewright.functions.columns import source_columns
from rulewright.functions.sql import quote_name
from rulewright.sources.tables import repartition_if_needed

# RFC 4180 quoting. An empty field is null and a quoted empty field is the empty string.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD_COLUMN = "_broken_record"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV, formatting every non-missing value as a string."""
    columns = source_columns(df.schema).values()
    string_df = repartition_if_needed(df).selectExpr(
        *(f"{column.text_form} AS {column.quoted}" for column in columns)
    )
    string_df.write.options(**DIALECT, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], **options: str
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files as the given string columns; `options` override the dialect.

    Returns the valid records, and the `record_text` of corrupt records with the wrong number of fields.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*columns, _CORRUPT_RECORD_COLUMN)]
    )
    # Spark reads any field equal to `nullValue` as null, so use a sentinel that appears in no file.
    read_options = {
        **DIALECT,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        **options,
    }
    # Disable column pruning: the parser only validates field counts when it reads all fields.
    read_options |= {
        "columnPruning": False,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    records = spark.read.schema(schema).options(**read_options).csv(path)
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    # Spark rejects scans of only the corrupt record column, so reference a data column in an always-true predicate.
    always_true = F.expr(f"coalesce(length({quote_name(columns[0])}), 0) >= 0")
    return (
        records.filter(corrupt_record.isNull()).drop(_CORRUPT_RECORD_COLUMN),
        records.filter(corrupt_record.isNotNull() & always_true).select(
            corrupt_record.alias("record_text")
        ),
    )
