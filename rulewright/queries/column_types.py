"""Queries for semantic type inference and type coercion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewright.functions.times import from_micros
from rulewright.operators.profiling import semantic_types
from rulewright.operators.profiling.cells import (
    lake_cells,
    compute_shape_histogram,
    to_cells,
)
from rulewright.plans.profiling import write_typed_copy
from rulewright.queries.dataset import Dataset
from rulewright.sources.store import Store
from rulewright.vocabulary import COLUMN_KEY


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physical type, semantic type and date format of each `shipments` and `sensor_frames` column."""
    dataset = Dataset(spark, data_dir)
    cells = DataFrame.unionByName(
        *(
            to_cells(dataset.table(name), name)
            for name in ("shipments", "sensor_frames")
        )
    )
    return semantic_types.infer_types(cells).select(
        *COLUMN_KEY, "dtype", "semantic_dtype", "layout"
    )


def infer_types_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a typed schema for every all-string lake table."""
    inferred_types = semantic_types.infer_types(Dataset(spark, data_dir).lake_cells())
    return inferred_types.select(*COLUMN_KEY, "semantic_dtype", "target_type", "layout")


def _converted_lake(dataset: Dataset, semantic_type: str) -> DataFrame:
    """Return the coerced cells of lake columns of the given semantic type, with `row_id` and a `had_text` flag."""
    inferred_types = semantic_types.infer_types(dataset.lake_cells()).filter(
        F.col("semantic_dtype") == semantic_type
    )
    lake = dataset.table("lake_cells").selectExpr(
        "*", "cell_text IS NOT NULL AS had_text"
    )
    return semantic_types.coerce_cells(
        lake_cells(lake, by=["row_id", "had_text"]), inferred_types
    )


def coerce_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every cell to boolean in the lake columns that contain only boolean flags."""
    cells = _converted_lake(Dataset(spark, data_dir), "boolean")
    return cells.selectExpr("row_id", *COLUMN_KEY, "whole = 1 AS bool_value")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every cell in the numeric lake columns to double. Integer columns also get an exact long value."""
    cells = _converted_lake(Dataset(spark, data_dir), "numeric")
    return cells.selectExpr(
        "row_id", *COLUMN_KEY, "whole AS long_value", "measure AS double_value"
    )


def coerce_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lake columns with a single date format into UTC timestamps. Invalid dates are null and flagged."""
    return _converted_lake(Dataset(spark, data_dir), "datetime").selectExpr(
        "row_id",
        *COLUMN_KEY,
        "layout",
        f"{from_micros('whole')} AS parsed_at",
        "had_text AND whole IS NULL AS impossible",
    )


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of value shapes (format patterns) for each lake column."""
    return compute_shape_histogram(Dataset(spark, data_dir).lake_cells())


def type_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lake columns where a few nonconforming values block type inference, with the most frequent such value."""
    return semantic_types.find_type_blockers(Dataset(spark, data_dir).lake_cells())


def write_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the shipments cast to their inferred types and return its per-column statistics."""
    return write_typed_copy(
        Dataset(spark, data_dir).table("shipments"), Store.scratch(spark, "typed")
    )
