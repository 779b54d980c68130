"""Approximate metrics and checks for when exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from rulewright.operators.profiling.cells import to_cells
from rulewright.operators.profiling.estimates import (
    estimate_distinct_counts,
    estimate_entropy,
    estimate_top_values,
)
from rulewright.operators.rules.row_rules import RowRules
from rulewright.operators.rules.table_checks import check_medians_approximately
from rulewright.plans.profiling import update_trailing_profiles
from rulewright.queries.dataset import SHIPMENT_TIMES, Dataset
from rulewright.sources.store import Store


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values and shapes in every lake column."""
    return estimate_distinct_counts(Dataset(spark, data_dir).lake_cells())


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five most frequent values in each string column of the shipments."""
    shipments = Dataset(spark, data_dir).table("shipments")
    string_columns = [
        name for name, sql_type in shipments.dtypes if sql_type == "string"
    ]
    return estimate_top_values(to_cells(shipments, columns=string_columns))


def approx_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the entropy of each shipment column."""
    return estimate_entropy(to_cells(Dataset(spark, data_dir).table("shipments")))


def approx_median_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the shipments against their median rules using an approximate median."""
    dataset = Dataset(spark, data_dir)
    return check_medians_approximately(
        dataset.table("shipments"), dataset.shipment_rules()
    )


def merge_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored daily sketches into trailing seven-day profiles of the shipment columns."""
    shipments = Dataset(spark, data_dir).shipments_by_day().drop(*SHIPMENT_TIMES)
    return update_trailing_profiles(
        shipments, "load_day", shipments.columns, Store.scratch(spark, "summaries")
    )


def sampled_violation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each row rule's error rate from a 10% sample of the shipments."""
    dataset = Dataset(spark, data_dir)
    shipments = dataset.table("shipments")
    rates = RowRules(dataset.shipment_rules(), shipments.schema).estimate_error_rates(
        shipments
    )
    return rates.select(
        "rule_id", "row_count", "sample_rows", "violation_count", "error_rate"
    )
