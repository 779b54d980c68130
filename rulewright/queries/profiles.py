"""Profiling queries for tables, segments, warehouses and lakes, plus sampling for quick profiles."""

from pyspark.sql import DataFrame, SparkSession

from rulewright.operators.profiling import drift, profiler
from rulewright.operators.profiling.cells import to_cells
from rulewright.operators.profiling.metrics import (
    MetricRequirements,
    get_metrics_for_type,
)
from rulewright.operators.profiling.sampling import sample_rows
from rulewright.plans import profiling
from rulewright.queries.dataset import Dataset
from rulewright.sources.store import Store

STAR_SCHEMA_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the shipments profile: each column's inferred type and its 32 metrics."""
    shipments = Dataset(spark, data_dir).table("shipments")
    return profiling.store_profile(
        shipments, "shipments", Store.scratch(spark, "profile")
    )


def profile_present_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile shipments after dropping missing values, so only failed conversions count as absent."""
    return profiler.profile_table(
        Dataset(spark, data_dir).table("shipments"), "shipments", drop_nulls_first=True
    )


def profile_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sensor frames table, which has hundreds of sparse channels."""
    return profiler.profile_table(Dataset(spark, data_dir).table("sensor_frames"))


def profile_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile shipments separately for each sender account."""
    return profiler.profile_table(
        Dataset(spark, data_dir).table("shipments"), by=["account_id"]
    )


def profile_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the sales warehouse into a single catalog."""
    dataset = Dataset(spark, data_dir)
    tables = {name: dataset.table(name) for name in STAR_SCHEMA_TABLES}
    return profiling.profile_warehouse(tables, Store.scratch(spark, "warehouse"))


def profile_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute base and string metrics for full documents, web pages and chat turns."""
    dataset = Dataset(spark, data_dir)
    documents, pages, conversations = (
        to_cells(dataset.table(table), table, columns=[column])
        for table, column in (
            ("documents", "text"),
            ("pages", "html"),
            ("conversations", "text"),
        )
    )
    return profiler.profile_long_text(documents.union(pages).union(conversations))


def profile_nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute base metrics for embeddings, treating each array as one value. Shape metrics do not suit arrays."""
    metrics = [
        metric
        for metric in get_metrics_for_type("other")
        if MetricRequirements.SHAPES not in metric.needs
    ]
    return profiler.profile_table(
        Dataset(spark, data_dir).table("embeddings"), metrics=metrics
    )


def profile_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every lake column and store the profiles by semantic type."""
    return profiling.profile_lake(
        Dataset(spark, data_dir).table("lake_cells"), Store.scratch(spark, "lake")
    )


def refresh_profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lake's profiles as of 28 March 2025, then refresh the tables that received loads since."""
    lake = Dataset(spark, data_dir).table("lake_cells")
    store = Store.scratch(spark, "profile-store")
    profiling.refresh_profiles(lake.filter("load_date < DATE '2025-03-29'"), store)
    return profiling.refresh_profiles(lake, store)


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lake column's type and key metrics between earlier and later loads."""
    return drift.compute_profile_drift(
        Dataset(spark, data_dir).lake_cells_by_period(), "is_later"
    )


def table_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of at most 100,000 orders."""
    return sample_rows(Dataset(spark, data_dir).table("orders"), key=["o_orderkey"])


def sample_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50 random rows per lake table, store their cells and list the sampled rows."""
    lake = Dataset(spark, data_dir).table("lake_cells")
    return profiling.sample_lake(lake, Store.scratch(spark, "lake-sample"), limit=50)
