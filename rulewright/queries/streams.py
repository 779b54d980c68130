"""Queries that run the streaming jobs until all available files are processed."""

from pyspark.sql import DataFrame, SparkSession

from rulewright.operators.labelling.corpus import profile_schema
from rulewright.operators.profiling.cells import LAKE_SCHEMA
from rulewright.queries.dataset import SHIPMENTS_SCHEMA, Dataset
from rulewright.sources.store import Store
from rulewright.streaming import profiling, validation
from rulewright.vocabulary import SEMANTIC_TYPES


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed shipment's route (clean or quarantine) and the rules it violated."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "stream-quarantine")
    shipments = dataset.stream("shipments", SHIPMENTS_SCHEMA)
    validation.route_rows(shipments, dataset.shipment_rules(), store).awaitTermination()
    clean, quarantined = validation.read_clean_and_quarantine(store, shipments.schema)
    return quarantined.selectExpr(
        "shipment_id", "'quarantine' AS route", "rule_ids"
    ).union(clean.selectExpr("shipment_id", "'clean'", "array()"))


def stream_hourly_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row-level rule's error rate per booking hour, including late-arriving shipments."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "stream-hourly")
    shipments = dataset.stream("shipments", SHIPMENTS_SCHEMA)
    validation.watch_hourly_error_rates(
        shipments,
        dataset.shipment_rules(),
        store,
        event_time="booked_at",
        load_time="loaded_at",
    ).awaitTermination()
    return store.table("hourly_error_rates").read()


def stream_aggregate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the lake's running means, sums and standard deviations against their stored tolerance bands."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "stream-bands")
    lake = dataset.stream("lake_cells", LAKE_SCHEMA)
    validation.watch_aggregate_bands(
        lake, dataset.lake_rules(), store
    ).awaitTermination()
    return store.table("aggregate_bands").read()


def stream_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running duplicate rate for each uniqueness rule on shipments."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "stream-duplicates")
    shipments = dataset.stream("shipments", SHIPMENTS_SCHEMA)
    validation.watch_duplicates(
        shipments, dataset.shipment_rules(), store
    ).awaitTermination()
    return store.table("duplicate_rates").read()


def stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running profile of the shipments stream."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "stream-profile")
    profiling.watch_profile(
        dataset.stream("shipments", SHIPMENTS_SCHEMA), store
    ).awaitTermination()
    return store.table("running_profile").read()


def stream_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake column's current inferred type and the load that changed it."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "stream-types")
    profiling.watch_types(
        dataset.stream("lake_cells", LAKE_SCHEMA), store
    ).awaitTermination()
    return store.table("column_types").read()


def stream_score_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend rule types for profiles streamed from the four profile tables."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "stream-scores")
    streams = [
        dataset.stream(f"{name}_profiles", profile_schema(name))
        for name in SEMANTIC_TYPES
    ]
    profiling.watch_new_profiles(streams, dataset.model(), store).awaitTermination()
    return store.table("recommendations").read()
