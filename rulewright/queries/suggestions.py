"""Queries that recommend rules for columns and fit their parameters."""

from pyspark.sql import DataFrame, SparkSession

from rulewright.operators.learning import recommender
from rulewright.operators.profiling.cells import (
    IS_PRESENT,
    count_table_values,
    count_values,
)
from rulewright.operators.profiling.semantic_types import coerce_cells, infer_types
from rulewright.operators.rules import fitting
from rulewright.operators.rules.catalog import RULE_KEY, with_band_bounds
from rulewright.operators.rules.rule_sql import SQL_COLUMNS
from rulewright.plans import suggestion
from rulewright.queries.dataset import Dataset
from rulewright.sources.scratch import materialize
from rulewright.sources.store import Store
from rulewright.vocabulary import AGGREGATE_RULES

RHO_COLUMNS = ("rho_num", "rho_text", "rho_set")


def score_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's confidence in each rule type for every stored profile."""
    dataset = Dataset(spark, data_dir)
    return recommender.score_rules(dataset.corpus(), dataset.model())


def select_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule types that the stored model recommends for every stored profile."""
    dataset = Dataset(spark, data_dir)
    return recommender.build_recommendations(dataset.corpus(), dataset.model())


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend and fit rules for shipments, with SQL that runs against the `shipments` view."""
    dataset = Dataset(spark, data_dir)
    shipments = dataset.table("shipments")
    shipments.createOrReplaceTempView("shipments")
    rules = suggestion.suggest_for_table(
        shipments, "shipments", dataset.model(), Store.scratch(spark, "suggest")
    )
    return rules.select(
        "column_name", "rule_type", "confidence", *RHO_COLUMNS, *SQL_COLUMNS
    )


def suggest_rules_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend and fit rules for `lineitem` from a sample of at most 100,000 rows."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "suggest-sample")
    rules = suggestion.suggest_from_sample(
        dataset.table("lineitem"), "lineitem", dataset.model(), store
    )
    return rules.select(
        "column_name", "rule_type", "sample_rows", "confidence", *RHO_COLUMNS
    )


def suggest_rules_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend and fit rules for every lake column."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "suggest-lake")
    rules = suggestion.suggest_for_lake(
        dataset.table("lake_cells"), dataset.model(), store
    )
    return rules.select(*RULE_KEY, "confidence", *RHO_COLUMNS)


def lake_suggestion_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's recommended rules as SQL over the `lake_cells` view, with their dry-run results."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "lake-sql")
    lake = dataset.table("lake_cells")
    lake.createOrReplaceTempView("lake_cells")
    rules = suggestion.suggest_for_lake(lake, dataset.model(), store, rehearse=True)
    return rules.select(
        *RULE_KEY, "confidence", *SQL_COLUMNS, "error_rate", "sample_rows"
    )


def upsert_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new suggestions for shipments into a copy of the rule catalog."""
    dataset = Dataset(spark, data_dir)
    target = Store.scratch(spark, "catalog").table("rule_catalog")
    catalog = dataset.table("rule_catalog")
    shipments = dataset.table("shipments")
    return suggestion.update_catalog(
        catalog, shipments, "shipments", dataset.model(), target
    )


def fit_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exact lower and upper bounds for every shipment column."""
    return fitting.fit_exact_bounds(Dataset(spark, data_dir).table("shipments"))


def fit_aggregate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor channel's expected mean, sum, median and standard deviation, with tolerance bands."""
    counts = materialize(
        count_table_values(Dataset(spark, data_dir).table("sensor_frames"))
    )
    return with_band_bounds(
        fitting.fit_rules(counts, AGGREGATE_RULES).select(
            "column_name", "rule_type", "rho_num"
        )
    )


def fit_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the lake's domain table, which lists each column's allowed values."""
    return suggestion.store_domains(
        Dataset(spark, data_dir).lake_cells(), Store.scratch(spark, "domains")
    )


def fit_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of every lake column."""
    counts = count_values(Dataset(spark, data_dir).lake_cells().filter(IS_PRESENT))
    return fitting.get_top_values(counts).withColumnsRenamed(
        {"value_text": "top_value", "n": "value_count"}
    )


def fit_pattern_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake column's dominant pattern and its mismatch rate."""
    return fitting.compute_pattern_coverage(Dataset(spark, data_dir).lake_cells())


def fit_rules_after_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all rule types to shipment columns after type coercion, so numeric strings get value rules."""
    counts = materialize(
        count_table_values(Dataset(spark, data_dir).table("shipments"))
    )
    types = materialize(infer_types(counts))
    coerced_counts = materialize(
        count_values(coerce_cells(counts, types).drop("layout"))
    )
    rules = fitting.fit_rules(coerced_counts).join(types, "column_name")
    return rules.select(
        "column_name", "rule_type", "semantic_dtype", *RHO_COLUMNS, "set_size"
    )
