"""Input tables for the predefined queries, each stored as `<name>.parquet` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rulewright.operators.labelling.corpus import build_corpus, profile_schema
from rulewright.operators.labelling.votes import CLUSTER_RULE_SCHEMA, MEMBER_SCHEMA
from rulewright.operators.learning.recommender import TREE_SCHEMA, Recommender
from rulewright.operators.profiling.cells import LAKE_SCHEMA, lake_cells, to_cells
from rulewright.sources.tables import read_parquet_stream
from rulewright.vocabulary import SEMANTIC_TYPES

SHIPMENTS_SCHEMA = """
    shipment_id bigint, account_id bigint, booked_at timestamp_ntz, loaded_at timestamp_ntz, due_date date,
    weight_kg double, adjustment double, price decimal(12, 2), pieces int, is_return int, insured boolean,
    paid_share double, tracking_code string, status string, zone_code string, postal_code string,
    contact_email string, recipient string, remark string, signed_text string, qty_text string,
    fee_text string, ship_day_text string, scanned_text string, invoice_day_text string, legacy_code string"""
SHIPMENT_TIMES = ("booked_at", "loaded_at", "due_date")

# The library defines these schemas, so passing them explicitly avoids a schema inference job per table.
_FIXED_SCHEMAS = {
    "lake_cells": LAKE_SCHEMA,
    "model_trees": TREE_SCHEMA,
    **dict.fromkeys(
        ("cluster_members", "new_cluster_members", "lake_cluster_members"),
        MEMBER_SCHEMA,
    ),
    "cluster_rules": CLUSTER_RULE_SCHEMA,
    **{
        f"{semantic_type}_profiles": profile_schema(semantic_type)
        for semantic_type in SEMANTIC_TYPES
    },
}

# Cutoff date: loads on or after it form the "later" period, and rules are fitted on the loads before it.
FIRST_LATER_DAY = "DATE '2025-03-22'"


@dataclass(frozen=True)
class Dataset:
    """Provides access to the tables in a directory and to derived views shared by several queries."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(_FIXED_SCHEMAS[name])
            if name in _FIXED_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, schema: str) -> DataFrame:
        return read_parquet_stream(self.spark, f"{self.folder}/{name}.parquet", schema)

    def shipments_by_day(self) -> DataFrame:
        return self.table("shipments").selectExpr("*", "date(loaded_at) AS load_day")

    def early_and_later_shipments(self) -> tuple[DataFrame, DataFrame]:
        shipments = self.table("shipments")
        return shipments.filter(f"loaded_at < {FIRST_LATER_DAY}"), shipments.filter(
            f"loaded_at >= {FIRST_LATER_DAY}"
        )

    def shipment_rules(self) -> DataFrame:
        return self.table("rule_catalog").filter("table_name = 'shipments'")

    def lake_rules(self) -> DataFrame:
        return self.table("rule_catalog").filter("table_name != 'shipments'")

    def lake_cells(self) -> DataFrame:
        return lake_cells(self.table("lake_cells"))

    def lake_cells_by_period(self) -> DataFrame:
        """Return the lake cells with `is_later` as an additional grouping key."""
        lake = self.table("lake_cells").selectExpr(
            "*", f"load_date >= {FIRST_LATER_DAY} AS is_later"
        )
        return lake_cells(lake, by=["is_later"])

    def all_cells(self) -> DataFrame:
        """Return the cells of every table in the rule catalog: the shipments and the lake tables."""
        return to_cells(self.table("shipments"), "shipments").unionByName(
            self.lake_cells()
        )

    def profile_tables(self) -> list[DataFrame]:
        return [
            self.table(f"{semantic_type}_profiles") for semantic_type in SEMANTIC_TYPES
        ]

    def corpus(self) -> DataFrame:
        return build_corpus(self.profile_tables())

    def clusters(self) -> tuple[DataFrame, DataFrame]:
        """Return the cluster assignments and the mapping from clusters to rule types."""
        return self.table("cluster_members"), self.table("cluster_rules")

    def lake_clusters(self) -> tuple[DataFrame, DataFrame]:
        """Return the lake columns' cluster assignments and the rule mapping, for the same clusters as `clusters`."""
        return self.table("lake_cluster_members"), self.table("cluster_rules")

    def model(self) -> Recommender:
        return Recommender.load(self.table("model_trees"))
