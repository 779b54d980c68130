"""Helpers for loading the sample tables as plain Python values and running queries against them."""

from configparser import ConfigParser
from datetime import date
from functools import cache, cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rulewright.vocabulary import COLUMN_KEY, ROW_RULES, RULE_TYPES, SEMANTIC_TYPES
from tests import brute_force
from tests.support import group_rows, collect_rows

LATER_LOADS_START_DATE = date(2025, 3, 22)

RESULT_COLUMNS = ConfigParser()
RESULT_COLUMNS.read(Path(__file__).parent / "queries" / "result_columns.ini")


def classify_arrow_type(arrow_type: pa.DataType) -> str:
    type_checks = {
        "string": pa.types.is_string(arrow_type)
        or pa.types.is_large_string(arrow_type),
        "boolean": pa.types.is_boolean(arrow_type),
        "datetime": pa.types.is_temporal(arrow_type),
        "other": pa.types.is_nested(arrow_type),
    }
    return next((name for name, matches in type_checks.items() if matches), "numeric")


def column_key_to_dict(key: tuple[str, str]) -> dict:
    return dict(zip(COLUMN_KEY, key))


def get_column_values(rows: list[dict], column_name: str = "cell_text") -> list:
    return [row[column_name] for row in rows]


class Samples:
    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.table = cache(lambda name: pq.read_table(folder / f"{name}.parquet"))
        self.rows = cache(lambda name: self.table(name).to_pylist())

    def run(self, query) -> list[dict]:
        """The query's rows, once it has shown the columns that `result_columns.ini` lists for it."""
        result_df = query(self.spark, str(self.folder))
        schema = ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes)
        assert schema == " ".join(RESULT_COLUMNS["columns"][query.__name__].split())
        return collect_rows(result_df)

    def dtypes(self, table: str) -> dict[str, str]:
        return {
            field.name: classify_arrow_type(field.type)
            for field in self.table(table).schema
        }

    def per_column(
        self, table: str, column_fn, rows: list[dict] | None = None
    ) -> list[dict]:
        """Apply `column_fn(values, dtype)` to each column and add the column key to the row or rows it returns."""
        rows = self.rows(table) if rows is None else rows
        results = {
            name: column_fn(get_column_values(rows, name), dtype)
            for name, dtype in self.dtypes(table).items()
        }
        return flatten({(table, name): result for name, result in results.items()})

    def per_lake_column(self, column_fn) -> list[dict]:
        """Apply `column_fn(texts)` to each lake column and add the column key to the row or rows it returns."""
        return flatten(
            {
                key: column_fn(get_column_values(cells))
                for key, cells in self.lake.items()
            }
        )

    @cached_property
    def lake(self) -> dict[tuple[str, str], list[dict]]:
        return group_rows(self.rows("lake_cells"), *COLUMN_KEY)

    @cached_property
    def shipments_by_day(self) -> dict[date, list[dict]]:
        return group_rows(
            ({**row, "day": row["loaded_at"].date()} for row in self.rows("shipments")),
            "day",
        )

    def shipments_loaded(self, predicate) -> list[dict]:
        return [
            row
            for day, rows in self.shipments_by_day.items()
            if predicate(day)
            for row in rows
        ]

    def target_of(self, rule: dict) -> tuple[list | None, str | None]:
        """Return the values and dtype of a stored rule's target column, or (None, None) if it does not exist."""
        table = rule["table_name"]
        column = rule["column_name"]
        if table == "shipments" and column in self.dtypes(table):
            return (
                get_column_values(self.rows(table), column),
                self.dtypes(table)[column],
            )
        return (
            (get_column_values(self.lake[table, column]), "string")
            if (table, column) in self.lake
            else (None, None)
        )

    def usable_rules(
        self, rule_types=RULE_TYPES, *, shipments: bool = True, lake: bool = False
    ) -> list[dict]:
        return [
            rule
            for rule in sorted(
                self.rows("rule_catalog"), key=lambda rule: rule["rule_id"]
            )
            if rule["rule_type"] in rule_types
            and (shipments if rule["table_name"] == "shipments" else lake)
            and brute_force.is_valid_rule(rule, self.target_of(rule)[1])
        ]

    @cached_property
    def flagged_shipments(self) -> list[dict]:
        """Every shipment with the `rule_ids` of the row rules it violates."""
        rules = self.usable_rules(ROW_RULES)
        return [
            {
                **row,
                "rule_ids": [
                    r["rule_id"]
                    for r in rules
                    if brute_force.violates(r, row[r["column_name"]])
                ],
            }
            for row in self.rows("shipments")
        ]

    @cached_property
    def corpus(self) -> dict[tuple[str, str], dict]:
        rows = [
            row
            for semantic_type in SEMANTIC_TYPES
            for row in self.rows(f"{semantic_type}_profiles")
        ]
        return {
            key: profiles[0] for key, profiles in group_rows(rows, *COLUMN_KEY).items()
        }

    @cached_property
    def scores(self) -> dict[tuple[str, str], dict[str, float]]:
        trees = self.rows("model_trees")
        return {
            key: brute_force.confidences(metrics, trees)
            for key, metrics in self.corpus.items()
        }

    @cached_property
    def targets(self) -> dict[tuple[str, str], list[int]]:
        """The binary target vector of each labelled column, in `RULE_TYPES` order."""
        return {
            key: [
                int(any(row["rule_type"] == rule and row["label"] == 1 for row in rows))
                for rule in RULE_TYPES
            ]
            for key, rows in group_rows(self.rows("rule_labels"), *COLUMN_KEY).items()
        }

    def assignments(self, table: str) -> dict[tuple[str, str, str], dict]:
        """Return valid cluster assignments keyed by (table, column, clusterer), each with its `cluster` key."""
        return brute_force.assignments(self.rows(table))

    @cached_property
    def cluster_map(self) -> set[tuple]:
        return {tuple(row.values()) for row in self.rows("cluster_rules")}

    @cached_property
    def examples(self) -> dict[tuple[str, str], list[int]]:
        return {
            key: targets for key, targets in self.targets.items() if key in self.corpus
        }


def flatten(results: dict) -> list[dict]:
    return [
        {**column_key_to_dict(key), **row}
        for key, result in results.items()
        for row in (result if isinstance(result, list) else [result])
    ]
