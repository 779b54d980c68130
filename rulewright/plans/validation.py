"""Jobs that validate data against rules and persist the results."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulewright.functions.sql import array_expr, struct_expr
from rulewright.operators.profiling.cells import lake_cells
from rulewright.operators.rules.catalog import RULE_KEY, normalize_rules, with_status
from rulewright.operators.rules.checking import (
    check_counts,
    count_values_for_rules,
    repeated_values,
)
from rulewright.operators.rules.row_rules import RowRules
from rulewright.operators.rules.rule_sql import SQL_COLUMNS, export_sql
from rulewright.operators.rules.table_checks import TableCheck, check_table
from rulewright.session import MAX_CONCURRENT_JOBS, map_concurrently
from rulewright.sources.scratch import materialize, materialize_to_parquet
from rulewright.sources.store import Store
from rulewright.sources.tables import create_local_df

log = logging.getLogger(__name__)

STATUSES = ("passed", "failed", "skipped")
DAYS_PER_BATCH = 31
_RULES_PER_QUERY = 10
_RESULT_COLUMNS = ("actual_value", "error_rate", "status", "problem")


def validate_table(
    table: DataFrame,
    rules: DataFrame,
    store: Store,
    *,
    tolerance: float = 0.0,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Validate a table and write its `report`. A rule fails if its error rate exceeds `tolerance`.

    Sample violations are written to `violating_rows` for failed row rules (the first rows by `order_by`) and to
    `repeated_values` for failed uniqueness rules. Invalid rules are skipped, with the reason in `problem`.
    """
    check = TableCheck(table, rules)
    results = with_status(check.results(), tolerance)
    report = store.table("report").replace(
        results.select("rule_id", "column_name", "rule_type", *_RESULT_COLUMNS)
    )
    _log_skipped_rules(report)
    failed_rules = normalize_rules(rules).join(
        report.filter("status = 'failed'"), "rule_id", "left_semi"
    )
    sample_builders = {
        "violating_rows": lambda: RowRules(failed_rules, table.schema).samples(
            table, order_by
        ),
        "repeated_values": lambda: repeated_values(check.counts, failed_rules),
    }
    map_concurrently(
        store.spark,
        lambda name: store.table(name).replace(sample_builders[name]()),
        sample_builders,
    )
    return report


def validate_lake(
    lake: DataFrame, rules: DataFrame, store: Store, tolerance: float = 0.0
) -> DataFrame:
    """Validate a lake against a rule catalog, writing a `report` and a `scorecard` of status counts per table."""
    counts = materialize_to_parquet(count_values_for_rules(lake_cells(lake), rules))
    results = with_status(check_counts(counts, rules), tolerance)
    report = store.table("report").replace(
        results.select("rule_id", *RULE_KEY, *_RESULT_COLUMNS)
    )
    _log_skipped_rules(report)
    status_counts = (
        F.count_if(F.col("status") == status).alias(status) for status in STATUSES
    )
    store.table("scorecard").replace(report.groupBy("table_name").agg(*status_counts))
    return report


def _log_skipped_rules(report: DataFrame) -> None:
    for reason, rule_count in (
        report.filter("problem IS NOT NULL").groupBy("problem").count().collect()
    ):
        log.warning("skipped %d rules: %s", rule_count, reason)


def quarantine(
    table: DataFrame, rules: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Apply row rules to a load and return the clean rows and the quarantined rows with their `rule_ids`.

    The outputs are the `route=clean` and `route=quarantine` partitions of `routed_rows`. They are written
    in a single scan and committed atomically, so every input row is always in exactly one of them.
    """
    routed_rows = RowRules(rules, table.schema).route(table)
    return split_clean_and_quarantine(
        store.table("routed_rows").replace(
            routed_rows, partition_by=routed_rows.columns[-1:]
        )
    )


def split_clean_and_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `RowRules.route` into clean and quarantined DataFrames."""
    rule_ids_column, route_column = df.columns[-2:]
    return df.filter(f"{route_column} = 'clean'").drop(
        route_column, rule_ids_column
    ), df.filter(f"{route_column} = 'quarantine'").drop(route_column)


def backfill_validation(
    table: DataFrame,
    rules: DataFrame,
    day: str,
    store: Store,
    *,
    first: date = date.min,
    last: date = date.max,
    redo: bool = False,
    tolerance: float = 0.0,
    days_per_step: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Validate each `day` from `first` to `last` independently and upsert the results into `history`.

    Days already in the history are skipped unless `redo` is set to overwrite them. Each batch of days is
    processed in one pass and committed together, so an interruption loses at most one batch.
    """
    history = store.table("history", keys=[day])
    distinct_days = (
        table.filter(f"{day} BETWEEN DATE '{first}' AND DATE '{last}'")
        .select(day)
        .distinct()
    )
    days = sorted(value for (value,) in distinct_days.collect())
    batches = list(batched(days if redo else history.lacking(day, days), days_per_step))
    # An empty batch initializes the schema of a new history table.
    for batch in batches or ([] if history.exists() else [()]):
        results = with_status(
            check_table(table.filter(F.col(day).isin(*batch)), rules, by=[day]),
            tolerance,
        )
        daily_results = results.filter(f"{day} IS NOT NULL").select(
            day, "rule_id", "row_count", "error_rate", "passed"
        )
        history.upsert(
            daily_results.repartition(max(len(batch), 1), day), partition_by=[day]
        )
    return history.read()


def store_rule_sql(
    rules: DataFrame, schema: StructType, relation: str, store: Store
) -> DataFrame:
    """Write a table's valid rules to `rule_sql` as SQL statements that run on `relation`."""
    statements = export_sql(rules, schema, relation).select(
        "rule_id", "column_name", "rule_type", *SQL_COLUMNS
    )
    return store.table("rule_sql").replace(statements)


def export_and_run_sql(
    table: DataFrame, view_name: str, rules: DataFrame, store: Store
) -> DataFrame:
    """Write the valid rules' SQL to `rule_sql`, then run it on the table, registered as temp view `view_name`.

    Adds `error_rate` (the result of `validation_sql`) and `sample_rows` (the row count of `sample_sql`).
    """
    spark = store.spark
    table.createOrReplaceTempView(view_name)
    exported_rules = store_rule_sql(rules, table.schema, view_name, store)

    def run_batch(batch: Sequence[Row]) -> DataFrame:
        # Use scalar subqueries in a single query so Spark merges aggregates over the same view into one scan.
        results_expr = array_expr(
            struct_expr(
                rule_id=f"{rule.rule_id}L",
                error_rate=f"({rule.validation_sql})",
                sample_rows=f"(SELECT int(count(*)) FROM ({rule.sample_sql}))",
            )
            for rule in batch
        )
        return materialize(
            spark.sql(f"SELECT {results_expr} AS outcomes").selectExpr(
                "inline_outer(outcomes)"
            )
        )

    empty_results = create_local_df(
        spark, [], "rule_id bigint, error_rate double, sample_rows int"
    )
    batches = batched(
        exported_rules.sortWithinPartitions("column_name").toLocalIterator(),
        _RULES_PER_QUERY,
    )
    # Hold the statements for only one group of concurrent queries in driver memory at a time.
    results = [
        result
        for group in batched(batches, MAX_CONCURRENT_JOBS)
        for result in map_concurrently(spark, run_batch, group)
    ]
    return exported_rules.join(
        reduce(DataFrame.unionByName, results, empty_results), "rule_id"
    )
