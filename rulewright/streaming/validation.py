"""Streaming validation of rows against stored rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rulewright.functions import times
from rulewright.functions.columns import source_columns
from rulewright.functions.sql import is_one_of, switch
from rulewright.operators.profiling.cells import IS_PRESENT, lake_cells, to_cells
from rulewright.operators.rules.catalog import band_error_sql, filter_valid_text_rules
from rulewright.operators.rules.row_rules import RowRules, get_routing_columns
from rulewright.operators.rules.rule_sql import one_pass_aggregates
from rulewright.operators.rules.table_checks import get_referenced_columns
from rulewright.plans.validation import split_clean_and_quarantine
from rulewright.sources.store import Store
from rulewright.streaming.runner import (
    empty_like,
    deduplicate_stream,
    start_update_stream,
    snapshot_rules,
    build_checkpointed_writer,
    state_on_disk,
)
from rulewright.vocabulary import COLUMN_KEY


def route_rows(
    rows: DataFrame, rules: DataFrame, store: Store, *, interval: str | None = None
) -> StreamingQuery:
    """Append each full row to the clean or quarantine table exactly once; see `read_clean_and_quarantine`."""
    routed_df = RowRules(rules, rows.schema).route(rows)
    return (
        build_checkpointed_writer(routed_df, store, interval)
        .partitionBy("route")
        .format("parquet")
        .start(store.path("routed_rows"))
    )


def read_clean_and_quarantine(
    store: Store, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Read the clean and quarantined rows committed by `route_rows`, given the input stream's schema."""
    rule_ids_col, route_col = get_routing_columns(schema)
    routed_schema = StructType(
        [
            *schema,
            *StructType.fromDDL(f"{rule_ids_col} array<bigint>, {route_col} string"),
        ]
    )
    return split_clean_and_quarantine(
        store.spark.read.schema(routed_schema).parquet(store.path("routed_rows"))
    )


def watch_hourly_error_rates(
    rows: DataFrame,
    rules: DataFrame,
    store: Store,
    *,
    event_time: str,
    load_time: str,
    late_after_hours: int = 24,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert error rates into `hourly_error_rates` by row-level rule and event-time hour.

    Rows with a null event time are dropped. Late-arriving rows update their event-time hour and are
    counted in `late_rows`. The streaming state holds one row per hour.
    """
    columns_by_name = source_columns(rows.schema)
    event_micros = columns_by_name[event_time].micros
    load_micros = columns_by_name[load_time].micros
    rates_df = RowRules(snapshot_rules(rules, store), rows.schema).error_rates(
        rows.filter(f"{columns_by_name[event_time].quoted} IS NOT NULL"),
        [
            F.expr(
                f"{times.truncate(event_micros, times.MICROS_PER_HOUR)} AS hour_start"
            )
        ],
        F.expr(
            f"count_if({load_micros} - {event_micros} > {late_after_hours * times.MICROS_PER_HOUR}) AS late_rows"
        ),
    )
    output_df = rates_df.select(
        "hour_start",
        "rule_id",
        "row_count",
        "late_rows",
        "violation_count",
        "error_rate",
    )
    return start_update_stream(
        output_df,
        store,
        interval,
        store.table("hourly_error_rates", ["hour_start", "rule_id"]).upsert,
    )


def watch_aggregate_bands(
    lake: DataFrame, rules: DataFrame, store: Store, *, interval: str | None = None
) -> StreamingQuery:
    """Upsert running values and error rates of a lake's mean, sum and stddev rules into `aggregate_bands`."""
    aggregates = one_pass_aggregates("measure")
    aggregate_rules_df = filter_valid_text_rules(
        snapshot_rules(rules.filter(is_one_of("rule_type", aggregates)), store)
    )
    running_aggregates_df = (
        lake_cells(lake)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.count("measure").alias("value_count"),
            *(F.expr(sql).alias(name) for name, sql in aggregates.items()),
        )
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        actual_sql = switch(
            "rule_type", {rule_type: rule_type for rule_type in aggregates}
        )
        results_df = batch_df.join(aggregate_rules_df, list(COLUMN_KEY)).selectExpr(
            "rule_id",
            "value_count",
            f"{actual_sql} AS actual_value",
            f"{band_error_sql(actual_sql, 'rho_num')} AS error_rate",
        )
        store.table("aggregate_bands", ["rule_id"]).upsert(results_df)

    return start_update_stream(running_aggregates_df, store, interval, upsert_batch)


def watch_duplicates(
    rows: DataFrame, rules: DataFrame, store: Store, *, interval: str | None = None
) -> StreamingQuery:
    """Upsert the exact duplicate rate of each uniqueness rule into `duplicate_rates`.

    The on-disk state store holds one key per distinct value.
    """
    uniqueness_rules_df = snapshot_rules(
        rules.filter("rule_type = 'values_are_unique'").select(
            "rule_id", "column_name"
        ),
        store,
    )
    referenced_columns = get_referenced_columns(uniqueness_rules_df, rows.schema)

    def aggregate_duplicates(input_df: DataFrame) -> DataFrame:
        cells_df = to_cells(input_df, columns=referenced_columns)
        values_df = cells_df.filter(IS_PRESENT).select(
            "column_name", "text", "whole", "measure"
        )
        return (
            cells_df.selectExpr(
                "column_name", f"{IS_PRESENT} AS present", "false AS is_new"
            )
            .union(
                deduplicate_stream(values_df, "text").selectExpr(
                    "column_name", "false", "true"
                )
            )
            .groupBy("column_name")
            .agg(
                F.count_if("present").alias("present_count"),
                (F.count_if("present") - F.count_if("is_new")).alias("duplicate_count"),
            )
            .selectExpr("*", "try_divide(duplicate_count, present_count) AS error_rate")
        )

    def upsert_batch(batch_df: DataFrame) -> None:
        rates_df = batch_df.join(uniqueness_rules_df, "column_name").select(
            "rule_id", *batch_df.columns
        )
        store.table("duplicate_rates", ["rule_id"]).upsert(rates_df)

    with state_on_disk(rows.sparkSession):
        return start_update_stream(
            aggregate_duplicates(rows),
            store,
            interval,
            upsert_batch,
            lambda: aggregate_duplicates(empty_like(rows)),
        )
