"""Jobs that profile tables and persist the results."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.functions.moments import count_where
from rulewright.operators.common.lookup import Lookup, lookup_join
from rulewright.operators.labelling.corpus import profiles_of_type
from rulewright.operators.profiling.cells import (
    IS_PRESENT,
    count_table_values,
    get_min_max_cells,
    lake_cells,
    text_form,
    to_cells,
)
from rulewright.operators.profiling.estimates import merge_trailing_days, build_sketches
from rulewright.operators.profiling.metrics import METRICS, Metric
from rulewright.operators.profiling.profiler import (
    profile_cells,
    profile_counts,
    profile_table,
)
from rulewright.operators.profiling.sampling import SAMPLE_ROWS, sample_lake_rows
from rulewright.operators.profiling.semantic_types import coerce_table, infer_types
from rulewright.session import map_concurrently
from rulewright.sources.csv_files import read_csv
from rulewright.sources.scratch import materialize, materialize_to_parquet
from rulewright.sources.store import Store
from rulewright.sources.tables import repartition_if_needed
from rulewright.vocabulary import COLUMN_KEY, SEMANTIC_TYPES

log = logging.getLogger(__name__)

TABLES_PER_BATCH = 16


def store_profile(
    table: DataFrame, table_name: str, store: Store, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Write a table's profile to `profile` and log columns whose inferred and declared types differ."""
    profile = store.table("profile").replace(
        profile_table(table, table_name, metrics=metrics)
    )
    type_mismatches = profile.filter("dtype != semantic_dtype").select(
        *COLUMN_KEY, "dtype", "semantic_dtype"
    )
    for mismatch in type_mismatches.take(len(table.columns)):
        log.info("%s.%s is stored as %s but holds %s values", *mismatch)
    return profile


def profile_warehouse(
    tables: Mapping[str, DataFrame],
    store: Store,
    tables_per_batch: int = TABLES_PER_BATCH,
) -> DataFrame:
    """Profile tables with different schemas into one `profiles` table, skipping those already profiled.

    Tables are processed in batches so that small ones do not leave the cluster idle.
    """
    profiles = store.table("profiles", keys=["table_name"])
    pending_tables = profiles.lacking("table_name", list(tables))
    for batch in batched(pending_tables, tables_per_batch):
        counts = reduce(
            DataFrame.unionByName,
            (count_table_values(tables[name], name) for name in batch),
        )
        profiles.upsert(profile_counts(materialize_to_parquet(counts)))
    return profiles.read()


def profile_lake(lake: DataFrame, store: Store) -> DataFrame:
    """Profile every lake column and write one table per semantic type, such as `numeric_profiles`."""
    profiles = materialize(profile_cells(lake_cells(lake)))

    def write_profiles(semantic_type: str) -> None:
        store.table(f"{semantic_type}_profiles").replace(
            profiles_of_type(profiles, semantic_type)
        )

    map_concurrently(store.spark, write_profiles, SEMANTIC_TYPES)
    return profiles


def refresh_profiles(lake: DataFrame, store: Store) -> DataFrame:
    """Incrementally refresh `profiles` by reprofiling only the lake tables that have new cells.

    `covered_loads` checkpoints the cell count of each profiled load, so late-arriving cells in an old
    load are also detected. It is written last, so an interrupted refresh can safely be rerun.
    Returns all stored profiles with this run's `action` for each column: 'inserted', 'updated' or 'kept'.
    """
    profiles = store.table("profiles", keys=COLUMN_KEY)
    checkpoint = store.table("covered_loads")
    load_counts = materialize(
        lake.groupBy("table_name", "load_date").agg(F.count("*").alias("cell_count"))
    )
    changed_loads = (
        load_counts.join(checkpoint.read(), load_counts.columns, "left_anti")
        if checkpoint.exists()
        else load_counts
    )
    changed_tables = Lookup(
        changed_loads.selectExpr("table_name", "true AS changed").distinct(),
        ["table_name"],
    )
    existing_keys = (
        profiles.read() if profiles.exists() else lake.limit(0)
    ).selectExpr(*COLUMN_KEY, "true AS known")

    if not profiles.exists():
        profiles.replace(profile_cells(lake_cells(lake)))
    elif not changed_tables.facts.isEmpty():
        profiles.upsert(
            profile_cells(changed_tables.attach_to(lake_cells(lake), "left_semi"))
        )
    checkpoint.replace(load_counts)

    action_expr = "CASE WHEN known IS NULL THEN 'inserted' WHEN changed THEN 'updated' ELSE 'kept' END AS action"
    return (
        changed_tables.attach_to(profiles.read(), "left")
        .join(existing_keys, list(COLUMN_KEY), "left")
        .selectExpr(
            *COLUMN_KEY,
            action_expr,
            f"* EXCEPT ({', '.join(COLUMN_KEY)}, known, changed)",
        )
    )


def profile_csv(input_dir: str, columns: Sequence[str], store: Store) -> DataFrame:
    """Profile a directory of CSV files into `profile`. Records with the wrong field count go to `broken_records`."""
    valid_records, malformed_records = read_csv(store.spark, input_dir, columns)
    rejected_count = store.table("broken_records").replace(malformed_records).count()
    profile = profile_table(valid_records).selectExpr(
        "column_name",
        f"{rejected_count}L AS rejected_records",
        "* EXCEPT (column_name)",
    )
    return store.table("profile").replace(profile)


def write_typed_copy(table: DataFrame, store: Store) -> DataFrame:
    """Cast each column to its inferred type, write the result to `typed_copy` and return per-column statistics.

    `lost_count` is the number of values that became null in the cast: blank numbers and invalid dates.
    """
    inferred_types = materialize(infer_types(to_cells(table)))
    typed_copy = store.table("typed_copy").replace(
        coerce_table(repartition_if_needed(table), inferred_types)
    )
    counts = (
        to_cells(typed_copy)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("row_count"), F.expr(count_where(IS_PRESENT)).alias("kept")
        )
    )
    min_max = (
        get_min_max_cells(typed_copy)
        .groupBy("column_name")
        .pivot("extreme", ["min", "max"])
        .agg(F.max(F.expr(text_form())))
    )
    return (
        inferred_types.join(counts, "column_name")
        .join(min_max, "column_name")
        .selectExpr(
            "column_name",
            "semantic_dtype",
            "semantic_dtype != dtype AS converted",
            "row_count",
            "row_count - kept AS null_count",
            "present - kept AS lost_count",
            "min AS min_text",
            "max AS max_text",
        )
    )


def sample_lake(lake: DataFrame, store: Store, limit: int = SAMPLE_ROWS) -> DataFrame:
    """Sample up to `limit` rows per lake table, write all their cells to `sampled_cells` and return the rows."""
    sampled_rows = materialize(sample_lake_rows(lake, limit))
    join_keys = ["table_name", "row_id"]
    store.table("sampled_cells").replace(
        lookup_join(lake, sampled_rows.select(*join_keys), join_keys, "left_semi")
    )
    return sampled_rows


def update_trailing_profiles(
    table: DataFrame,
    date_column: str,
    columns: Sequence[str],
    store: Store,
    window_days: int = 7,
) -> DataFrame:
    """Upsert daily sketches into `daily_summaries` and merge all stored days into trailing windows.

    `table` only needs to contain new or changed days, but must include every row for those days.
    """
    summaries = store.table("daily_summaries", keys=[date_column])
    summaries.upsert(build_sketches(to_cells(table, by=[date_column], columns=columns)))
    return merge_trailing_days(summaries.read(), date_column, window_days)
