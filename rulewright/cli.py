"""Profile tables, recommend data-quality rules for them, and validate data against those rules.

Inputs are catalog table names or paths. Every command writes its tables to the --out folder.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.functions.columns import source_columns
from rulewright.operators.labelling.corpus import build_corpus, profile_schema
from rulewright.operators.labelling.dbscan import (
    FEATURES,
    MIN_NEIGHBOURS,
    RADIUS_SQUARED,
    dbscan_profiles,
)
from rulewright.operators.labelling.kmeans import CLUSTERS, kmeans_profiles
from rulewright.operators.learning.recommender import CONFIDENCE_THRESHOLD, Recommender
from rulewright.operators.profiling.cells import LAKE_SCHEMA, lake_cells
from rulewright.plans import labelling, profiling, suggestion, training, validation
from rulewright.session import build_session
from rulewright.sources.store import Store
from rulewright.sources.tables import (
    read_parquet_stream,
    read_named_tables,
    read_table,
    to_sql_relation,
    get_table_name,
)
from rulewright.streaming import profiling as profile_streams
from rulewright.streaming import validation as check_streams
from rulewright.vocabulary import SEMANTIC_TYPES

# Exit code for failed validation. Unhandled errors exit with 1 and usage errors with 2.
EXIT_RULES_FAILED = 3

ARGUMENTS = {
    "table": {"help": "the table to work on"},
    "tables": {
        "nargs": "+",
        "help": "the tables to work on; NAME=table files one under another name",
    },
    "lake": {"help": "an all-text lake, one row per cell"},
    "folder": {"help": "the folder that holds or receives the files"},
    "profiles": {"nargs": "+", "help": "profile tables"},
    "folders": {
        "nargs": len(SEMANTIC_TYPES),
        "help": f"where {', '.join(SEMANTIC_TYPES)} profiles land",
    },
    "--name": {
        "help": "the table's name in profiles and rules (default: from its source)"
    },
    "--columns": {
        "nargs": "+",
        "required": True,
        "help": "the names of the fields, in order",
    },
    "--schema": {
        "required": True,
        "help": "the files' schema, such as 'id bigint, note string'",
    },
    "--model": {"required": True, "help": "the stored recommender"},
    "--rules": {"required": True, "help": "a rule catalog, or stored suggestions"},
    "--labels": {"required": True, "help": "training labels"},
    "--members": {
        "nargs": "+",
        "required": True,
        "help": "the cluster assignments that the map is written for",
    },
    "--new-members": {
        "nargs": "+",
        "required": True,
        "help": "the assignments of a new clustering",
    },
    "--later-from": {
        "type": date.fromisoformat,
        "required": True,
        "help": "rules are fitted on loads before this day",
    },
    "--cluster-rules": {
        "required": True,
        "help": "the map from clusters to rule types",
    },
    "--threshold": {
        "type": float,
        "default": CONFIDENCE_THRESHOLD,
        "help": "the confidence that a rule must exceed",
    },
    "--tolerance": {
        "type": float,
        "default": 0.0,
        "help": "the highest error rate that passes",
    },
    "--limit": {
        "type": int,
        "help": "work on a sample of at most this many rows per table",
    },
    "--order-by": {
        "nargs": "+",
        "default": (),
        "help": "the columns by which evidence rows are chosen",
    },
    "--event-time": {
        "required": True,
        "help": "the column that says when a row happened",
    },
    "--load-time": {
        "required": True,
        "help": "the column that says when a row was loaded",
    },
    "--first": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "the first day to check",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "the last day to check",
    },
    "--redo": {
        "action": "store_true",
        "help": "replace days that are already in the history",
    },
    "--clusters": {
        "type": int,
        "default": CLUSTERS,
        "help": "k-means clusters per semantic type",
    },
    "--features": {
        "nargs": "+",
        "default": FEATURES,
        "help": "DBSCAN's coordinates, as SQL over the metrics",
    },
    "--radius-squared": {
        "type": float,
        "default": RADIUS_SQUARED,
        "help": "DBSCAN's squared radius",
    },
    "--min-neighbours": {
        "type": int,
        "default": MIN_NEIGHBOURS,
        "help": "neighbours that make a profile core",
    },
    "--trials": {
        "type": int,
        "default": training.TRIALS,
        "help": "the budget of the settings search",
    },
    "--trials-per-step": {
        "type": int,
        "default": training.TRIALS_PER_STEP,
        "help": "trials run side by side",
    },
    "--interval": {
        "help": "keep running, with a batch every '1 minute' or so (default: catch up and stop)"
    },
}


@dataclass(frozen=True)
class Call:
    """Parsed arguments and output store for a command, with helpers to load its inputs."""

    args: argparse.Namespace
    store: Store

    def read(self, source: str) -> DataFrame:
        return read_table(self.store.spark, source)

    def arriving(self, schema: str) -> DataFrame:
        return read_parquet_stream(self.store.spark, self.args.folder, schema)

    def name(self) -> str:
        return self.args.name or get_table_name(
            self.args.table if "table" in self.args else self.args.folder
        )

    def own_rules(self) -> DataFrame:
        return self.read(self.args.rules).filter(F.col("table_name") == self.name())

    def model(self) -> Recommender:
        return Recommender.load(self.read(self.args.model))

    def union(self, sources: Sequence[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self.read, sources))

    def clusters(self) -> tuple[DataFrame, DataFrame]:
        return self.union(self.args.members), self.read(self.args.cluster_rules)

    def corpus(self) -> DataFrame:
        return build_corpus(map(self.read, self.args.profiles))


COMMANDS: dict[Callable[[Call], int | None], Sequence[str]] = {}


def command(*arg_names: str) -> Callable:
    """Register a subcommand that takes the named `ARGUMENTS`. The handler may return an exit code."""

    def register(handler: Callable[[Call], int | None]) -> Callable[[Call], int | None]:
        COMMANDS[handler] = arg_names
        return handler

    return register


@command("table", "--name")
def profile(call: Call) -> None:
    """Profile one table."""
    profiling.store_profile(call.read(call.args.table), call.name(), call.store)


@command("tables")
def profile_warehouse(call: Call) -> None:
    """Profile multiple tables into one catalog, skipping those already profiled."""
    profiling.profile_warehouse(
        read_named_tables(call.store.spark, call.args.tables), call.store
    )


@command("folder", "--columns")
def profile_csv(call: Call) -> None:
    """Profile CSV exports and quarantine malformed records."""
    profiling.profile_csv(call.args.folder, call.args.columns, call.store)


@command("lake")
def profile_lake(call: Call) -> None:
    """Profile a lake into one table per semantic type."""
    profiling.profile_lake(call.read(call.args.lake), call.store)


@command("lake")
def refresh_profiles(call: Call) -> None:
    """Refresh the profiles of lake tables that have new cells."""
    profiling.refresh_profiles(call.read(call.args.lake), call.store)


@command("table")
def typed_copy(call: Call) -> None:
    """Copy a table, casting booleans, numbers and dates to their inferred types."""
    profiling.write_typed_copy(call.read(call.args.table), call.store)


@command("table", "--model", "--name", "--threshold", "--limit")
def suggest(call: Call) -> None:
    """Recommend and fit rules for one table, and generate their validation SQL."""
    inputs = call.read(call.args.table), call.name(), call.model(), call.store
    options = {
        "threshold": call.args.threshold,
        "relation": to_sql_relation(call.store.spark, call.args.table),
    }
    if call.args.limit is None:
        suggestion.suggest_for_table(*inputs, **options)
    else:
        suggestion.suggest_from_sample(*inputs, limit=call.args.limit, **options)


@command("lake", "--model", "--threshold", "--limit")
def suggest_lake(call: Call) -> None:
    """Recommend and fit rules for every lake column, and generate their validation SQL."""
    lake_df = call.read(call.args.lake)
    relation = to_sql_relation(call.store.spark, call.args.lake)
    if call.args.limit is not None:
        profiling.sample_lake(lake_df, call.store, call.args.limit)
        lake_df = call.store.table("sampled_cells").read()
    suggestion.suggest_for_lake(
        lake_df, call.model(), call.store, call.args.threshold, relation=relation
    )


@command("table", "--model", "--rules", "--name", "--threshold")
def update_catalog(call: Call) -> None:
    """Merge new suggestions for a table into a rule catalog."""
    catalog_df = call.read(call.args.rules)
    source_df = call.read(call.args.table)
    target = call.store.table("rule_catalog")
    suggestion.update_catalog(
        catalog_df, source_df, call.name(), call.model(), target, call.args.threshold
    )


def _exit_status(report_df: DataFrame) -> int:
    return 0 if report_df.filter("status = 'failed'").isEmpty() else EXIT_RULES_FAILED


@command("table", "--rules", "--name", "--tolerance", "--order-by")
def validate(call: Call) -> int:
    """Validate a table against its rules. Exits with 3 if any rule fails."""
    source_df = call.read(call.args.table)
    options = {"tolerance": call.args.tolerance, "order_by": call.args.order_by}
    return _exit_status(
        validation.validate_table(source_df, call.own_rules(), call.store, **options)
    )


@command("lake", "--rules", "--tolerance")
def validate_lake(call: Call) -> int:
    """Validate a lake against a full rule catalog. Exits with 3 if any rule fails."""
    lake_df = call.read(call.args.lake)
    rules_df = call.read(call.args.rules)
    return _exit_status(
        validation.validate_lake(lake_df, rules_df, call.store, call.args.tolerance)
    )


@command("table", "--rules", "--name")
def quarantine(call: Call) -> None:
    """Split a table into clean and quarantined rows."""
    validation.quarantine(call.read(call.args.table), call.own_rules(), call.store)


@command(
    "table",
    "--rules",
    "--load-time",
    "--name",
    "--first",
    "--last",
    "--redo",
    "--tolerance",
)
def backfill(call: Call) -> None:
    """Validate each daily load separately, resuming where the previous run stopped."""
    source_df = call.read(call.args.table)
    dated_df = source_df.selectExpr(
        "*",
        f"date({source_columns(source_df.schema)[call.args.load_time].time}) AS load_day",
    )
    options = {
        name: getattr(call.args, name)
        for name in ("first", "last", "redo", "tolerance")
    }
    validation.backfill_validation(
        dated_df, call.own_rules(), "load_day", call.store, **options
    )


@command("table", "--rules", "--name")
def export_sql(call: Call) -> None:
    """Export a table's rules as SQL."""
    relation = to_sql_relation(call.store.spark, call.args.table)
    validation.store_rule_sql(
        call.own_rules(), call.read(call.args.table).schema, relation, call.store
    )


@command("profiles", "--clusters", "--features", "--radius-squared", "--min-neighbours")
def cluster(call: Call) -> None:
    """Cluster profiles with k-means and DBSCAN."""
    corpus_df, args = call.corpus(), call.args
    labelling.store_assignments(
        kmeans_profiles(corpus_df, args.clusters), "kmeans", call.store
    )
    dbscan_df = dbscan_profiles(
        corpus_df, args.features, args.radius_squared, args.min_neighbours
    )
    labelling.store_assignments(dbscan_df, "dbscan", call.store)


@command("profiles", "--members", "--cluster-rules")
def label(call: Call) -> None:
    """Generate weak training labels from cluster assignments."""
    labelling.label_corpus(call.corpus(), *call.clusters(), call.store)


@command("--members", "--cluster-rules", "--new-members")
def carry_over_map(call: Call) -> None:
    """Migrate a cluster map to a new clustering based on membership overlap between old and new clusters."""
    labelling.migrate_cluster_map(
        *call.clusters(), call.union(call.args.new_members), call.store
    )


@command("lake", "--members", "--cluster-rules", "--later-from")
def draft_map(call: Call) -> None:
    """Draft a cluster map from the rule types that still pass on later loads of each cluster's lake columns."""
    lake_df = call.read(call.args.lake).withColumn(
        "is_later", F.col("load_date") >= call.args.later_from
    )
    labelling.draft_cluster_map(
        lake_cells(lake_df, by=["is_later"]), "is_later", *call.clusters(), call.store
    )


@command("profiles", "--labels", "--trials", "--trials-per-step")
def train(call: Call) -> None:
    """Tune, train and save a recommender."""
    training.train(
        call.corpus(),
        call.read(call.args.labels),
        call.store,
        call.args.trials,
        call.args.trials_per_step,
    )


@command("lake", "--members", "--cluster-rules")
def bootstrap(call: Call) -> None:
    """Build a recommender from a lake by reclustering it and migrating an existing cluster map."""
    training.bootstrap(call.read(call.args.lake), *call.clusters(), call.store)


def _run_streaming_job(
    call: Call, job: Callable, *inputs: object, **options: str
) -> None:
    job(*inputs, call.store, interval=call.args.interval, **options).awaitTermination()


@command("folder", "--schema", "--rules", "--name", "--interval")
def stream_quarantine(call: Call) -> None:
    """Route incoming rows to a clean table or a quarantine table."""
    _run_streaming_job(
        call,
        check_streams.route_rows,
        call.arriving(call.args.schema),
        call.own_rules(),
    )


@command(
    "folder",
    "--schema",
    "--rules",
    "--event-time",
    "--load-time",
    "--name",
    "--interval",
)
def stream_error_rates(call: Call) -> None:
    """Track each row-level rule's error rate per hour of event time."""
    time_cols = {"event_time": call.args.event_time, "load_time": call.args.load_time}
    _run_streaming_job(
        call,
        check_streams.watch_hourly_error_rates,
        call.arriving(call.args.schema),
        call.own_rules(),
        **time_cols,
    )


@command("folder", "--schema", "--rules", "--name", "--interval")
def stream_duplicates(call: Call) -> None:
    """Track the duplicate rates of incoming rows."""
    _run_streaming_job(
        call,
        check_streams.watch_duplicates,
        call.arriving(call.args.schema),
        call.own_rules(),
    )


@command("folder", "--schema", "--interval")
def stream_profile(call: Call) -> None:
    """Maintain a running profile of incoming rows."""
    _run_streaming_job(
        call, profile_streams.watch_profile, call.arriving(call.args.schema)
    )


@command("folder", "--rules", "--interval")
def stream_bands(call: Call) -> None:
    """Monitor aggregates of incoming lake cells against their expected ranges."""
    _run_streaming_job(
        call,
        check_streams.watch_aggregate_bands,
        call.arriving(LAKE_SCHEMA),
        call.read(call.args.rules),
    )


@command("folder", "--interval")
def stream_types(call: Call) -> None:
    """Update each lake column's inferred type as new cells arrive."""
    _run_streaming_job(call, profile_streams.watch_types, call.arriving(LAKE_SCHEMA))


@command("folders", "--model", "--interval")
def stream_recommendations(call: Call) -> None:
    """Recommend rule types for incoming profiles."""
    sources = zip(call.args.folders, map(profile_schema, SEMANTIC_TYPES))
    streams = [
        read_parquet_stream(call.store.spark, folder, schema)
        for folder, schema in sources
    ]
    _run_streaming_job(call, profile_streams.watch_new_profiles, streams, call.model())


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rulewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
        subparser.add_argument(
            "--out", required=True, help="the folder for the command's tables"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rulewright").setLevel(logging.INFO)
    return args.handler(Call(args, Store(build_session(), args.out))) or 0
