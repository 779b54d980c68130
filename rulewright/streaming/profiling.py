"""Streaming jobs that incrementally update profiles, inferred types and recommendations."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulewright.functions import moments
from rulewright.functions.sql import finite_or_null
from rulewright.operators.labelling.corpus import union_profiles
from rulewright.operators.learning.recommender import (
    CONFIDENCE_THRESHOLD,
    Recommender,
    select_rules,
)
from rulewright.operators.profiling.cells import IS_PRESENT, SHAPE, lake_cells, to_cells
from rulewright.operators.profiling.semantic_types import (
    aggregate_type_tests,
    compute_type_history,
)
from rulewright.operators.rules.catalog import RULE_KEY
from rulewright.sources.store import Store
from rulewright.streaming.runner import (
    empty_like,
    deduplicate_stream,
    start_update_stream,
)
from rulewright.vocabulary import COLUMN_KEY


def watch_profile(
    rows: DataFrame, store: Store, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain `running_profile`: each column's counts, measure range and moments, and distinct shape count.

    The state is one row per column and one digest per distinct shape; earlier rows are never reprocessed.
    """
    upsert = store.table("running_profile", ["column_name"]).upsert
    return start_update_stream(
        _running_profile(rows),
        store,
        interval,
        upsert,
        lambda: _running_profile(empty_like(rows)),
    )


def _running_profile(df: DataFrame) -> DataFrame:
    cells = to_cells(df)
    new_shapes = deduplicate_stream(
        cells.filter(IS_PRESENT).selectExpr("column_name", f"{SHAPE} AS shape"), "shape"
    )
    measure_exprs = {
        "measure_min": "min(measure)",
        "measure_max": "max(measure)",
        "measure_mean": moments.mean("measure"),
        "measure_std_dev": f"sqrt({moments.running_variance('measure')})",
    }
    return (
        cells.selectExpr("column_name", "measure", "n", "false AS is_new_shape")
        .union(new_shapes.selectExpr("column_name", "double(NULL)", "0L", "true"))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("row_count"),
            F.expr(moments.count_where(f"NOT {IS_PRESENT}")).alias("absent_property"),
            *(
                F.expr(finite_or_null(sql)).alias(name)
                for name, sql in measure_exprs.items()
            ),
            F.count_if("is_new_shape").alias("unique_pattern_count"),
        )
    )


def watch_types(
    lake: DataFrame, store: Store, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain `column_types`: each lake column's initial and current type, and the load that changed it.

    The state, mirrored in `load_tests`, is the set of type tests passed per column and load.
    A late-arriving cell can therefore move `changed_on` back to its own load date.
    """
    keys = list(COLUMN_KEY)
    load_tests = store.table("load_tests", [*keys, "load_date"])
    type_test_results = (
        lake_cells(lake, by=["load_date"])
        .groupBy(*keys, "load_date", "kind")
        .agg(aggregate_type_tests(), F.sum("n").alias("cell_count"))
    )

    def upsert_types(updates: DataFrame) -> None:
        load_tests.upsert(updates)
        affected_tests = load_tests.read().join(updates, keys, "left_semi")
        store.table("column_types", keys).upsert(
            compute_type_history(affected_tests, keys, "load_date")
        )

    return start_update_stream(type_test_results, store, interval, upsert_types)


def watch_new_profiles(
    profile_streams: Iterable[DataFrame],
    model: Recommender,
    store: Store,
    *,
    threshold: float = CONFIDENCE_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert `recommendations` for incoming profiles. Stateless: a duplicate profile replaces its own rows."""

    def upsert(recommendations: DataFrame) -> None:
        store.table("recommendations", RULE_KEY).upsert(
            recommendations.dropDuplicates(list(RULE_KEY))
        )

    return start_update_stream(
        select_rules(union_profiles(profile_streams), model, threshold),
        store,
        interval,
        upsert,
    )
