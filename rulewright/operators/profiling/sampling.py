"""Reproducible random sampling with an exact sample size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.functions.columns import source_columns
from rulewright.operators.common.ranking import random_order
from rulewright.sources.scratch import materialize
from rulewright.vocabulary import SEED

SAMPLE_ROWS = 100_000

# Oversampling margin, in standard deviations of the sample size. Sampling is retried if it still returns too few rows.
_SAFETY_MARGIN = 6


def sample_rows(
    table: DataFrame,
    limit: int = SAMPLE_ROWS,
    key: Sequence[str] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return a uniform random sample of `limit` rows, or all rows if the table has fewer.

    With a unique `key`, rows are selected by a hash of the key, so the sample does not depend on the table's
    physical layout. Without one, rows are sampled by position, so duplicate rows are sampled independently.
    """
    # Wrap the source columns in a struct to avoid name collisions with the temporary columns.
    row_struct = F.struct("*").alias("row")
    if key:
        schema = source_columns(table.schema)
        candidates = table.select(
            row_struct,
            *(
                F.expr(f"{schema[name].value} AS key_{index}")
                for index, name in enumerate(key)
            ),
        )
    else:
        candidates = _oversample(table.select(row_struct), limit, seed)
    return random_order(
        candidates, candidates.columns[1:], limit=limit, seed=seed
    ).select("row.*")


def _oversample(table: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample slightly more than `limit` rows (or all rows) and add `_position` to distinguish duplicates."""
    fraction = (limit + _SAFETY_MARGIN * (math.sqrt(limit) + 1)) / max(table.count(), 1)
    while True:
        sampled = table.sample(min(fraction, 1.0), seed).withColumn(
            "_position", F.monotonically_increasing_id()
        )
        sampled = materialize(sampled)
        if fraction >= 1 or sampled.count() >= limit:
            return sampled
        fraction *= 2


def sample_lake_rows(
    lake: DataFrame, limit: int = SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Sample up to `limit` source rows from each lake table.

    Returns `table_name`, `row_id`, the row's `cell_count` and the table's row count as `table_rows`.
    """
    source_rows = materialize(
        lake.groupBy("table_name", "row_id").agg(F.count("*").alias("cell_count"))
    )
    sampled = random_order(
        source_rows, ["table_name", "row_id"], ["table_name"], limit=limit, seed=seed
    )
    return sampled.selectExpr(
        "table_name", "row_id", "cell_count", "group_size AS table_rows"
    )
