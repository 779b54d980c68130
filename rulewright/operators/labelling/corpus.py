"""Build the corpus of column profiles from many tables, organised by semantic type."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.functions.sql import array_expr, finite_or_null, quote_name
from rulewright.operators.profiling.metrics import METRIC_NAMES, get_metrics_for_type
from rulewright.vocabulary import COLUMN_KEY

IDENTITY_COLUMNS = (*COLUMN_KEY, "dtype", "semantic_dtype")


def profile_schema(semantic_type: str) -> str:
    """Return the DDL schema of the profile table for a semantic type."""
    metric_fields = [
        f"{metric.name} double" for metric in get_metrics_for_type(semantic_type)
    ]
    return ", ".join([*(f"{name} string" for name in IDENTITY_COLUMNS), *metric_fields])


def profiles_of_type(profiles: DataFrame, semantic_type: str) -> DataFrame:
    """Filter profiles to one semantic type and select the columns in that type's schema."""
    metrics = [metric.name for metric in get_metrics_for_type(semantic_type)]
    return profiles.filter(F.col("semantic_dtype") == semantic_type).select(
        *IDENTITY_COLUMNS, *metrics
    )


def union_profiles(
    tables: Iterable[DataFrame], metrics: Sequence[str] = METRIC_NAMES
) -> DataFrame:
    """Union batch or streaming profiles by column name, keeping duplicates. Missing and NaN `metrics` become null."""

    def align_schema(df: DataFrame) -> DataFrame:
        existing_cols = set(map(quote_name, df.columns))
        metric_exprs = {
            name: name if name in existing_cols else "double(NULL)"
            for name in map(quote_name, metrics)
        }
        return df.selectExpr(
            *IDENTITY_COLUMNS,
            *(f"nanvl({expr}, NULL) AS {name}" for name, expr in metric_exprs.items()),
        )

    return reduce(DataFrame.union, map(align_schema, tables))


def build_corpus(
    tables: Iterable[DataFrame], metrics: Sequence[str] = METRIC_NAMES
) -> DataFrame:
    """Union the profile tables and deduplicate on `COLUMN_KEY`. Rows with the same key must be identical."""
    return union_profiles(tables, metrics).dropDuplicates(list(COLUMN_KEY))


def feature_matrix(profiles: DataFrame) -> DataFrame:
    """Build zero-imputed `features` and `missing` indicators for models that cannot handle missing values."""
    metric_exprs = [finite_or_null(name) for name in METRIC_NAMES]
    return profiles.selectExpr(
        *COLUMN_KEY,
        f"{array_expr(f'coalesce({metric}, 0D)' for metric in metric_exprs)} AS features",
        f"{array_expr(f'{metric} IS NULL' for metric in metric_exprs)} AS missing",
    )
