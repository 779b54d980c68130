"""Rolling-window checks that validate each day against parameters fitted on the preceding days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulewright.functions import moments
from rulewright.functions.sql import finite_or_null
from rulewright.operators.common.lookup import Lookup, null_safe_join
from rulewright.operators.profiling.cells import to_cells
from rulewright.operators.rules.catalog import DEFAULT_BAND, band_error_sql
from rulewright.sources.scratch import materialize


def run_rolling_check(
    table: DataFrame,
    date_column: str,
    columns: Sequence[str],
    window_days: int = 7,
    band: float = DEFAULT_BAND,
) -> DataFrame:
    """Check each day's rows against the bounds, mean and standard deviation of the preceding `window_days`.

    Returns the date, `column_name`, `rule_type`, `rho_num` and `error_rate`. Window statistics are pooled
    from daily moments, so the table is scanned twice regardless of window length and is never shuffled.
    """
    keys = [date_column, "column_name"]
    cells = to_cells(table, by=[date_column], columns=columns).filter(
        "kind != 'timestamp'"
    )
    daily_stats = materialize(
        cells.groupBy(*keys).agg(
            F.count("measure").alias("n"),
            F.min("measure").alias("least"),
            F.max("measure").alias("greatest"),
            F.expr(moments.mean("measure")).alias("mean"),
            F.expr(f"{moments.running_variance('measure')} * count(measure)").alias(
                "squares"
            ),
        )
    )
    fitted = Lookup(
        null_safe_join(
            _pool_trailing_moments(daily_stats, date_column, window_days),
            daily_stats,
            keys,
        ),
        keys,
    )
    out_of_range_rates = (
        fitted.attach_to(cells.drop("n"))
        .groupBy(*keys)
        .agg(
            F.expr("count_if(measure < rho_min) / count(*)").alias("below"),
            F.expr("count_if(measure > rho_max) / count(*)").alias("above"),
        )
    )
    stddev_sql = "nanvl(sqrt(try_divide(squares, n - 1)), NULL)"
    rules_sql = f"""
        stack(4, 'min_in_range', rho_min, below,
                 'max_in_range', rho_max, above,
                 'avg_in_range', rho_avg, {band_error_sql("nanvl(mean, NULL)", "rho_avg", band)},
                 'std_dev_in_range', rho_std, {band_error_sql(stddev_sql, "rho_std", band)})"""
    return (
        null_safe_join(fitted.facts, out_of_range_rates, keys)
        .selectExpr(*keys, f"{rules_sql} AS (rule_type, rho_num, error_rate)")
        .filter(f"{finite_or_null('rho_num')} IS NOT NULL")
    )


def _pool_trailing_moments(
    daily_stats: DataFrame, date_column: str, window_days: int
) -> DataFrame:
    """Pool daily moments exactly over the trailing window, combining within-day and between-day variance."""
    target_dates = F.expr(
        f"explode(sequence(date_add({date_column}, 1), date_add({date_column}, {window_days})))"
    )
    window = Window.partitionBy(date_column, "column_name")
    pooled_mean = F.sum(F.col("mean") * F.col("n")).over(window) / F.sum("n").over(
        window
    )
    sum_of_squares = "IF(min(least) = max(greatest), 0D, sum(squares + n * pow(mean - pooled_mean, 2)))"
    return (
        daily_stats.filter("n > 0")
        .withColumn(date_column, target_dates)
        .withColumn("pooled_mean", pooled_mean)
        .groupBy(date_column, "column_name")
        .agg(
            F.min("least").alias("rho_min"),
            F.max("greatest").alias("rho_max"),
            F.expr(moments.mean("mean")).alias("rho_avg"),
            F.expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))").alias("rho_std"),
        )
    )
