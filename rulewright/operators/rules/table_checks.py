"""Check a typed table against its rules.

Rules compile to column expressions, so all row rules and most aggregates run in one scan without a
shuffle. Rules that compare values across rows are checked on value counts.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulewright.functions.columns import source_columns
from rulewright.functions.sql import array_expr, is_one_of, struct_expr
from rulewright.operators.profiling.cells import count_table_values, to_cells
from rulewright.operators.rules.catalog import (
    DEFAULT_BAND,
    HAS_LARGE_SET,
    band_error_sql,
)
from rulewright.operators.rules.checking import check_counts
from rulewright.operators.rules.rule_sql import (
    bind_to_schema,
    one_pass_aggregates,
    error_rate_sql,
)
from rulewright.sources.scratch import materialize, materialize_with_metrics
from rulewright.sources.tables import repartition_if_needed
from rulewright.vocabulary import VALUE_RULES

# Above this many rules, joining them to value counts is faster than one very wide aggregation.
MAX_SCAN_RULES = 400

_COMPILED_COLUMNS = ("condition_sql", "measure_sql", "rho_sql")
_NEEDS_COUNTS = (
    f"(rule_type IN ('values_are_unique', 'median_in_range') OR {HAS_LARGE_SET})"
)


def check_table(
    table: DataFrame,
    rules: DataFrame,
    by: Sequence[str] = (),
    band: float = DEFAULT_BAND,
) -> DataFrame:
    """Check a table against its rules, either as a whole or independently for each `by` group.

    Returns the rules with `rule_id`, `problem`, the grouping columns, `row_count`, `actual_value` and
    `error_rate`. An invalid rule produces one row with null results.
    """
    return TableCheck(table, rules, by, band).results()


class TableCheck:
    """Implementation of `check_table`, for callers that also need the intermediate value counts."""

    def __init__(
        self,
        table: DataFrame,
        rules: DataFrame,
        by: Sequence[str] = (),
        band: float = DEFAULT_BAND,
    ):
        self._table = table
        self._by = by
        self._band = band
        rule_columns = list(dict.fromkeys([*rules.columns, "rule_id"]))
        bound_rules = bind_to_schema(rules, table.drop(*by).schema)
        # The size of the observed metric is bounded by the number of columns and rule types.
        compiled, metrics = materialize_with_metrics(
            bound_rules.selectExpr(
                *rule_columns,
                "problem",
                *_COMPILED_COLUMNS,
                f"{_NEEDS_COUNTS} AS needs_counts",
            ),
            pairs="collect_set(IF(problem IS NULL, array(column_name, rule_type, string(needs_counts)), NULL))",
        )
        valid_rules = compiled.filter("problem IS NULL")
        scan_rules = (
            valid_rules.filter("NOT needs_counts")
            .select("rule_id", "rule_type", *_COMPILED_COLUMNS)
            .take(MAX_SCAN_RULES + 1)
        )
        self._rules = compiled.select(*rule_columns, "problem")
        self._scanned = scan_rules if len(scan_rules) <= MAX_SCAN_RULES else []
        self._counted = (
            valid_rules.filter("needs_counts") if self._scanned else valid_rules
        ).select(*rule_columns)
        column_rule_pairs = [
            (name, rule_type)
            for name, rule_type, needs_counts in metrics["pairs"]
            if needs_counts == "true" or not self._scanned
        ]
        self._counted_types = {rule_type for _, rule_type in column_rule_pairs}
        self._counted_columns = sorted({name for name, _ in column_rule_pairs})
        self._compared_columns = {
            name for name, rule_type in column_rule_pairs if rule_type in VALUE_RULES
        }

    def results(self) -> DataFrame:
        outcomes = self._by_scan() if self._scanned else self._by_counts()
        if self._scanned and self._counted_columns:
            outcomes = outcomes.unionByName(self._by_counts())
        return self._rules.join(outcomes, "rule_id", "left")

    @cached_property
    def counts(self) -> DataFrame:
        """Materialized value counts for the columns that need them.

        String columns are counted by length unless a rule compares their values.
        """
        schema = source_columns(self._table.schema)
        length_exprs = {
            name: F.expr(schema[name].measure)
            for name in self._counted_columns
            if schema[name].kind == "string" and name not in self._compared_columns
        }
        with_lengths = self._table.withColumns(length_exprs)
        return materialize(
            count_table_values(with_lengths, by=self._by, columns=self._counted_columns)
        )

    def _by_scan(self) -> DataFrame:
        outcomes = array_expr(map(self._outcome, self._scanned))
        return (
            repartition_if_needed(self._table)
            .groupBy(*self._by)
            .agg(F.count("*").alias("row_count"), F.expr(outcomes).alias("outcomes"))
            .selectExpr(*self._by, "row_count", "inline_outer(outcomes)")
        )

    def _outcome(self, rule: Row) -> str:
        if rule.condition_sql:
            actual = "double(NULL)"
            error_rate = error_rate_sql(rule.condition_sql)
        else:
            actual = one_pass_aggregates(rule.measure_sql)[rule.rule_type]
            error_rate = band_error_sql(actual, rule.rho_sql, self._band)
        return struct_expr(
            rule_id=f"{rule.rule_id}L", actual_value=actual, error_rate=error_rate
        )

    def _by_counts(self) -> DataFrame:
        outcomes = check_counts(
            self.counts, self._counted, self._band, self._counted_types
        )
        return outcomes.select(
            *self._by, "row_count", "rule_id", "actual_value", "error_rate"
        )


def get_referenced_columns(rules: DataFrame, schema: StructType) -> list[str]:
    """Return the schema columns referenced by any rule, so that scans can prune the rest."""
    referenced_df = (
        rules.filter(is_one_of("column_name", schema.names))
        .select("column_name")
        .distinct()
    )
    referenced_names = {row.column_name for row in referenced_df.collect()}
    return [name for name in schema.names if name in referenced_names]


def check_medians_approximately(
    table: DataFrame,
    rules: DataFrame,
    accuracy: int = 10_000,
    band: float = DEFAULT_BAND,
) -> DataFrame:
    """Check the valid median rules in one scan, with a relative rank error of at most 1/`accuracy`."""
    median_rules = bind_to_schema(
        rules.filter("rule_type = 'median_in_range'"), table.schema
    ).filter("problem IS NULL")
    actual_medians = (
        to_cells(table, columns=get_referenced_columns(median_rules, table.schema))
        .groupBy("column_name")
        .agg(
            F.count("measure").alias("value_count"),
            F.percentile_approx("measure", 0.5, accuracy).alias("median"),
        )
    )
    return median_rules.join(actual_medians, "column_name").selectExpr(
        "rule_id",
        "rho_num AS expected_value",
        "value_count",
        "median AS actual_value",
        f"{band_error_sql('median', 'rho_num', band)} AS error_rate",
    )
