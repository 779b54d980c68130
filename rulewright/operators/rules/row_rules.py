"""Find row-level rule violations in a typed table or stream."""

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulewright.functions.sql import array_expr, is_one_of, quote_name, unused_name
from rulewright.operators.common.lookup import lookup_join
from rulewright.operators.common.ranking import top_per_group
from rulewright.operators.rules.catalog import HAS_LARGE_SET
from rulewright.operators.rules.checking import EVIDENCE_ROWS, get_set_members
from rulewright.operators.rules.rule_sql import bind_to_schema
from rulewright.sources.scratch import materialize
from rulewright.sources.tables import repartition_if_needed
from rulewright.vocabulary import ROW_RULES, SEED

# Each row rule compiles to an expression. Rule sets above this limit are applied in multiple passes.
RULES_PER_PASS = 500


def get_routing_columns(schema: StructType) -> tuple[str, str]:
    """Return names for the added `rule_ids` and `route` columns that do not collide with `schema`."""
    return unused_name("rule_ids", schema.names), unused_name("route", schema.names)


class RowRules:
    """A table's valid row rules, compiled for batch or streaming DataFrames.

    All input columns are preserved. On a name collision, the added column gets an underscore suffix.
    """

    def __init__(self, rules: DataFrame, schema: StructType):
        bound_rules = bind_to_schema(rules, schema).filter(
            f"problem IS NULL AND {is_one_of('rule_type', ROW_RULES)}"
        )
        compiled = bound_rules.selectExpr(
            "rule_id",
            "text_sql",
            f"IF({HAS_LARGE_SET}, NULL, condition_sql) AS condition_sql",
        )
        self._compiled = compiled.orderBy(*compiled.columns)
        self._first_rules = self._compiled.take(RULES_PER_PASS + 1)
        self._large_sets = bound_rules.filter(HAS_LARGE_SET)

    def flag(self, table: DataFrame) -> DataFrame:
        """Add a `rule_ids` column listing the rules each row violates, in ascending order."""
        rule_ids_column, _ = get_routing_columns(table.schema)
        df = repartition_if_needed(table).withColumn(
            rule_ids_column, F.expr("CAST(array() AS ARRAY<BIGINT>)")
        )
        for pass_index, rules in enumerate(batched(self._rules(), RULES_PER_PASS)):
            df = self._apply(
                materialize(df) if pass_index and not df.isStreaming else df,
                rules,
                rule_ids_column,
            )
        return df

    def _rules(self) -> Iterable[Row]:
        """Return the rules in order, fetching them lazily if they need more than one pass."""
        return (
            self._first_rules
            if len(self._first_rules) <= RULES_PER_PASS
            else self._compiled.toLocalIterator()
        )

    def _apply(
        self, df: DataFrame, rules: Sequence[Row], rule_ids_column: str
    ) -> DataFrame:
        columns, violation_exprs = df.columns, []
        for index, rule in enumerate(rules):
            condition = rule.condition_sql
            if condition is None:
                # Use a lookup join for sets that are too large to inline.
                value_column, found_column = (
                    unused_name(f"{name}_{index}", columns)
                    for name in ("value", "found")
                )
                members = get_set_members(
                    self._large_sets.filter(F.col("rule_id") == rule.rule_id), []
                )
                members = members.selectExpr(
                    f"allowed_value AS {value_column}", f"true AS {found_column}"
                ).distinct()
                df = lookup_join(
                    df.selectExpr("*", f"{rule.text_sql} AS {value_column}"),
                    members,
                    [value_column],
                    "left",
                )
                condition = f"{value_column} IS NOT NULL AND {found_column} IS NULL"
            violation_exprs.append(f"IF({condition}, {rule.rule_id}L, NULL)")
        flagged = df.withColumn(
            rule_ids_column,
            F.expr(
                f"concat({rule_ids_column}, array_compact({array_expr(violation_exprs)}))"
            ),
        )
        return flagged.select(*map(quote_name, columns))

    def route(self, table: DataFrame) -> DataFrame:
        """Flag the table and add a `route` column: 'quarantine' if the row violates a rule, otherwise 'clean'."""
        rule_ids_column, route_column = get_routing_columns(table.schema)
        return self.flag(table).selectExpr(
            "*",
            f"IF(size({rule_ids_column}) = 0, 'clean', 'quarantine') AS {route_column}",
        )

    def error_rates(
        self,
        table: DataFrame,
        by: Sequence[Column | str] = (),
        *extra_aggregates: Column,
    ) -> DataFrame:
        """Compute `row_count`, `violation_count` and `error_rate` per group and rule, plus any `extra_aggregates`."""
        return (
            self._tally(table, by, *extra_aggregates)
            .selectExpr("* EXCEPT (tallies)", "inline(tallies)")
            .selectExpr("*", "try_divide(violation_count, row_count) AS error_rate")
        )

    def offenders(self, table: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return each group's invalid row count and most frequently violated rule. Ties go to the lowest rule ID."""
        rule_ids_column, _ = get_routing_columns(table.schema)
        group_counts = self._tally(
            table, by, F.expr(f"count_if(size({rule_ids_column}) > 0) AS bad_rows")
        )
        max_violations = "array_max(tallies.violation_count)"
        return group_counts.selectExpr(
            *by,
            "row_count",
            "bad_rows",
            "aggregate(tallies.violation_count, 0L, (total, count) -> total + count) AS violation_count",
            "bad_rows / row_count AS error_rate",
            f"array_min(filter(tallies, rule -> rule.violation_count = nullif({max_violations}, 0)).rule_id) AS worst_rule_id",
        )

    def _tally(
        self, table: DataFrame, by: Sequence[Column | str], *extra_aggregates: Column
    ) -> DataFrame:
        rule_ids_column, _ = get_routing_columns(table.schema)
        counts_sql = array_expr(
            f"struct({rule.rule_id}L, count_if(array_contains({rule_ids_column}, {rule.rule_id}L)))"
            for rule in self._rules()
        )
        violation_counts = F.expr(
            f"CAST({counts_sql} AS ARRAY<STRUCT<rule_id BIGINT, violation_count BIGINT>>) AS tallies"
        )
        return (
            self.flag(table)
            .groupBy(*by)
            .agg(F.count("*").alias("row_count"), *extra_aggregates, violation_counts)
        )

    def samples(
        self, table: DataFrame, order_by: Sequence[str] = (), limit: int = EVIDENCE_ROWS
    ) -> DataFrame:
        """Return up to `limit` full violating rows per `rule_id`, ranked (`place`) by `order_by` or else a row hash."""
        row = F.struct(*map(quote_name, table.columns)).alias("row")
        violations = self.flag(table).select(
            F.explode_outer(get_routing_columns(table.schema)[0]).alias("rule_id"), row
        )
        sort_keys = [F.col("row")[name] for name in order_by] or [
            F.xxhash64(F.col("row").cast("string"))
        ]
        top_violations = top_per_group(
            violations.filter("rule_id IS NOT NULL"), ["rule_id"], sort_keys, limit
        )
        return top_violations.select(
            *(
                F.col(name).alias(unused_name(name, table.columns))
                for name in ("rule_id", "place")
            ),
            "row.*",
        )

    def estimate_error_rates(
        self, table: DataFrame, fraction: float = 0.1, seed: int = SEED
    ) -> DataFrame:
        """Estimate error rates from one random sample of `sample_rows` rows. `row_count` covers the full table."""
        rates = self.error_rates(table.sample(fraction, seed)).withColumnRenamed(
            "row_count", "sample_rows"
        )
        return rates.withColumn("row_count", table.agg(F.count("*")).scalar())
