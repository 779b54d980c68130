"""Generate Spark SQL for the rules of a typed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulewright.functions import moments
from rulewright.functions.columns import source_columns
from rulewright.functions.sql import as_literal, is_one_of, switch, template
from rulewright.operators.rules.catalog import (
    DEFAULT_BAND,
    band_error_sql,
    validate_rule_definitions,
)
from rulewright.operators.rules.checking import EVIDENCE_ROWS
from rulewright.sources.tables import create_local_df
from rulewright.vocabulary import COLUMN_KEY, ROW_RULES, SET_RULES

SQL_COLUMNS = ("violation_condition_sql", "validation_sql", "sample_sql")

_SQL_FRAGMENT_COLUMNS = (
    "name_sql",
    "value_sql",
    "measure_sql",
    "text_sql",
    "shape_sql",
)


def one_pass_aggregates(measure: str) -> dict[str, str]:
    """Map rule types to SQL aggregates over raw (not pre-counted) values, usable in a single scan or a stream."""
    total = moments.denoised_sum(measure)
    aggregates = {
        "avg_in_range": f"try_divide({total}, count({measure}))",
        "sum_in_range": total,
        "std_dev_in_range": f"sqrt({moments.running_variance(measure, sample=True)})",
    }
    return {
        rule_type: f"nanvl({aggregate}, NULL)"
        for rule_type, aggregate in aggregates.items()
    }


def error_rate_sql(condition: str) -> str:
    """Return the SQL aggregate for a row rule's error rate."""
    return f"try_divide(count_if({condition}), count(*))"


def bind_to_schema(
    rules: DataFrame, schema: StructType, field_name_column: str = "column_name"
) -> DataFrame:
    """Validate a table's rules against its schema and add the SQL fragments that read each rule's column.

    Valid rules also get their parameter as the literal `rho_sql`, and row rules get a `condition_sql`.
    `field_name_column` is the column of `rules` that names the schema field each rule applies to.
    """
    column_fragments = create_local_df(
        rules.sparkSession,
        [
            (c.name, c.kind, c.quoted, c.value, c.measure, c.text_form, c.shape)
            for c in source_columns(schema).values()
        ],
        ", ".join(
            f"{name} string" for name in ("field_name", "kind", *_SQL_FRAGMENT_COLUMNS)
        ),
    )
    parameter_sql = f"""
        CASE WHEN rule_type = 'matches_pattern' THEN {as_literal("rho_text")}
             WHEN kind = 'timestamp' THEN concat('TIMESTAMP_NTZ ', {as_literal("rho_text")})
             WHEN abs(rho_num) < double('inf') THEN concat(string(rho_num), 'D')
             ELSE concat('double(', {as_literal("string(rho_num)")}, ')') END"""
    members_sql = (
        f"array_join(transform(rho_set, member -> {as_literal('member')}), ', ')"
    )
    outside_domain = template(
        "{value_sql} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM"
        " (SELECT allowed_value AS _allowed FROM parquet.`{rho_domain}` WHERE {own_column_sql})"
        " WHERE _allowed = {text_sql})"
    )
    conditions = {
        "min_in_range": template("{measure_sql} < {rho_sql}"),
        "max_in_range": template("{measure_sql} > {rho_sql}"),
        "values_are_not_empty": template("{value_sql} IS NULL"),
        "values_are_empty": template("{value_sql} IS NOT NULL"),
        **dict.fromkeys(
            SET_RULES,
            f"coalesce({outside_domain}, {template('{text_sql} NOT IN ({members_sql})')})",
        ),
        "matches_pattern": template("{shape_sql} != {rho_sql}"),
    }
    # Safe to broadcast: one row per field of a schema that is already in memory.
    return (
        validate_rule_definitions(
            rules.join(
                F.broadcast(column_fragments),
                F.expr(f"field_name = {field_name_column}"),
                "left",
            ).drop("field_name")
        )
        .selectExpr(
            "*",
            f"{parameter_sql} AS rho_sql",
            f"{members_sql} AS members_sql",
            f"{_column_filter_sql(rules)} AS own_column_sql",
        )
        .selectExpr("*", f"{switch('rule_type', conditions)} AS condition_sql")
    )


def _column_filter_sql(rules: DataFrame) -> str:
    """Return an expression that builds, for each rule, a SQL predicate matching its column keys."""
    predicates = ", ".join(
        f"concat('{key} = ', {as_literal(key)})"
        for key in COLUMN_KEY
        if key in rules.columns
    )
    return f"concat_ws(' AND ', {predicates})"


def export_sql(
    rules: DataFrame,
    schema: StructType,
    relation: str | Column,
    band: float = DEFAULT_BAND,
    field_name_column: str = "column_name",
) -> DataFrame:
    """Return the valid rules, each with three SQL strings to run on `relation` (a table, view or parquet.`path`).

    `violation_condition_sql` matches a row rule's violating rows, and is a SQL comment for other rules.
    `validation_sql` returns the rule's `error_rate`. `sample_sql` returns evidence: violating rows,
    duplicate values, or the expected and actual aggregates.
    """
    templates = {
        **dict.fromkeys(ROW_RULES, _ROW_SQL_TEMPLATES),
        "values_are_unique": _UNIQUE_SQL_TEMPLATES,
        **_aggregate_sql_templates(band),
    }
    condition, validation, sample = (
        switch("rule_type", dict(zip(templates, map(template, column_templates))))
        for column_templates in zip(*templates.values())
    )
    validation = (
        f"IF(rho_domain IS NULL, {validation}, {template(_DOMAIN_VALIDATION_TEMPLATE)})"
    )
    rules = rules.drop(*SQL_COLUMNS)
    rendered = (
        F.expr(sql).alias(name)
        for name, sql in zip(SQL_COLUMNS, (condition, validation, sample))
    )
    valid_rules = bind_to_schema(rules, schema, field_name_column).filter(
        "problem IS NULL"
    )
    return valid_rules.withColumn("relation", F.lit(relation)).select(
        *rules.columns, *rendered
    )


def export_lake_sql(
    rules: DataFrame, relation: str, band: float = DEFAULT_BAND
) -> DataFrame:
    """Run `export_sql` for data lake rules, restricting each rule's SQL to the cells of its column."""
    cells_subquery = F.concat(
        F.lit(f"(SELECT * FROM {relation} WHERE "),
        F.expr(_column_filter_sql(rules)),
        F.lit(")"),
    )
    cell_rules = rules.withColumn("field", F.lit("cell_text"))
    exported = export_sql(
        cell_rules,
        StructType.fromDDL("cell_text string"),
        cells_subquery,
        band,
        "field",
    ).drop("field")
    condition_column = SQL_COLUMNS[0]
    scoped_condition = (
        f"concat({_column_filter_sql(rules)}, ' AND (', {condition_column}, ')')"
    )
    return exported.withColumn(
        condition_column,
        F.expr(
            f"IF({is_one_of('rule_type', ROW_RULES)}, {scoped_condition}, {condition_column})"
        ),
    )


# Templates for the three `SQL_COLUMNS`.
_ROW_SQL_TEMPLATES = (
    "{condition_sql}",
    f"SELECT {error_rate_sql('{condition_sql}')} AS error_rate FROM {{relation}}",
    f"SELECT * FROM {{relation}} WHERE {{condition_sql}} LIMIT {EVIDENCE_ROWS}",
)
_UNIQUE_SQL_TEMPLATES = (
    "/* a present value occurs more than once */",
    (
        "SELECT try_divide(sum(cnt - 1), sum(cnt)) AS error_rate FROM"
        " (SELECT count(*) AS cnt FROM {relation} WHERE {value_sql} IS NOT NULL GROUP BY {value_sql})"
    ),
    (
        "SELECT {value_sql} AS {name_sql}, count(*) AS cnt FROM {relation}"
        f" GROUP BY 1 HAVING count(*) > 1 ORDER BY 2 DESC, 1 LIMIT {EVIDENCE_ROWS}"
    ),
)

# In a WHERE clause, the domain table lookup is planned as a regular anti-join.
_DOMAIN_VALIDATION_TEMPLATE = "SELECT try_divide(count(*), (SELECT count(*) FROM {relation})) AS error_rate FROM {relation} WHERE {condition_sql}"


def _middle_values_sql(relation: str) -> str:
    """Build a subquery that selects the one or two middle values of `m` from `relation`.

    Values are counted, then bucketed by progressively more leading bits. Each step keeps only the buckets
    containing the middle ranks (at most two). A double's 64 bits limit how many buckets a step must sort.
    """
    counts_sql = (
        "SELECT m, count(*) AS n, coalesce(least(floor(log2(abs(m))), 1023), 0) AS e"
        f" FROM {relation} WHERE m IS NOT NULL GROUP BY m"
    )
    buckets = [
        f"struct(sign(m) * (e + 1100), floor(m / pow(2, e) * pow(2, {bits})))"
        for bits in (10, 31)
    ]
    ctes = [f"counts AS ({counts_sql})"]
    source = "counts"
    rank_offset = "0"
    total = "sum(sum(n)) OVER ()"
    for step, bucket in enumerate([*buckets, "m"]):
        ranked_sql = (
            f"SELECT bucket AS chosen, sum(n) AS size, {rank_offset} + sum(sum(n)) OVER (ORDER BY bucket) - sum(n) AS below,"
            f" {total} AS total FROM (SELECT *, {bucket} AS bucket FROM {source}) GROUP BY bucket"
        )
        ctes.append(
            f"step_{step} AS (SELECT * FROM ({ranked_sql}) WHERE total BETWEEN 2 * below AND 2 * (below + size))"
        )
        source = f"(SELECT /*+ BROADCAST(step_{step}) */ * FROM counts JOIN step_{step} ON {bucket} = chosen)"
        rank_offset = "min(min(below)) OVER ()"
        total = "max(total)"
    return f"(WITH {', '.join(ctes)} SELECT chosen AS m FROM step_{len(buckets)})"


def _aggregate_sql_templates(band: float) -> dict[str, tuple[str, str, str]]:
    measures_subquery = "(SELECT {measure_sql} AS m FROM {relation})"
    aggregates = {
        rule_type: (actual, measures_subquery)
        for rule_type, actual in one_pass_aggregates("m").items()
    }
    aggregates["median_in_range"] = (
        "nanvl(min(m) / 2 + max(m) / 2, NULL)",
        _middle_values_sql(measures_subquery),
    )
    return {
        rule_type: (
            f"/* the aggregate differs from {{rho_sql}} by more than {band:.0%} */",
            f"SELECT {band_error_sql(actual, '{rho_sql}', band)} AS error_rate FROM {source}",
            (
                f"SELECT '{rule_type}' AS check_type, {{rho_sql}} AS expected_value,"
                f" {actual} AS actual_value FROM {source}"
            ),
        )
        for rule_type, (actual, source) in aggregates.items()
    }
