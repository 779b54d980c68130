"""Validate stored rule definitions and upsert rules into a catalog.

A rule is a row with `table_name`, `column_name`, `rule_type` and its parameter in one of

    rho_num     a bound or an expected aggregate of the measure
    rho_text    a timestamp bound as a string, or a shape pattern
    rho_set     the allowed values, as strings
    rho_domain  the path of a Parquet directory holding a set too large to store inline
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.functions import parsing
from rulewright.functions.sql import is_one_of, quote_name, matches_fully
from rulewright.functions.text import TIME_TEXT_PATTERN
from rulewright.operators.common.ranking import random_order
from rulewright.sources.scratch import materialize
from rulewright.vocabulary import (
    AGGREGATE_RULES,
    BOUND_RULES,
    COLUMN_KEY,
    RULE_TYPES,
    SET_RULES,
)

RULE_KEY = (*COLUMN_KEY, "rule_type")
PARAMETER_TYPES = {
    "rho_num": "double",
    "rho_text": "string",
    "rho_set": "array<string>",
    "rho_domain": "string",
}

# Larger sets are stored in a domain table and checked with a join.
MAX_LISTED_VALUES = 1000
HAS_LARGE_SET = (
    f"{is_one_of('rule_type', SET_RULES)}"
    f" AND (rho_domain IS NOT NULL OR coalesce(array_size(rho_set), 0) > {MAX_LISTED_VALUES})"
)

# Relative tolerance for aggregate rules, as a fraction of the expected value's magnitude.
DEFAULT_BAND = 0.1
_ROUNDING_TOLERANCE = 1e-9
_TEXT_FORM_LAYOUT = "5"


def band_error_sql(actual: str, expected: str, band: float = DEFAULT_BAND) -> str:
    """Build SQL for an aggregate rule's error rate: 1 outside the tolerance band, 0 inside it or if `actual` is null."""
    return f"IF(abs({actual} - {expected}) > {band + _ROUNDING_TOLERANCE!r}D * abs({expected}), 1D, 0D)"


def with_band_bounds(rules: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    """Add the `lower_bound` and `upper_bound` of aggregate rules, correctly ordered even for negative values."""
    margin = F.abs("rho_num") * band
    return rules.withColumns(
        {
            "lower_bound": F.col("rho_num") - margin,
            "upper_bound": F.col("rho_num") + margin,
        }
    )


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Add any missing parameter columns as nulls and, if absent, a `rule_id` hashed from the rule's key."""
    defaults = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in PARAMETER_TYPES.items()
    }
    defaults["rule_id"] = (
        f"xxhash64({', '.join(key for key in RULE_KEY if key in rules.columns)})"
    )
    missing_columns = [
        f"{value} AS {name}"
        for name, value in defaults.items()
        if name not in rules.columns
    ]
    return rules.selectExpr("*", *missing_columns)


def validate_rule_definitions(rules: DataFrame) -> DataFrame:
    """Add each rule's validation error as `problem` (null if valid) and parse timestamp bounds into `rho_micros`.

    `rules` must include the `kind` of each rule's column, which is null if the column does not exist.
    """
    micros_sql = parsing.parse_micros("rho_text", _TEXT_FORM_LAYOUT)
    is_parameter_missing = f"""
        CASE WHEN {is_one_of("rule_type", BOUND_RULES)} AND kind = 'timestamp' THEN rho_micros IS NULL
             WHEN {is_one_of("rule_type", BOUND_RULES + AGGREGATE_RULES)} THEN nanvl(rho_num, NULL) IS NULL
             WHEN {is_one_of("rule_type", SET_RULES)} THEN coalesce(array_min(rho_set), rho_domain) IS NULL
             WHEN rule_type = 'matches_pattern' THEN rho_text IS NULL END"""
    problem_sql = f"""
        CASE WHEN kind IS NULL THEN 'no such column'
             WHEN {is_one_of("rule_type", RULE_TYPES)} IS NOT TRUE THEN 'unknown rule type'
             WHEN {is_one_of("rule_type", AGGREGATE_RULES)} AND kind = 'timestamp' THEN 'aggregate of times'
             WHEN {is_parameter_missing} THEN 'missing or malformed parameter' END"""
    return (
        normalize_rules(rules)
        .selectExpr(
            "*",
            f"IF({matches_fully('rho_text', TIME_TEXT_PATTERN)}, {micros_sql}, NULL) AS rho_micros",
        )
        .selectExpr("*", f"{problem_sql} AS problem")
    )


def filter_valid_text_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that are valid for string columns. All lake columns are strings."""
    return validate_rule_definitions(rules.withColumn("kind", F.lit("string"))).filter(
        "problem IS NULL"
    )


def with_passed(results: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add `passed`, which is true if the error rate is within `tolerance` or is null."""
    return results.withColumn(
        "passed", F.coalesce(F.col("error_rate") <= tolerance, F.lit(True))
    )


def with_status(results: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add `passed` and a `status` of 'passed', 'failed' or, for an invalid rule, 'skipped'."""
    status_sql = "CASE WHEN problem IS NOT NULL THEN 'skipped' WHEN passed THEN 'passed' ELSE 'failed' END"
    return with_passed(results, tolerance).withColumn("status", F.expr(status_sql))


def upsert_rules(catalog: DataFrame, incoming_rules: DataFrame) -> DataFrame:
    """Upsert `incoming_rules` into the catalog, matching on table, column and rule type.

    `action` records whether a rule was 'updated', 'inserted' or 'kept'. Updated rules keep their ID and
    any other catalog metadata; inserted rules get sequential IDs after the current maximum.
    """
    update_columns = [
        name for name in ("confidence", *PARAMETER_TYPES) if name in catalog.columns
    ]
    updates = normalize_rules(incoming_rules).select(
        *RULE_KEY, F.struct(*update_columns).alias("fresh")
    )
    merged = materialize(
        catalog.join(updates, list(RULE_KEY), "full").selectExpr(
            *RULE_KEY,
            "rule_id",
            "CASE WHEN fresh IS NULL THEN 'kept' WHEN rule_id IS NULL THEN 'inserted' ELSE 'updated' END action",
            *(
                f"IF(fresh IS NULL, {name}, fresh.{name}) AS {name}"
                for name in update_columns
            ),
            *map(
                quote_name, catalog.drop(*RULE_KEY, "rule_id", *update_columns).columns
            ),
        )
    )
    max_id = merged.selectExpr("coalesce(max(rule_id), 0)").first()[0]
    inserted = random_order(merged.filter("action = 'inserted'"), RULE_KEY)
    inserted_with_ids = inserted.withColumn(
        "rule_id", F.col("random_place") + max_id
    ).select(*merged.columns)
    return merged.filter("action != 'inserted'").unionByName(inserted_with_ids)
