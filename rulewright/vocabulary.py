"""Shared constants for value types, rule types and table keys."""

COLUMN_KEY = ("table_name", "column_name")
SEED = 42

# Semantic types used to group profiles. Nested and binary columns are classified as "other".
SEMANTIC_TYPES = ("numeric", "string", "datetime", "boolean")

# Maps each value kind (its storage type) to a type class.
TYPE_CLASS_BY_KIND = {
    "string": "string",
    "bigint": "numeric",
    "double": "numeric",
    "decimal": "numeric",
    "boolean": "boolean",
    "timestamp": "datetime",
    "other": "other",
}

# Supported rule types. Label and confidence vectors follow this order.
RULE_TYPES = (
    "min_in_range",
    "max_in_range",
    "avg_in_range",
    "sum_in_range",
    "median_in_range",
    "std_dev_in_range",
    "values_are_not_empty",
    "values_are_empty",
    "values_are_unique",
    "values_in_set",
    "top_N_values_in_set",
    "most_frequent_value_in_set",
    "matches_pattern",
)

BOUND_RULES = ("min_in_range", "max_in_range")
AGGREGATE_RULES = (
    "avg_in_range",
    "sum_in_range",
    "median_in_range",
    "std_dev_in_range",
)
SET_RULES = ("values_in_set", "top_N_values_in_set", "most_frequent_value_in_set")

# Rules that need the actual values. For strings, the other rules only need the length.
VALUE_RULES = (*SET_RULES, "values_are_unique", "matches_pattern")

# Row-level rules, which a single row can violate.
ROW_RULES = tuple(
    rule for rule in RULE_TYPES if rule not in (*AGGREGATE_RULES, "values_are_unique")
)
