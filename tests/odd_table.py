"""A small test table with edge cases in every column. All names and text values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from rulewright.functions.sql import quote_name
from rulewright.sources.tables import create_local_df
from tests.samples import flatten

NAN, INF = float("nan"), float("inf")

# The second timestamp does not exist in the test session's time zone because it falls in the DST gap.
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 0, 0, 1),
]

# Column name -> (SQL type, physical dtype, eight row values).
COLUMNS = {
    "id": ("bigint", "numeric", [1, 2, 3, 4, 5, 6, 7, 7]),
    "long": (
        "bigint",
        "numeric",
        [2**53, 2**53 + 1, 2**63 - 1, -(2**62), 5, None, 6, 7],
    ),
    "bit": ("tinyint", "numeric", [0, 1, 1, None, 0, 1, 1, 1]),
    "amount": ("double", "numeric", [-1.5, -0.0, 0.0, NAN, None, 2.5e-05, -40.0, -1.5]),
    "unbounded": ("double", "numeric", [1.0, INF, 1e16, 1e7, None, 3.0, 3.0, 2.0]),
    "steady": ("double", "numeric", [0.1] * 7 + [None]),
    "cancels": ("double", "numeric", [0.1, 0.2, -0.3, None, None, None, None, None]),
    "lone": ("float", "numeric", [0.5] + [NAN] * 7),
    "price": (
        "decimal(12, 2)",
        "numeric",
        [*map(Decimal, ["12.50", "9.00", "100.00", "-0.05", "9.00"]), *[None] * 3],
    ),
    "tiny": (
        "decimal(20, 10)",
        "numeric",
        [Decimal("0E-10"), Decimal("1E-10"), *[None] * 6],
    ),
    "insured": (
        "boolean",
        "boolean",
        [True, False, None, True, False, None, None, None],
    ),
    "time": ("timestamp_ntz", "datetime", [*TIMES, TIMES[0], *[None] * 4]),
    "due": (
        "date",
        "datetime",
        [date(1970, 1, 1), date(2099, 12, 31), date(1500, 2, 28), *[None] * 5],
    ),
    "a.b `c`": (
        "string",
        "string",
        ["O'Brien", "back\\slash", "${env:HOME}", "", "é٣😀", "a\nb", "N/a", "O'Brien"],
    ),
    "text": (
        "string",
        "string",
        ["ǅ", "ab-1", "CD-2", "12", " N/A", "null", None, "\uffff"],
    ),
    "flag": (
        "string",
        "string",
        [" T", "false\n", "1", "\u00a00", "f", None, "TRUE", "t"],
    ),
    "n": ("string", "string", ["10", "+20", "007", "7", " 3 ", "", "  ", None]),
    "fee": (
        "string",
        "string",
        [".5", "5.", "1e3", "-0", "9223372036854775808", "0.50", None, " "],
    ),
    "day": (
        "string",
        "string",
        ["01.01.2024", "31.02.2024", "29.02.2024", "01.01.0000", *[None] * 4],
    ),
    "blank": ("string", "string", [None] * 8),
}
SCHEMA = ", ".join(
    f"{quote_name(name)} {sql_type}" for name, (sql_type, _, _) in COLUMNS.items()
)
ROWS = list(zip(*(values for _, _, values in COLUMNS.values()), strict=True))


def create_edge_case_df(spark, row_slice=slice(None)):
    return create_local_df(spark, ROWS[row_slice], SCHEMA)


def per_column(describe, row_slice=slice(None)) -> list[dict]:
    """Apply `describe(values, dtype)` to each column and return its row(s), tagged with the table and column name."""
    return flatten(
        {
            ("t", name): describe(values[row_slice], dtype)
            for name, (_, dtype, values) in COLUMNS.items()
        }
    )
