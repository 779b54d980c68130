from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from rulewright.functions.times import from_micros
from rulewright.operators.profiling.cells import lake_cells, text_form, to_cells
from rulewright.operators.profiling.semantic_types import (
    coerce_cells,
    coerce_table,
    infer_types,
    find_type_blockers,
)
from rulewright.sources.tables import create_local_df
from tests import brute_force
from tests.odd_table import COLUMNS, create_edge_case_df
from tests.support import index, create_lake_df, collect_rows

LOAD_DATE = date(2025, 3, 1)


def create_lake_from_columns(spark, columns):
    return create_lake_df(
        spark, [("t", str(i), LOAD_DATE, values) for i, values in enumerate(columns)]
    )


def infer_types_and_layouts(spark, columns):
    types = index(
        collect_rows(infer_types(lake_cells(create_lake_from_columns(spark, columns)))),
        "column_name",
    )
    return [
        (types[str(i)]["target_type"], types[str(i)]["layout"])
        for i in range(len(columns))
    ]


def test_infers_first_type_that_matches_all_values(spark):
    cases = [
        ([None], "boolean", None),
        (["0", " 1", "\tTRUE\u2003"], "boolean", None),
        (["1", ""], "bigint", None),
        (["t", ""], "string", None),
        (["yes", "no"], "string", None),
        (["", " "], "string", None),
        (["20240102"], "bigint", None),
        (["-9223372036854775808", "9223372036854775807"], "bigint", None),
        (["9223372036854775808"], "double", None),
        (["1e3", "-2.5", "5."], "double", None),
        *(
            ([value, "2"], "string", None)
            for value in ("1d", "NaN", "1_000", "1,5", "5\n", "\t5", "٣", ".", "1e")
        ),
        (["2024-01-02", "2024-13-45"], "timestamp", 1),
        (["2024/01/02"], "timestamp", 3),
        (["2024-01-02", "2024/01/03"], "string", None),
        (["2024-01-02\n"], "string", None),
        (["2024-01-02T03:04:05Z"], "string", None),
        (["2024-01-02 03:04:05.5+0100", "2024-01-02 03:04:05.5-01:00"], "timestamp", 6),
    ]
    assert infer_types_and_layouts(spark, [values for values, *_ in cases]) == [
        case[1:] for case in cases
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("0179.eE+- tF\n", max_size=4), min_size=1, max_size=2),
        min_size=100,
    )
)
def test_type_inference_on_number_like_strings_matches_brute_force(spark, columns):
    assert infer_types_and_layouts(spark, columns) == [
        (brute_force.infer(values)["target_type"], None) for values in columns
    ]


def test_coerces_valid_timestamps_to_utc_and_invalid_to_null(spark):
    cases = {
        "29.02.2024": datetime(2024, 2, 29),
        "29.02.2025": None,
        "0000-01-01": None,
        "0001/01/01": datetime(1, 1, 1),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-01 24:00:00": None,
        "2025-01-01 23:59:60": None,
        "1969-12-31 23:59:59.99999999999999999999": datetime(
            1969, 12, 31, 23, 59, 59, 999999
        ),
        "2025-01-01T10:00:00.5Z": datetime(2025, 1, 1, 10, 0, 0, 500000),
        "2025-01-01 00:00:00.0+05:30": datetime(2024, 12, 31, 18, 30),
        "2025-01-01 00:00:00.0-0030": datetime(2025, 1, 1, 0, 30),
        "2025-01-01 00:00:00.0-1800": datetime(2025, 1, 1, 18),
        "2025-01-01 00:00:00.0+1801": None,
        "2025-01-01 00:00:00.0+0160": None,
    }
    lake_df = create_lake_from_columns(spark, [[value] for value in cases])
    coerced_df = coerce_cells(
        lake_cells(lake_df, by=["row_id"]), infer_types(lake_cells(lake_df))
    ).orderBy("row_id")
    assert coerced_df.selectExpr(f"{from_micros('whole')} AS time").toArrow()[
        "time"
    ].to_pylist() == list(cases.values())


def test_timezone_aware_timestamps_are_read_in_utc(spark):
    df = create_local_df(
        spark, [(datetime(2025, 7, 1, 12, tzinfo=UTC),)], "at timestamp"
    )
    assert (
        to_cells(df).filter("n > 0").selectExpr(text_form()).first()[0]
        == "2025-07-01 12:00:00.000000"
    )


def test_coerce_table_preserves_rows_and_casts_to_inferred_types(spark):
    df = create_edge_case_df(spark)
    coerced_df = coerce_table(df, infer_types(to_cells(df)))
    assert coerced_df.columns == df.columns
    assert dict(set(coerced_df.dtypes) - set(df.dtypes)) == {
        **dict.fromkeys(["bit", "flag", "blank"], "boolean"),
        "n": "bigint",
        "fee": "double",
        "day": "timestamp_ntz",
    }
    expected = {
        name: brute_force.infer(values, dtype)["converted"]
        for name, (_, dtype, values) in COLUMNS.items()
    }
    assert coerced_df.toArrow().to_pydict() == expected


def test_type_blockers_require_80_percent_match_rate(spark):
    columns = [
        ["1", "0", "1", "0", "?"],
        ["1", "2", "3", "b", "a"],
        ["", "", "", "", "x"],
        ["", "7", "8", "", "9", "10", "11", "12", "n/a", "N/A", None],
    ]
    blockers = collect_rows(
        find_type_blockers(lake_cells(create_lake_from_columns(spark, columns)))
        .drop("table_name")
        .orderBy("column_name")
    )
    assert [tuple(row.values()) for row in blockers] == [
        ("0", "boolean", 0.8, 1, "?"),
        ("3", "numeric", 0.8, 2, "N/A"),
    ]
