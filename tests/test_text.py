import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulewright.functions import sql, text
from rulewright.sources.tables import create_local_df
from tests import brute_force
from tests.odd_table import INF, TIMES


def evaluate_sql_expression(spark, build_expr, values, sql_type):
    df = create_local_df(spark, zip(values), f"value {sql_type}")
    return (
        df.selectExpr(f"{build_expr('value')} AS result")
        .toArrow()["result"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("value", "shape"),
    [
        ("Ab3", "Aa9"),
        ("a.b@x.de", "a.a@a.aa"),
        ("12:30/1-2", "99:99/9-9"),
        ("Hi there!", "Aa_aaaaaP"),
        ("P?", "AP"),
        ("x_y z#'\\", "a_a_a___"),
        ("é٣😀", "_9_"),
        ("\t\x00\x7f\n", "____"),
        ("", ""),
        (None, None),
    ],
)
def test_shape_returns_character_class_pattern(spark, value, shape):
    assert evaluate_sql_expression(spark, text.shape, [value], "string") == [shape]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text(st.characters(max_codepoint=0xFFFF, codec="utf-8")), min_size=20)
)
def test_shape_matches_brute_force_on_arbitrary_strings(spark, values):
    assert evaluate_sql_expression(spark, text.shape, values, "string") == list(
        map(brute_force.shape, values)
    )


def test_doubles_use_shortest_round_trip_representation(spark):
    rng = np.random.default_rng(1)
    edge_cases = [
        0.0,
        2.0,
        1e-4,
        9.9e-5,
        1e-3,
        1e7,
        1e15,
        1e16,
        1e17,
        1e18,
        1e23,
        2e23,
        2.0**63,
        2.0**64,
        1.7e308,
        INF,
    ]
    short_decimals = [
        float(f"{mantissa}e{exponent}")
        for mantissa in (1, 25, 98448)
        for exponent in range(-30, 30)
    ]
    edge_cases += [5e-324, 1e-323, 2.5e-320, 2.0**89, 2.0**-44]
    numbers = [
        *edge_cases,
        *short_decimals,
        *(10 ** rng.uniform(-8, 22, 5000)).tolist(),
    ]
    numbers += [-number for number in numbers if number]
    assert evaluate_sql_expression(
        spark, text.double_text, [*numbers, None], "double"
    ) == [*map(repr, numbers), None]


def test_timestamps_are_formatted_with_six_fractional_digits(spark):
    assert evaluate_sql_expression(
        spark, text.time_text, TIMES, "timestamp_ntz"
    ) == list(map(brute_force.text_form, TIMES))


def test_sql_string_literals_round_trip(spark):
    values = ["it's", "a\\b", "\\'", "${env:HOME}", "two\nlines", "{name}", "%s", ""]
    literals = evaluate_sql_expression(spark, sql.as_literal, values, "string")
    assert literals == list(map(sql.quote_text, values))
    assert spark.sql(f"SELECT {sql.array_expr(literals)}").first()[0] == values
