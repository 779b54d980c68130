import math
from collections import Counter

import pytest

from rulewright.queries import estimates
from rulewright.vocabulary import COLUMN_KEY, ROW_RULES
from tests import brute_force
from tests.samples import get_column_values
from tests.support import group_rows, index, is_same


def assert_near_median(estimate, values, rank_error):
    measures = sorted(map(brute_force.measure, brute_force.present(values)))
    if not measures:
        assert estimate is None
        return
    min_rank = max(1, math.floor((0.5 - rank_error) * len(measures)))
    max_rank = min(len(measures), math.ceil((0.5 + rank_error) * len(measures)) + 1)
    assert measures[min_rank - 1] <= estimate <= measures[max_rank - 1]


def test_approx_distinct_counts_are_within_tolerance(samples):
    estimated = index(samples.run(estimates.approx_distinct_counts), *COLUMN_KEY)
    exact = index(samples.per_lake_column(brute_force.base_metrics), *COLUMN_KEY)
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        assert row["property_count"] == exact[key]["property_count"]
        assert row["unique_values"] == brute_force.safe_divide(
            row["unique_values_count"], row["property_count"]
        )
        for metric in ("unique_values_count", "unique_pattern_count"):
            assert row[metric] == pytest.approx(exact[key][metric], rel=0.05)
            assert row[metric] <= row["property_count"]


def test_approx_top_values_are_within_tolerance(samples):
    estimated = group_rows(samples.run(estimates.approx_top_values), "column_name")
    for name in (
        name for name, dtype in samples.dtypes("shipments").items() if dtype == "string"
    ):
        counts = Counter(
            brute_force.present(get_column_values(samples.rows("shipments"), name))
        )
        top_rows = sorted(
            estimated.pop(name, []),
            key=lambda row: (-row["estimated_count"], row["top_value"]),
        )
        assert get_column_values(top_rows, "place") == list(
            range(1, min(5, len(counts)) + 1)
        )
        max_excluded_count = max(
            (
                n
                for value, n in counts.items()
                if value not in index(top_rows, "top_value")
            ),
            default=0,
        )
        for row in top_rows:
            assert row["present_count"] == counts.total() and row["top_value"] in counts
            assert (
                abs(row["estimated_count"] - counts[row["top_value"]])
                <= 1 + counts.total() / 1000
            )
            assert (
                max_excluded_count
                <= counts[row["top_value"]] + 2 + counts.total() / 500
            )
    assert not estimated


def test_approx_entropy_is_within_tolerance(samples):
    estimated = index(samples.run(estimates.approx_entropy), "column_name")
    for exact in samples.per_column(
        "shipments", lambda values, _: brute_force.base_metrics(values)
    ):
        row = estimated[exact["column_name"]]
        assert row["property_count"] == exact["property_count"]
        assert row["discrete_entropy"] == pytest.approx(
            exact["discrete_entropy"], rel=0.05, abs=0.1
        )
        assert exact["unique_values_count"] > 1 or row["discrete_entropy"] == 0


def test_approx_median_check_is_within_rank_error(samples):
    results = index(samples.run(estimates.approx_median_check), "rule_id")
    rules = index(samples.usable_rules(["median_in_range"]), "rule_id")
    assert results.keys() == rules.keys()
    for rule_id, row in results.items():
        (values, _), expected = (
            samples.target_of(rules[rule_id]),
            rules[rule_id]["rho_num"],
        )
        assert (row["expected_value"], row["value_count"]) == (
            expected,
            len(brute_force.present(values)),
        )
        assert_near_median(row["actual_value"], values, 0.001)
        assert (
            row["error_rate"]
            == brute_force.check(rules[rule_id], [row["actual_value"]])["error_rate"]
        )


def test_merges_daily_summaries_into_rolling_windows(samples):
    merged = index(
        samples.run(estimates.merge_daily_summaries), "end_day", "column_name"
    )
    column_names = [
        name
        for name, dtype in samples.dtypes("shipments").items()
        if dtype != "datetime"
    ]
    assert merged.keys() == {
        (day, name) for day in samples.shipments_by_day for name in column_names
    }
    for (end_day, name), row in merged.items():
        values = get_column_values(
            samples.shipments_loaded(lambda day: 0 <= (end_day - day).days < 7), name
        )
        non_null = brute_force.present(values)
        assert (row["row_count"], row["property_count"]) == (len(values), len(non_null))
        assert is_same(
            row["measure_mean"], brute_force.aggregate("avg_in_range", values)
        )
        assert row["unique_values_count"] == pytest.approx(len(set(non_null)), rel=0.05)
        assert_near_median(row["measure_median"], values, 0.02)


def test_sampled_error_rates_are_within_tolerance(samples):
    rows = samples.flagged_shipments
    estimated = index(samples.run(estimates.sampled_violation_rate), "rule_id")
    assert estimated.keys() == index(samples.usable_rules(ROW_RULES), "rule_id").keys()
    ((sample_size, row_count),) = group_rows(
        estimated.values(), "sample_rows", "row_count"
    )
    assert row_count == len(rows) and abs(
        sample_size - row_count / 10
    ) <= 2 * math.sqrt(row_count)
    for rule_id, row in estimated.items():
        violation_count = sum(rule_id in shipment["rule_ids"] for shipment in rows)
        exact_rate = violation_count / row_count
        assert row["violation_count"] <= violation_count
        assert (
            abs(row["error_rate"] - exact_rate)
            <= 5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size)
            + 5 / sample_size
        )
