from functools import partial

import pytest

from rulewright.queries import column_types
from rulewright.vocabulary import COLUMN_KEY
from tests import brute_force
from tests.samples import get_column_values
from tests.support import assert_same_rows


def test_infers_types_for_typed_tables(samples):
    expected = [
        row
        for name in ("shipments", "sensor_frames")
        for row in samples.per_column(name, brute_force.infer)
    ]
    assert_same_rows(samples.run(column_types.infer_types), expected, *COLUMN_KEY)


def test_infers_types_for_lake_columns(samples):
    expected = samples.per_lake_column(brute_force.infer)
    assert_same_rows(samples.run(column_types.infer_types_lake), expected, *COLUMN_KEY)


@pytest.mark.parametrize(
    ("query", "semantic_type"),
    [
        (column_types.coerce_boolean, "boolean"),
        (column_types.coerce_numeric, "numeric"),
        (column_types.coerce_datetime, "datetime"),
    ],
)
def test_coerces_cells_to_inferred_type(samples, query, semantic_type):
    expected = []
    for cells in samples.lake.values():
        inferred = brute_force.infer(get_column_values(cells))
        expected += [
            {
                **cell,
                "layout": inferred["layout"],
                "bool_value": value,
                "long_value": value if isinstance(value, int) else None,
                "double_value": value,
                "parsed_at": value,
                "impossible": cell["cell_text"] is not None and value is None,
            }
            for cell, value in zip(cells, inferred["converted"])
            if inferred["semantic_dtype"] == semantic_type
        ]
    assert_same_rows(samples.run(query), expected, "row_id", "column_name")


def test_reports_values_blocking_type_inference(samples):
    def summarize_blockers(values):
        texts = brute_force.present(values)
        if brute_force.infer(values)["semantic_dtype"] != "string":
            return []
        has_number = any(map(brute_force.is_number, texts))
        predicates = {
            "boolean": brute_force.is_flag,
            "numeric": lambda text: brute_force.is_number(text)
            or has_number
            and brute_force.is_blank(text),
            **{
                f"layout_{n}": partial(brute_force.has_layout, layout=n)
                for n in brute_force.DATETIME_PATTERNS
            },
        }
        blockers_by_type = {
            name: [text for text in texts if not predicate(text)]
            for name, predicate in predicates.items()
        }
        candidate, blockers = min(
            blockers_by_type.items(), key=lambda item: len(item[1])
        )
        if 5 * len(blockers) > len(texts):
            return []
        return {
            "candidate": candidate,
            "pass_share": 1 - len(blockers) / len(texts),
            "blocker_count": len(blockers),
            "top_blocker": brute_force.most_common(blockers)[0][0],
        }

    assert_same_rows(
        samples.run(column_types.type_blockers),
        samples.per_lake_column(summarize_blockers),
        *COLUMN_KEY,
    )


def test_typed_table_summary_reflects_converted_values(samples):
    def summarize_column(values, dtype):
        inferred = brute_force.infer(values, dtype)
        non_null = brute_force.present(inferred["converted"])
        return {
            "semantic_dtype": inferred["semantic_dtype"],
            "converted": inferred["semantic_dtype"] != dtype,
            "row_count": len(values),
            "null_count": len(values) - len(non_null),
            "lost_count": len(brute_force.present(values)) - len(non_null),
            "min_text": brute_force.text_form(min(non_null)) if non_null else None,
            "max_text": brute_force.text_form(max(non_null)) if non_null else None,
        }

    expected = samples.per_column("shipments", summarize_column)
    assert_same_rows(
        samples.run(column_types.write_typed_table), expected, "column_name"
    )
