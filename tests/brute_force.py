"""Plain Python reference implementations that process one column at a time and share no logic with the library."""

import math
import re
import statistics
import unicodedata
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np

from rulewright.operators.profiling.metrics import METRIC_NAMES
from rulewright.vocabulary import AGGREGATE_RULES, RULE_TYPES, SET_RULES

EPOCH = datetime(1970, 1, 1)
BOOLEAN_LITERALS = {
    "true": True,
    "t": True,
    "1": True,
    "false": False,
    "f": False,
    "0": False,
}
NUMBER = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

_DATE_PATTERN = r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)"
_TIME_PATTERN = r"(?P<hour>\d\d):(?P<minute>\d\d):(?P<second>\d\d)"
_FRACTION_PATTERN = r"\.(?P<fraction>\d+)"
DATETIME_PATTERNS = {
    1: _DATE_PATTERN,
    2: r"(?P<day>\d\d)\.(?P<month>\d\d)\.(?P<year>\d{4})",
    3: _DATE_PATTERN.replace("-", "/"),
    4: f"{_DATE_PATTERN} {_TIME_PATTERN}",
    5: f"{_DATE_PATTERN} {_TIME_PATTERN}{_FRACTION_PATTERN}",
    6: rf"{_DATE_PATTERN} {_TIME_PATTERN}{_FRACTION_PATTERN}(?P<offset>[+-]\d\d:?\d\d)",
    7: f"{_DATE_PATTERN}T{_TIME_PATTERN}{_FRACTION_PATTERN}Z",
}


def is_missing(value) -> bool:
    return value is None or isinstance(value, float) and math.isnan(value)


def present(values) -> list:
    return [
        value + 0.0 if isinstance(value, float) else value
        for value in values
        if not is_missing(value)
    ]


def finite_or_none(number):
    return number if number is not None and math.isfinite(number) else None


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def to_datetime(value: date) -> datetime:
    return (
        value
        if isinstance(value, datetime)
        else datetime(value.year, value.month, value.day)
    )


def epoch_seconds(value: date) -> int:
    return (to_datetime(value) - EPOCH) // timedelta(seconds=1)


def text_form(value) -> str:
    if isinstance(value, date):
        return to_datetime(value).isoformat(" ", "microseconds")
    if isinstance(value, float):
        return repr(value + 0.0)
    return f"{value:f}" if isinstance(value, Decimal) else str(value)


def shape(value) -> str:
    def to_pattern_symbol(character: str) -> str:
        if character.isascii() and character.isalpha():
            return "a" if character.islower() else "A"
        if unicodedata.category(character) == "Nd":
            return "9"
        return (
            "P" if character in ";!?" else character if character in "@.:/-_" else "_"
        )

    return "".join(map(to_pattern_symbol, text_form(value)))


def is_flag(value) -> bool:
    return text_form(value).strip().lower() in BOOLEAN_LITERALS


def is_number(text: str) -> bool:
    return bool(re.fullmatch(NUMBER, text))


def is_blank(text: str) -> bool:
    return not text.strip(" ")


def has_layout(text: str, layout: int) -> bool:
    return bool(re.fullmatch(DATETIME_PATTERNS[layout], text, re.ASCII))


def parse_datetime(text: str, layout: int) -> datetime | None:
    parts = re.fullmatch(DATETIME_PATTERNS[layout], text).groupdict()
    micros = int(parts.pop("fraction", "")[:6].ljust(6, "0"))
    offset = parts.pop("offset", "+0000")
    offset_delta = timedelta(hours=int(offset[1:3]), minutes=int(offset[-2:]))
    if int(offset[-2:]) > 59 or offset_delta > timedelta(hours=18):
        return None
    try:
        local_time = datetime(
            **{name: int(digits) for name, digits in parts.items()}, microsecond=micros
        )
    except ValueError:
        return None
    return local_time - offset_delta if offset[0] == "+" else local_time + offset_delta


def infer(values: list, dtype: str = "string") -> dict:
    """Infer a column's `semantic_dtype`, `target_type` and `layout`; `converted` holds the cast values."""
    non_null = present(values)

    def build_result(semantic_dtype, target_type, convert, layout=None):
        converted = [None if is_missing(value) else convert(value) for value in values]
        type_info = {
            "dtype": dtype,
            "semantic_dtype": semantic_dtype,
            "target_type": target_type,
        }
        return {**type_info, "layout": layout, "converted": converted}

    if all(map(is_flag, non_null)):
        return build_result(
            "boolean",
            "boolean",
            lambda value: BOOLEAN_LITERALS[text_form(value).strip().lower()],
        )
    if dtype == "string":
        non_blank = [text for text in non_null if not is_blank(text)]
        if non_blank and all(map(is_number, non_blank)):
            if all(
                not set(text) & set(".eE") and -(2**63) <= int(text) < 2**63
                for text in non_blank
            ):
                return build_result(
                    "numeric",
                    "bigint",
                    lambda text: None if is_blank(text) else int(text),
                )
            return build_result(
                "numeric",
                "double",
                lambda text: None if is_blank(text) else float(text) + 0.0,
            )
        for layout in DATETIME_PATTERNS:
            if all(has_layout(text, layout) for text in non_null):
                return build_result(
                    "datetime",
                    "timestamp",
                    lambda text: parse_datetime(text, layout),
                    layout,
                )
    return build_result(dtype, dtype, lambda value: value)


def most_common(values: list) -> list[tuple]:
    return sorted(Counter(values).items(), key=lambda item: (-item[1], item[0]))


def total(numbers: list[float]) -> float:
    if not all(map(math.isfinite, numbers)):
        return sum(numbers)
    exact_sum = math.fsum(numbers)
    return 0.0 if abs(exact_sum) < 1e-13 * math.fsum(map(abs, numbers)) else exact_sum


def deviation(numbers: list[float], sample: bool = False) -> float | None:
    if len(numbers) <= sample:
        return None
    if min(numbers) == max(numbers):
        return 0.0
    if not all(map(math.isfinite, numbers)):
        return None
    return (statistics.stdev if sample else statistics.pstdev)(numbers)


def base_metrics(values: list) -> dict:
    non_null = present(values)
    value_counts = Counter(non_null).values()
    pattern_counts = Counter(map(shape, non_null)).values()
    return {
        "row_count": len(values),
        "property_count": len(non_null),
        "absent_property": len(values) - len(non_null),
        "value_present": safe_divide(len(non_null), len(values)),
        "value_absent": safe_divide(len(values) - len(non_null), len(values)),
        "unique_pattern_count": len(pattern_counts),
        "unique_values_count": len(value_counts),
        "top_value_counts": max(value_counts, default=None),
        "bottom_value_counts": min(value_counts, default=None),
        "top_pattern_counts": max(pattern_counts, default=None),
        "bottom_pattern_counts": min(pattern_counts, default=None),
        "discrete_entropy": math.fsum(
            n / len(non_null) * math.log2(len(non_null) / n) for n in value_counts
        ),
        "unique_values": safe_divide(len(value_counts), len(non_null)),
    }


def numeric_metrics(values: list) -> dict:
    numbers = [float(value) for value in present(values)]
    if not numbers:
        return dict.fromkeys(METRIC_NAMES[13:23])
    mean = total(numbers) / len(numbers)
    median = statistics.median(numbers)
    std_dev = deviation(numbers)
    skew = (
        std_dev
        and float(3 * (sum(map(Fraction, numbers)) / len(numbers) - Fraction(median)))
        / std_dev
    )
    positives = [number for number in numbers if number > 0]
    metrics = {
        "mean": mean,
        "sum": total(numbers),
        "median": median,
        "std_dev": std_dev,
        "mode": most_common(numbers)[0][0],
        "min": min(numbers),
        "max": max(numbers),
        "pearson_skewness": (skew if abs(skew) >= 1e-9 else 0.0) if std_dev else None,
        "geometric_mean": (
            0.0
            if 0 in numbers
            else statistics.geometric_mean(positives) if positives else None
        ),
        "variance": None if std_dev is None else std_dev * std_dev,
    }
    return {name: finite_or_none(value) for name, value in metrics.items()}


def string_metrics(values: list) -> dict:
    texts = present(values)
    lengths = list(map(len, texts))
    return {
        "empty_property": lengths.count(0),
        "average_string_length": safe_divide(sum(lengths), len(texts)),
        "string_length_min": min(lengths, default=None),
        "string_length_max": max(lengths, default=None),
        "lower_case_strings": safe_divide(sum(map(str.islower, texts)), len(texts)),
        "upper_case_strings": safe_divide(sum(map(str.isupper, texts)), len(texts)),
        "trivial_values": safe_divide(
            sum(text.upper() in ("NA", "N/A", "NULL") for text in texts), len(texts)
        ),
    }


def datetime_metrics(values: list) -> dict:
    seconds = list(map(epoch_seconds, present(values)))
    return {
        "min_timestamp": min(seconds, default=None),
        "max_timestamp": max(seconds, default=None),
    }


def profile(values: list, dtype: str = "string") -> dict:
    type_info = infer(values, dtype)
    converted = type_info.pop("converted")
    metric_fns = {
        "numeric": numeric_metrics,
        "string": string_metrics,
        "datetime": datetime_metrics,
    }
    type_metrics = metric_fns.get(type_info["semantic_dtype"], lambda _: {})(converted)
    return {
        **type_info,
        **dict.fromkeys(METRIC_NAMES),
        **base_metrics(converted),
        **type_metrics,
    }


def measure(value):
    if isinstance(value, date):
        return to_datetime(value)
    return float(len(value) if isinstance(value, str) else value)


def running_profile(values: list, dtype: str) -> dict:
    measure_metrics = numeric_metrics(
        list(map(epoch_seconds if dtype == "datetime" else measure, present(values)))
    )
    return {
        **base_metrics(values),
        **{f"measure_{name}": value for name, value in measure_metrics.items()},
    }


def aggregate(rule_type: str, values: list) -> float | None:
    measures = list(map(measure, present(values)))
    if not measures:
        return None
    result = {
        "avg_in_range": lambda: total(measures) / len(measures),
        "sum_in_range": lambda: total(measures),
        "median_in_range": lambda: statistics.median(measures),
        "std_dev_in_range": lambda: deviation(measures, sample=True),
    }[rule_type]()
    return None if is_missing(result) else result


def fit(rule_type: str, values: list) -> dict | None:
    """Fit a rule to a column, or return None. `members` holds the full set even when `rho_set` is omitted."""
    non_null, rho = present(values), None
    constants = {
        "values_are_not_empty": 1.0,
        "values_are_empty": 0.0,
        "values_are_unique": 1.0,
    }
    if rule_type in constants:
        rho = constants[rule_type]
    elif non_null and rule_type in AGGREGATE_RULES:
        rho = (
            None
            if isinstance(non_null[0], date)
            else finite_or_none(aggregate(rule_type, non_null))
        )
    elif non_null and rule_type in ("min_in_range", "max_in_range"):
        bound = (min if rule_type == "min_in_range" else max)(map(measure, non_null))
        rho = text_form(bound) if isinstance(bound, date) else finite_or_none(bound)
    elif non_null and rule_type == "values_in_set":
        rho = list(map(text_form, sorted(set(non_null))))
    elif non_null and rule_type == "matches_pattern":
        rho = most_common(list(map(shape, non_null)))[0][0]
    elif non_null:
        rho = [
            text_form(value)
            for value, _ in most_common(non_null)[
                : 5 if rule_type.startswith("top") else 1
            ]
        ]
    if rho is None:
        return None
    members = rho if isinstance(rho, list) else None
    return {
        "rule_type": rule_type,
        "rho_num": rho if isinstance(rho, float) else None,
        "rho_text": rho if isinstance(rho, str) else None,
        "rho_set": members if members and len(members) <= 1000 else None,
        "set_size": members and len(members),
        "members": members and set(members),
    }


def fit_all(values: list, rule_types=RULE_TYPES) -> list[dict]:
    return [rule for rule_type in rule_types if (rule := fit(rule_type, values))]


def is_valid_rule(rule: dict, dtype: str | None) -> bool:
    rule_type = rule["rule_type"]
    if dtype is None or rule_type not in RULE_TYPES:
        return False
    if rule_type in ("min_in_range", "max_in_range") and dtype == "datetime":
        text = rule["rho_text"] or ""
        return (
            len(text) == 26
            and has_layout(text, 5)
            and parse_datetime(text, 5) is not None
        )
    if rule_type.endswith("_in_range"):
        return dtype != "datetime" and not is_missing(rule["rho_num"])
    if rule_type in SET_RULES:
        return bool(present(rule["rho_set"] or []))
    return rule_type != "matches_pattern" or rule["rho_text"] is not None


def violates(rule: dict, value) -> bool:
    rule_type = rule["rule_type"]
    if is_missing(value) or rule_type == "values_are_not_empty":
        return is_missing(value) and rule_type == "values_are_not_empty"
    if rule_type in ("min_in_range", "max_in_range"):
        bound = (
            parse_datetime(rule["rho_text"], 5)
            if isinstance(value, date)
            else rule["rho_num"]
        )
        return (
            measure(value) < bound
            if rule_type == "min_in_range"
            else measure(value) > bound
        )
    if rule_type in SET_RULES:
        return text_form(value) not in (rule.get("members") or rule["rho_set"])
    return rule_type == "values_are_empty" or shape(value) != rule["rho_text"]


def check(rule: dict, values: list) -> dict:
    """Evaluate a valid rule against a column."""
    actual, violations = None, None
    if rule["rule_type"] in AGGREGATE_RULES:
        actual = aggregate(rule["rule_type"], values)
        rho = rule["rho_num"]
        error_rate = float(
            actual is not None and abs(actual - rho) > (0.1 + 1e-9) * abs(rho)
        )
    elif rule["rule_type"] == "values_are_unique":
        non_null = present(values)
        error_rate = safe_divide(
            violations := len(non_null) - len(set(non_null)), len(non_null)
        )
    else:
        error_rate = safe_divide(
            violations := sum(violates(rule, value) for value in values), len(values)
        )
    counts = {"row_count": len(values), "violation_count": violations}
    status_fields = {
        "passed": not error_rate,
        "status": "failed" if error_rate else "passed",
    }
    return {
        **rule,
        **counts,
        "actual_value": actual,
        "error_rate": error_rate,
        **status_fields,
    }


def validate(rule: dict, values: list | None, dtype: str | None) -> dict:
    if is_valid_rule(rule, dtype):
        return check(rule, values)
    return {**rule, "actual_value": None, "error_rate": None, "status": "skipped"}


def confidences(metrics: dict, trees: list[dict]) -> dict[str, float]:
    logits = dict.fromkeys(RULE_TYPES, 0.0)
    for tree in trees:
        node = 0 if tree["threshold"] else -1
        while node >= 0:
            value = metrics.get(tree["split_feature"][node])
            goes_left = (
                tree["missing_left"][node]
                if is_missing(value)
                else value <= tree["threshold"][node]
            )
            node = tree["left_child" if goes_left else "right_child"][node]
        logits[tree["rule_type"]] += tree["leaf_value"][-node - 1]
    return {
        rule_type: 1 / (1 + math.exp(-logit)) for rule_type, logit in logits.items()
    }


def suggest(values: list, dtype: str, trees: list[dict]) -> list[dict]:
    scores = confidences(profile(values, dtype), trees) if values else {}
    selected_types = [
        rule_type for rule_type, confidence in scores.items() if confidence > 0.5
    ]
    return [
        {**rule, "confidence": scores[rule["rule_type"]]}
        for rule in fit_all(values, selected_types)
    ]


def dbscan(points: dict, radius_squared: float, min_neighbours: int) -> dict:
    """Run all-pairs DBSCAN and return (cluster ID, confidence, is_core) keyed by point name."""
    names = sorted(points)
    coordinates = np.array([points[name] for name in names])
    neighbourhoods = [
        np.flatnonzero(((coordinates - point) ** 2).sum(axis=1) <= radius_squared)
        for point in coordinates
    ]
    core_mask = np.array(
        [len(neighbours) >= min_neighbours for neighbours in neighbourhoods]
    )
    labels, n_clusters = np.full(len(names), -1), 0
    for seed_point in np.flatnonzero(core_mask):
        if labels[seed_point] < 0:
            labels[seed_point], frontier = n_clusters, [seed_point]
            while frontier:
                neighbours = neighbourhoods[frontier.pop()]
                unvisited_cores = neighbours[
                    core_mask[neighbours] & (labels[neighbours] < 0)
                ]
                labels[unvisited_cores] = n_clusters
                frontier.extend(unvisited_cores)
            n_clusters += 1
    results = {}
    for name, neighbours, is_core in zip(names, neighbourhoods, core_mask):
        core_labels = labels[neighbours[core_mask[neighbours]]]
        confidence = min(1.0, len(neighbours) / min_neighbours)
        results[name] = (
            (int(core_labels.min()), confidence, bool(is_core))
            if len(core_labels)
            else (-1, 0.0, False)
        )
    return results


def assignments(members):
    return {
        (row["table_name"], row["column_name"], clusterer): {
            **row,
            "cluster": (clusterer, match[1], int(match[2])),
        }
        for row in members
        for clusterer in [row["clusterer"]]
        if (
            match := re.fullmatch(r"([a-z]+)_(-?[0-9]{1,9})", row["cluster_name"] or "")
        )
    }


def voter_fires(assignment, cluster_map, rule_type, lower_bound, upper_bound=math.inf):
    if assignment is None or assignment["confidence"] is None:
        return False
    return (
        *assignment["cluster"],
        rule_type,
    ) in cluster_map and lower_bound <= assignment["confidence"] < upper_bound


def count_migration_support(old_assignments, cluster_map, new_assignments):
    """Return (members, shared, support) counts for each new cluster and rule type.

    `shared` counts members with an old assignment; `support` counts those whose old cluster maps to the rule type.
    """
    counts = {}
    for member, assignment in new_assignments.items():
        for rule_type in RULE_TYPES:
            key = (*assignment["cluster"], rule_type)
            supports_rule = (
                member in old_assignments
                and (*old_assignments[member]["cluster"], rule_type) in cluster_map
            )
            members, shared, support = counts.get(key, (0, 0, 0))
            counts[key] = (
                members + 1,
                shared + (member in old_assignments),
                support + supports_rule,
            )
    return counts
