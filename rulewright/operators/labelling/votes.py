"""Convert cluster assignments into votes for rule types.

`members` holds one assignment per column and `clusterer`: a `cluster_name` such as 'numeric_3' and a
`confidence`. `cluster_rules` is the manually maintained mapping from `clusterer`, `cluster_type` and
`cluster_no` to a `rule_type`. Voters either vote for a rule type or abstain; they never vote against one.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewright.functions.sql import (
    array_expr,
    is_one_of,
    quote_text,
    struct_expr,
    string_array_expr,
    matches_fully,
)
from rulewright.operators.common.lookup import lookup_join
from rulewright.operators.profiling.cells import to_cells
from rulewright.operators.profiling.metrics import get_metrics_by_name
from rulewright.operators.profiling.profiler import compute_raw_metrics
from rulewright.sources.scratch import materialize
from rulewright.sources.tables import create_local_df
from rulewright.vocabulary import COLUMN_KEY, RULE_TYPES

MEMBER_SCHEMA = "table_name string, column_name string, clusterer string, cluster_name string, confidence double"
CLUSTER_RULE_SCHEMA = (
    "clusterer string, cluster_type string, cluster_no int, rule_type string"
)

CLUSTERERS = ("kmeans", "dbscan")

FIRES, ABSTAINS = 1, -1
CLUSTER_KEY = ("clusterer", "cluster_type", "cluster_no")


class Voter(NamedTuple):
    """A labelling function that matches a clusterer's assignments with confidence in [`least`, `below`)."""

    clusterer: str
    band: str
    least: float
    below: float | None = None

    @property
    def name(self) -> str:
        return f"{self.clusterer}_{self.band}"

    @property
    def takes(self) -> str:
        """SQL predicate matching this voter's assignments. A null or NaN confidence never matches."""
        upper_bound_sql = (
            "NOT isnan(confidence)"
            if self.below is None
            else f"confidence < {self.below!r}D"
        )
        return f"(clusterer = {quote_text(self.clusterer)} AND confidence >= {self.least!r}D AND {upper_bound_sql})"


VOTERS = tuple(
    Voter(clusterer, *band)
    for clusterer in CLUSTERERS
    for band in (("high", 0.8), ("mid", 0.5, 0.8))
)

_MEDIAN_COLUMNS = {
    "value_absent": "median_value_absent",
    "unique_values": "median_unique_values",
    "discrete_entropy": "median_entropy",
}


def attach_clusters(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Add `<clusterer>_cluster` and `<clusterer>_confidence` to every profile, null if it is unassigned."""
    field_exprs = {"cluster": "cluster_name", "confidence": "nanvl(confidence, NULL)"}
    assignments = members.groupBy(*COLUMN_KEY).agg(
        *(
            F.expr(
                f"max(IF(clusterer = '{clusterer}', {expr}, NULL)) AS {clusterer}_{field}"
            )
            for clusterer in CLUSTERERS
            for field, expr in field_exprs.items()
        )
    )
    return lookup_join(profiles, assignments, COLUMN_KEY, "left")


def voter_columns(voters: Sequence[Voter]) -> list[str]:
    """Validate and return the voters' column names in the vote matrix."""
    names = [voter.name for voter in voters]
    if (
        not names
        or len(set(names)) < len(names)
        or not all(name.isidentifier() for name in names)
    ):
        raise ValueError(
            f"voters need distinct names of letters, digits and underscores, not {names}"
        )
    return names


def filter_valid_assignments(members: DataFrame) -> DataFrame:
    """Return assignments whose cluster name has the form `<type>_<number>`, keyed by `CLUSTER_KEY`."""
    return members.filter(
        matches_fully("cluster_name", "[a-z]+_-?[0-9]{1,9}")
    ).selectExpr(
        *COLUMN_KEY,
        "clusterer",
        "substring_index(cluster_name, '_', 1) AS cluster_type",
        "try_cast(substring_index(cluster_name, '_', -1) AS INT) AS cluster_no",
        "confidence",
    )


def get_cluster_rule_types(cluster_rules: DataFrame) -> DataFrame:
    """Return the known `rule_types` mapped to each cluster, deduplicated and in `RULE_TYPES` order."""
    ordered_types = F.expr(
        f"array_intersect({string_array_expr(RULE_TYPES)}, collect_set(rule_type)) AS rule_types"
    )
    return (
        cluster_rules.filter(is_one_of("rule_type", RULE_TYPES))
        .groupBy(*CLUSTER_KEY)
        .agg(ordered_types)
    )


def _any_voter_condition(voters: Sequence[Voter]) -> str:
    return " OR ".join(voter.takes for voter in voters)


def _join_assignments_to_rules(
    members: DataFrame, cluster_rules: DataFrame, voters: Sequence[Voter]
) -> DataFrame:
    """Expand each assignment that matches a voter into one row per `rule_type` mapped to its cluster."""
    matched_df = lookup_join(
        filter_valid_assignments(members).filter(_any_voter_condition(voters)),
        get_cluster_rule_types(cluster_rules),
        CLUSTER_KEY,
    )
    return matched_df.selectExpr(
        *COLUMN_KEY, "clusterer", "confidence", "explode(rule_types) AS rule_type"
    )


def compute_cluster_votes(
    members: DataFrame, cluster_rules: DataFrame, voters: Sequence[Voter] = VOTERS
) -> DataFrame:
    """Return one row per vote: the column, the rule type, and the voter's `clusterer` and `band`."""
    bands_sql = array_expr(
        f"IF({voter.takes}, {quote_text(voter.band)}, NULL)" for voter in voters
    )
    votes = _join_assignments_to_rules(members, cluster_rules, voters).selectExpr(
        "* EXCEPT (confidence)", f"explode({bands_sql}) AS band"
    )
    return votes.filter("band IS NOT NULL")


def build_vote_matrix(
    profiles: DataFrame,
    members: DataFrame,
    cluster_rules: DataFrame,
    voters: Sequence[Voter] = VOTERS,
) -> DataFrame:
    """Return one row per profiled column and rule type, with a column per voter: 1 if it fires, else -1."""
    # Pack each voter's votes into a bitmask, one bit per rule type, so only one narrow row per column is shuffled.
    rule_bit = f"shiftleft(1, int(array_position({string_array_expr(RULE_TYPES)}, rule_type)) - 1)"
    vote_exprs = [
        f"IF(getbit({name}, position) = 1, {FIRES}, {ABSTAINS}) AS {name}"
        for name in voter_columns(voters)
    ]
    vote_bitmasks = (
        _join_assignments_to_rules(members, cluster_rules, voters)
        .groupBy(*COLUMN_KEY)
        .agg(
            *(
                F.expr(f"bit_or(IF({voter.takes}, {rule_bit}, 0)) AS {voter.name}")
                for voter in voters
            )
        )
    )
    return (
        profiles.select(*COLUMN_KEY)
        .distinct()
        .join(vote_bitmasks, list(COLUMN_KEY), "left")
        .selectExpr(
            "*", f"posexplode({string_array_expr(RULE_TYPES)}) AS (position, rule_type)"
        )
        .selectExpr(*COLUMN_KEY, "rule_type", *vote_exprs)
    )


def label_by_any_vote(votes: DataFrame, voters: Sequence[Voter] = VOTERS) -> DataFrame:
    """Assign labels without a label model: 1 if any voter fires, else 0."""
    label_sql = f"int({FIRES} IN ({', '.join(voter_columns(voters))})) AS label"
    return votes.selectExpr(*COLUMN_KEY, "rule_type", label_sql, "double(NULL) AS prob")


def compute_voter_quality(
    votes: DataFrame, targets: DataFrame, voters: Sequence[Voter] = VOTERS
) -> DataFrame:
    """Compute `fire_count`, `coverage`, `precision` and `recall` per rule type and `voter`.

    The first two use all profiles; the last two use only columns with reviewed `targets` (see `label_vectors`).
    """
    voter_names = voter_columns(voters)
    target = F.expr(
        f"targets[array_position({string_array_expr(RULE_TYPES)}, rule_type) - 1] AS target"
    )
    pattern_counts = (
        votes.join(targets, list(COLUMN_KEY), "left")
        .groupBy("rule_type", target, *voter_names)
        .count()
    )

    def rate_sql(condition: str, population: str) -> str:
        return f"try_divide(sum(IF({condition} AND {population}, count, 0)), sum(IF({population}, count, 0)))"

    metrics_sql = array_expr(
        struct_expr(
            voter=quote_text(name),
            fire_count=f"sum(IF({name} = {FIRES}, count, 0))",
            coverage=rate_sql(f"{name} = {FIRES}", "true"),
            precision=rate_sql(
                "target = 1", f"{name} = {FIRES} AND target IS NOT NULL"
            ),
            recall=rate_sql(f"{name} = {FIRES}", "target = 1"),
        )
        for name in voter_names
    )
    metrics_by_rule = (
        _with_all_rule_types(pattern_counts)
        .groupBy("rule_type")
        .agg(F.expr(metrics_sql).alias("measures"))
    )
    return metrics_by_rule.selectExpr("rule_type", "inline(measures)")


def _with_all_rule_types(df: DataFrame) -> DataFrame:
    return create_local_df(df.sparkSession, zip(RULE_TYPES), "rule_type string").join(
        df, "rule_type", "left"
    )


def compute_voter_statistics(
    votes: DataFrame, voters: Sequence[Voter] = VOTERS
) -> DataFrame:
    """Compute, per rule type, the overlap of each ordered voter pair and the combined coverage of all voters."""
    voter_names = voter_columns(voters)
    pairs_sql = array_expr(
        struct_expr(
            voter_a=quote_text(a),
            voter_b=quote_text(b),
            both_count=f"sum(IF({a} = {FIRES} AND {b} = {FIRES}, count, 0))",
        )
        for a, b in product(voter_names, repeat=2)
    )
    return (
        _with_all_rule_types(votes.groupBy("rule_type", *voter_names).count())
        .groupBy("rule_type")
        .agg(
            F.sum("count").alias("profiles"),
            F.expr(f"sum(IF({FIRES} IN ({', '.join(voter_names)}), count, 0))").alias(
                "covered"
            ),
            F.expr(pairs_sql).alias("pairs"),
        )
        .selectExpr("*", "inline(pairs)")
        .selectExpr(
            "rule_type",
            "voter_a",
            "voter_b",
            "both_count",
            "both_count / profiles AS both_rate",
            "covered / profiles AS coverage",
        )
    )


def summarize_clusters(
    corpus: DataFrame, members: DataFrame, cluster_rules: DataFrame
) -> DataFrame:
    """Return each cluster's size, median metrics and mapped `rule_types`, to help maintain `cluster_rules`."""
    keys = list(CLUSTER_KEY)
    assignments = materialize(
        filter_valid_assignments(members).join(
            corpus.select(*COLUMN_KEY, *_MEDIAN_COLUMNS), list(COLUMN_KEY)
        )
    )
    medians = (
        compute_raw_metrics(
            to_cells(assignments, by=keys, columns=list(_MEDIAN_COLUMNS)),
            get_metrics_by_name("median"),
        )
        .groupBy(*keys)
        .pivot("column_name", list(_MEDIAN_COLUMNS))
        .max("median")
        .withColumnsRenamed(_MEDIAN_COLUMNS)
    )
    return (
        assignments.groupBy(*keys)
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(F.expr(_any_voter_condition(VOTERS))).alias("voting_count"),
        )
        .join(medians, keys)
        .join(get_cluster_rule_types(cluster_rules), keys, "left")
        .withColumn("rule_types", F.coalesce("rule_types", F.array()))
    )
