"""Profile tables on Spark, recommend data-quality rules for their columns, and validate data against them."""

from rulewright.operators.labelling.votes import Voter
from rulewright.operators.learning.recommender import Recommender
from rulewright.operators.profiling.metrics import METRICS, Metric, share_of
from rulewright.operators.profiling.profiler import profile_table
from rulewright.operators.profiling.sampling import sample_rows
from rulewright.operators.rules.row_rules import RowRules
from rulewright.operators.rules.table_checks import check_table
from rulewright.plans.suggestion import (
    suggest_for_lake,
    suggest_for_table,
    suggest_from_sample,
)
from rulewright.plans.validation import quarantine, validate_lake, validate_table
from rulewright.sources.store import Store
from rulewright.sources.tables import read_table
from rulewright.vocabulary import RULE_TYPES

__all__ = [
    "METRICS",
    "RULE_TYPES",
    "Metric",
    "Recommender",
    "RowRules",
    "Store",
    "Voter",
    "check_table",
    "profile_table",
    "quarantine",
    "read_table",
    "sample_rows",
    "share_of",
    "suggest_for_lake",
    "suggest_for_table",
    "suggest_from_sample",
    "validate_lake",
    "validate_table",
]
