"""Queries that validate data against stored rules or rules fitted on its history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewright.functions.sql import is_one_of
from rulewright.operators.profiling.cells import (
    count_table_values,
    count_values,
    lake_cells,
)
from rulewright.operators.rules import checking
from rulewright.operators.rules.catalog import (
    filter_valid_text_rules,
    with_band_bounds,
    with_passed,
)
from rulewright.operators.rules.rolling import run_rolling_check
from rulewright.operators.rules.row_rules import RowRules
from rulewright.plans import backtests, validation
from rulewright.queries.dataset import SHIPMENT_TIMES, Dataset
from rulewright.sources.scratch import materialize_to_parquet
from rulewright.sources.store import Store
from rulewright.vocabulary import AGGREGATE_RULES, ROW_RULES

ORDER_RULES = (
    "min_in_range",
    "max_in_range",
    "avg_in_range",
    "values_are_not_empty",
    "values_are_unique",
)


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the shipments against all their rules, storing the report and sample violations."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "validate")
    shipments = dataset.table("shipments")
    rules = dataset.shipment_rules()
    return validation.validate_table(
        shipments, rules, store, order_by=["shipment_id"]
    ).drop("problem")


def validate_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every lake table against the rule catalog and store the report."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "validate-lake")
    return validation.validate_lake(
        dataset.table("lake_cells"), dataset.lake_rules(), store
    ).drop("problem")


def backfill_daily_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day's shipments independently and return the validation history."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "history")
    return validation.backfill_validation(
        dataset.shipments_by_day(), dataset.shipment_rules(), "load_day", store
    )


def export_rule_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the shipment rules as SQL, run the statements and return them with their results."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "rule-sql")
    return validation.export_and_run_sql(
        dataset.table("shipments"), "shipments", dataset.shipment_rules(), store
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the shipments into clean and quarantined rows, and return the latter with the rules they violate."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "quarantine")
    _, quarantined = validation.quarantine(
        dataset.table("shipments"), dataset.shipment_rules(), store
    )
    row_counts = quarantined.groupBy("shipment_id", "rule_ids").agg(
        F.count("*").alias("copies")
    )
    return row_counts.select("shipment_id", "copies", "rule_ids")


def violation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten violating shipments with the lowest IDs for each row rule."""
    dataset = Dataset(spark, data_dir)
    shipments = dataset.table("shipments")
    return RowRules(dataset.shipment_rules(), shipments.schema).samples(
        shipments, order_by=["shipment_id"]
    )


def violations_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid row count and the most frequently violated rule for each sender account."""
    dataset = Dataset(spark, data_dir)
    shipments = dataset.table("shipments")
    return RowRules(dataset.shipment_rules(), shipments.schema).offenders(
        shipments, by=["account_id"]
    )


def violation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of violating lake cells for each row rule and load date."""
    dataset = Dataset(spark, data_dir)
    cells = lake_cells(dataset.table("lake_cells"), by=["load_date"])
    rules = filter_valid_text_rules(
        dataset.lake_rules().filter(is_one_of("rule_type", ROW_RULES))
    )
    rates = checking.count_violations(
        materialize_to_parquet(checking.count_values_for_rules(cells, rules)), rules
    )
    return rates.select(
        "rule_id", "load_date", "row_count", "violation_count", "error_rate"
    )


def violation_samples_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent violating values for each lake row rule."""
    dataset = Dataset(spark, data_dir)
    return checking.get_top_violating_values(
        materialize_to_parquet(count_values(dataset.lake_cells())),
        filter_valid_text_rules(dataset.lake_rules()),
    )


def aggregate_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual values for every stored mean, sum, median and standard deviation rule."""
    dataset = Dataset(spark, data_dir)
    rules = dataset.table("rule_catalog").filter(
        is_one_of("rule_type", AGGREGATE_RULES)
    )
    counts = materialize_to_parquet(
        checking.count_values_for_rules(dataset.all_cells(), rules)
    )
    results = checking.check_counts(counts, rules, rule_types=set(AGGREGATE_RULES))
    return with_band_bounds(results.filter("problem IS NULL")).selectExpr(
        "rule_id",
        "rule_type AS check_type",
        "rho_num AS expected_value",
        "actual_value",
        "lower_bound",
        "upper_bound",
        "error_rate",
    )


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duplicate rate of every `lineitem` column. A column that passes is a candidate key."""
    counts = count_table_values(Dataset(spark, data_dir).table("lineitem"))
    return with_passed(checking.compute_duplicate_rates(counts))


def duplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent duplicate values for each uniqueness rule in the catalog."""
    dataset = Dataset(spark, data_dir)
    rules = dataset.table("rule_catalog").filter("rule_type = 'values_are_unique'")
    return checking.repeated_values(
        checking.count_values_for_rules(dataset.all_cells(), rules), rules
    )


def orders_fit_then_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rules on orders placed before 2000 and validate the remaining orders against them."""
    orders = Dataset(spark, data_dir).table("orders")
    is_before_cutoff = F.expr("o_orderdate < DATE '2000-01-01'")
    results = backtests.fit_then_check(
        orders.filter(is_before_cutoff),
        orders.filter(~is_before_cutoff),
        Store.scratch(spark, "orders"),
        ORDER_RULES,
    )
    return results.select(
        "column_name",
        "rule_type",
        "rho_num",
        "rho_text",
        "actual_value",
        "error_rate",
        "passed",
    )


def suggest_then_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend rules from the earlier shipments and validate the later shipments against them."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "suggest-validate")
    results = backtests.suggest_then_validate(
        *dataset.early_and_later_shipments(), "shipments", dataset.model(), store
    )
    return results.select(
        "column_name", "rule_type", "confidence", "error_rate", "passed"
    )


def backtest_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest all rule types by fitting on each lake column's earlier cells and validating its later cells."""
    cells = Dataset(spark, data_dir).lake_cells_by_period()
    return backtests.backtest(cells, "is_later", Store.scratch(spark, "backtest"))


def rolling_refit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day's shipments against the bounds, mean and standard deviation of the previous seven days."""
    shipments = Dataset(spark, data_dir).shipments_by_day().drop(*SHIPMENT_TIMES)
    return with_passed(run_rolling_check(shipments, "load_day", shipments.columns))


def large_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts, codes and contacts in later shipments that do not appear in any earlier shipment."""
    columns = (
        "account_id",
        "status",
        "zone_code",
        "postal_code",
        "contact_email",
        "recipient",
    )
    earlier_shipments, later_shipments = Dataset(
        spark, data_dir
    ).early_and_later_shipments()
    return backtests.find_unseen_values(
        earlier_shipments, later_shipments, columns, Store.scratch(spark, "unseen")
    )
