"""Physical plans stay in the JVM, avoid cartesian products and push filters into the scan."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from tests.conftest import data_dir

BATCH = [
    "txn_type_totals", "monthly_active_customers", "running_balance", "balance_stats",
    "running_balance_per_txn", "month_to_date_flow", "balance_through_month", "lifetime_balance",
    "capacity_by_monthly_peak", "capacity_by_mean_balance", "capacity_by_previous_close",
    "trailing_mean_balance", "capacity_by_trailing_mean", "capacity_realtime",
    "net_flow_decline_share", "balance_growth_share", "closing_balances", "next_month_balance",
    "monthly_customer_statement", "allocation_day_percentiles", "mean_node_stay_days",
    "customers_by_region", "period_running_flow", "customer_region_history",
    "node_occupancy_by_day", "node_stay_day_percentiles",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_cartesian(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_period_filter_reaches_the_scan(spark):
    text = plan(jobs.period_running_flow(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(txn_date), GreaterThanOrEqual(txn_date," in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(jobs.txn_type_totals(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<txn_type:string,txn_amount:bigint>" in text


def test_busy_customer_is_split_by_day(spark):
    # Per-row running values never use a window partitioned by the customer alone over rows.
    df = jobs.running_balance_per_txn(spark, data_dir("sf0.001"))
    text = plan(df)
    assert "hashpartitioning(customer_id#" in text
    assert "undated" in text and "day_key" in text


def test_occupancy_never_expands_intervals_per_customer(spark):
    # Allocations become start and end events; only the node calendar is generated day by day.
    text = plan(jobs.node_occupancy_by_day(spark, data_dir("sf0.001")))
    assert "inline(array(struct(day, start_date" in text
    assert text.count("sequence(") == 1


def test_trailing_means_are_expanded_after_sorting(spark):
    # Only the days with changes are sorted; the plan prints the last step first.
    text = plan(jobs.trailing_mean_balance(spark, data_dir("sf0.001")))
    assert text.index("sequence(") < text.index("Sort")


@pytest.mark.parametrize("name", ["capacity_by_trailing_mean", "overdraft_days", "capacity_by_monthly_peak", "capacity_by_monthly_peak_by_year", "mean_node_stay_days", "monthly_balance_stats_by_year"])
def test_windows_keep_their_partitions(spark, name):
    # Adaptive execution would merge them into one a core, which then grow with the table.
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "REPARTITION_BY_NUM" in text


@pytest.mark.parametrize("name", ["overdraft_days", "trailing_mean_balance"])
def test_customer_days_are_summed_in_their_own_partitions(spark, name):
    # An exchange that Spark adds for a sum follows a partial sum, which holds most rows of a file.
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    dealt = [line for line in text.splitlines() if "hashpartitioning(" in line]
    assert dealt and all("REPARTITION_BY_NUM" in line for line in dealt)
