"""One job per analysis: ``job(spark, source) -> DataFrame`` over a folder of Parquet tables.

``source`` is a folder holding ``regions.parquet``, ``customer_nodes.parquet``,
``customer_transactions.parquet`` and ``txn_feed.parquet`` (for example the output folder of
the ingest jobs). Each job scans only the tables it needs, under their declared schemas, and
returns a lazy DataFrame; nothing is collected. Jobs whose purpose is to write a table (ingest,
merge) or to run a stream write under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import activity, balances, capacity, deliveries, double_bookings, flows, level_changes, loyalty, nodes, projections, regions, reported, spending
from ledgerlens.sources import audit, ingest, repair
from ledgerlens.sources.tables import scan_feed, scan_nodes, scan_regions, scan_transactions
from ledgerlens.streaming import balances as stream


def _ledger(spark: SparkSession, source: str) -> DataFrame:
    return scan_transactions(spark, source)


def _nodes(spark: SparkSession, source: str) -> DataFrame:
    return scan_nodes(spark, source)


def _both(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    return scan_nodes(spark, source), scan_regions(spark, source)


# Ingest and merge ---------------------------------------------------------------------------

def ingest_transactions(spark: SparkSession, source: str) -> DataFrame:
    return ingest.ingest_transactions(spark, source)


def ingest_allocations(spark: SparkSession, source: str) -> DataFrame:
    return ingest.ingest_allocations(spark, source)


def ingest_regions(spark: SparkSession, source: str) -> DataFrame:
    return ingest.ingest_regions(spark, source)


def ingest_feed(spark: SparkSession, source: str) -> DataFrame:
    return ingest.ingest_feed(spark, source)


def merge_feed_into_ledger(spark: SparkSession, source: str) -> DataFrame:
    return ingest.merge_feed_into_ledger(spark, source)


def audit_source_tables(spark: SparkSession, source: str) -> DataFrame:
    return audit.audit_source_tables(spark, source)


def repair_allocation_history(spark: SparkSession, source: str) -> DataFrame:
    return repair.repair_allocation_history(spark, source)


# Node allocation ----------------------------------------------------------------------------

def distinct_node_count(spark: SparkSession, source: str) -> DataFrame:
    return nodes.distinct_node_count(_nodes(spark, source))


def allocations_by_region(spark: SparkSession, source: str) -> DataFrame:
    return nodes.allocations_by_region(*_both(spark, source))


def region_allocation_rank(spark: SparkSession, source: str) -> DataFrame:
    return nodes.region_allocation_rank(*_both(spark, source))


def customers_by_region(spark: SparkSession, source: str) -> DataFrame:
    return nodes.customers_by_region(*_both(spark, source))


def approx_customers_by_region(spark: SparkSession, source: str) -> DataFrame:
    return nodes.approx_customers_by_region(*_both(spark, source))


def mean_allocation_days(spark: SparkSession, source: str) -> DataFrame:
    return nodes.mean_allocation_days(_nodes(spark, source))


def allocation_day_percentiles(spark: SparkSession, source: str) -> DataFrame:
    return nodes.allocation_day_percentiles(*_both(spark, source))


def approx_allocation_day_percentiles(spark: SparkSession, source: str) -> DataFrame:
    return nodes.approx_allocation_day_percentiles(*_both(spark, source))


def customer_node_counts(spark: SparkSession, source: str) -> DataFrame:
    return nodes.customer_node_counts(_nodes(spark, source))


def distinct_nodes_by_region(spark: SparkSession, source: str) -> DataFrame:
    return nodes.distinct_nodes_by_region(*_both(spark, source))


def mean_node_stay_days(spark: SparkSession, source: str) -> DataFrame:
    return nodes.mean_node_stay_days(_nodes(spark, source))


def node_stay_day_percentiles(spark: SparkSession, source: str) -> DataFrame:
    return nodes.node_stay_day_percentiles(*_both(spark, source))


def customer_region_history(spark: SparkSession, source: str) -> DataFrame:
    return nodes.customer_region_history(*_both(spark, source))


def node_occupancy_by_day(spark: SparkSession, source: str) -> DataFrame:
    return nodes.node_occupancy_by_day(_nodes(spark, source))


# Activity -----------------------------------------------------------------------------------

def txn_type_totals(spark: SparkSession, source: str) -> DataFrame:
    return activity.txn_type_totals(_ledger(spark, source))


def mean_customer_totals(spark: SparkSession, source: str) -> DataFrame:
    return activity.mean_customer_totals(_ledger(spark, source))


def customer_type_totals(spark: SparkSession, source: str) -> DataFrame:
    return activity.customer_type_totals(_ledger(spark, source))


def customer_type_counts(spark: SparkSession, source: str) -> DataFrame:
    return activity.customer_type_counts(_ledger(spark, source))


def monthly_type_counts(spark: SparkSession, source: str) -> DataFrame:
    return activity.monthly_type_counts(_ledger(spark, source))


def monthly_type_counts_by_year(spark: SparkSession, source: str) -> DataFrame:
    return activity.monthly_type_counts(_ledger(spark, source), by_year=True)


def monthly_active_customers(spark: SparkSession, source: str) -> DataFrame:
    return activity.monthly_active_customers(_ledger(spark, source))


def monthly_active_customers_by_year(spark: SparkSession, source: str) -> DataFrame:
    return activity.monthly_active_customers(_ledger(spark, source), by_year=True)


def observed_months(spark: SparkSession, source: str) -> DataFrame:
    return activity.observed_months(_ledger(spark, source))


def observed_days(spark: SparkSession, source: str) -> DataFrame:
    return activity.observed_days(_ledger(spark, source))


# Flows --------------------------------------------------------------------------------------

def month_end_net_flow(spark: SparkSession, source: str) -> DataFrame:
    return flows.month_end_net_flow(_ledger(spark, source))


def month_end_net_flow_labelled(spark: SparkSession, source: str) -> DataFrame:
    return flows.month_end_net_flow_labelled(_ledger(spark, source))


def month_end_net_flow_credit_default(spark: SparkSession, source: str) -> DataFrame:
    return flows.month_end_net_flow_credit_default(_ledger(spark, source))


def monthly_net_flow(spark: SparkSession, source: str) -> DataFrame:
    return flows.monthly_net_flow(_ledger(spark, source))


def net_flow_decline_share(spark: SparkSession, source: str) -> DataFrame:
    return flows.net_flow_decline_share(_ledger(spark, source))


def balance_growth_share(spark: SparkSession, source: str) -> DataFrame:
    return flows.balance_growth_share(_ledger(spark, source))


# Balances -----------------------------------------------------------------------------------

def period_running_flow(spark: SparkSession, source: str) -> DataFrame:
    return balances.period_running_flow(_ledger(spark, source))


def period_running_mean(spark: SparkSession, source: str) -> DataFrame:
    return balances.period_running_mean(_ledger(spark, source))


def running_balance(spark: SparkSession, source: str) -> DataFrame:
    return balances.running_balance(_ledger(spark, source))


def balance_through_day(spark: SparkSession, source: str) -> DataFrame:
    return balances.balance_through_day(_ledger(spark, source))


def balance_through_month(spark: SparkSession, source: str) -> DataFrame:
    return balances.balance_through_month(_ledger(spark, source))


def balance_through_month_by_year(spark: SparkSession, source: str) -> DataFrame:
    return balances.balance_through_month(_ledger(spark, source), by_year=True)


def lifetime_balance(spark: SparkSession, source: str) -> DataFrame:
    return balances.lifetime_balance(_ledger(spark, source))


def balance_stats(spark: SparkSession, source: str) -> DataFrame:
    return balances.balance_stats(_ledger(spark, source))


def monthly_balance_stats(spark: SparkSession, source: str) -> DataFrame:
    return balances.monthly_balance_stats(_ledger(spark, source))


def monthly_balance_stats_by_year(spark: SparkSession, source: str) -> DataFrame:
    return balances.monthly_balance_stats(_ledger(spark, source), by_year=True)


def running_balance_per_txn(spark: SparkSession, source: str) -> DataFrame:
    return balances.running_balance_per_txn(_ledger(spark, source))


def running_mean_per_txn(spark: SparkSession, source: str) -> DataFrame:
    return balances.running_mean_per_txn(_ledger(spark, source))


def month_to_date_flow(spark: SparkSession, source: str) -> DataFrame:
    return balances.month_to_date_flow(_ledger(spark, source))


def month_to_date_flow_by_year(spark: SparkSession, source: str) -> DataFrame:
    return balances.month_to_date_flow(_ledger(spark, source), by_year=True)


# Capacity and calendars ---------------------------------------------------------------------

def capacity_by_monthly_peak(spark: SparkSession, source: str) -> DataFrame:
    return capacity.capacity_by_monthly_peak(_ledger(spark, source))


def capacity_by_monthly_peak_by_year(spark: SparkSession, source: str) -> DataFrame:
    return capacity.capacity_by_monthly_peak(_ledger(spark, source), by_year=True)


def capacity_by_mean_balance(spark: SparkSession, source: str) -> DataFrame:
    return capacity.capacity_by_mean_balance(_ledger(spark, source))


def capacity_by_mean_balance_by_year(spark: SparkSession, source: str) -> DataFrame:
    return capacity.capacity_by_mean_balance(_ledger(spark, source), by_year=True)


def capacity_by_previous_close(spark: SparkSession, source: str) -> DataFrame:
    return capacity.capacity_by_previous_close(_ledger(spark, source))


def trailing_mean_balance(spark: SparkSession, source: str) -> DataFrame:
    return capacity.trailing_mean_balance(_ledger(spark, source))


def capacity_by_trailing_mean(spark: SparkSession, source: str) -> DataFrame:
    return capacity.capacity_by_trailing_mean(_ledger(spark, source))


def capacity_realtime(spark: SparkSession, source: str) -> DataFrame:
    return capacity.capacity_realtime(_ledger(spark, source))


def closing_balances(spark: SparkSession, source: str) -> DataFrame:
    return capacity.closing_balances(_ledger(spark, source))


def next_month_balance(spark: SparkSession, source: str) -> DataFrame:
    return capacity.next_month_balance(_ledger(spark, source))


def monthly_customer_statement(spark: SparkSession, source: str) -> DataFrame:
    return capacity.monthly_customer_statement(_ledger(spark, source))


def overdraft_days(spark: SparkSession, source: str) -> DataFrame:
    return capacity.overdraft_days(_ledger(spark, source))


def capacity_by_node(spark: SparkSession, source: str) -> DataFrame:
    return capacity.capacity_by_node(_ledger(spark, source), _nodes(spark, source))


def delivery_effect_by_month(spark: SparkSession, source: str) -> DataFrame:
    return deliveries.delivery_effect_by_month(_ledger(spark, source), scan_feed(spark, source))


def activity_by_region(spark: SparkSession, source: str) -> DataFrame:
    return regions.activity_by_region(_ledger(spark, source), *_both(spark, source))


def capacity_with_interest(spark: SparkSession, source: str) -> DataFrame:
    return projections.capacity_with_interest(_ledger(spark, source))


def capacity_forecast(spark: SparkSession, source: str) -> DataFrame:
    return projections.capacity_forecast(_ledger(spark, source), _nodes(spark, source))


def customer_retention(spark: SparkSession, source: str) -> DataFrame:
    return loyalty.customer_retention(_ledger(spark, source))


def inactivity_risk(spark: SparkSession, source: str) -> DataFrame:
    return loyalty.inactivity_risk(_ledger(spark, source))


def possible_double_bookings(spark: SparkSession, source: str) -> DataFrame:
    return double_bookings.possible_double_bookings(_ledger(spark, source))


def unusual_spending(spark: SparkSession, source: str) -> DataFrame:
    return spending.unusual_spending(_ledger(spark, source))


def flow_level_change(spark: SparkSession, source: str) -> DataFrame:
    return level_changes.flow_level_change(_ledger(spark, source))


def balances_as_reported(spark: SparkSession, source: str) -> DataFrame:
    return reported.balances_as_reported(_ledger(spark, source), scan_feed(spark, source))


# Streaming ----------------------------------------------------------------------------------

def streaming_balances(spark: SparkSession, source: str) -> DataFrame:
    return stream.streaming_balances_job(spark, source)


def live_balances(spark: SparkSession, source: str) -> DataFrame:
    return stream.live_balances_job(spark, source)
