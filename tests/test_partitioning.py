"""Results do not depend on how the input rows are partitioned or ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import balances, capacity, flows, nodes
from ledgerlens.sources.tables import scan_nodes, scan_regions, scan_transactions
from tests.compare import frames_match, spark_frame
from tests.conftest import data_dir

LEDGER_ANALYSES = [
    balances.running_balance_per_txn,
    balances.month_to_date_flow,
    balances.balance_stats,
    capacity.capacity_by_mean_balance,
    capacity.capacity_realtime,
    capacity.closing_balances,
    flows.balance_growth_share,
    flows.net_flow_decline_share,
]


@pytest.fixture(scope="module")
def ledgers(spark):
    base = scan_transactions(spark, data_dir("odd"))
    shuffled = base.repartition(11, "txn_date").orderBy(F.rand(3)).repartition(5)
    return base, shuffled


@pytest.mark.parametrize("analysis", LEDGER_ANALYSES, ids=lambda f: f.__name__)
def test_ledger_analyses_ignore_partitioning(ledgers, analysis):
    base, shuffled = ledgers
    frames_match(spark_frame(analysis(shuffled)), spark_frame(analysis(base)))


def test_node_analyses_ignore_partitioning(spark):
    src = data_dir("odd")
    n, r = scan_nodes(spark, src), scan_regions(spark, src)
    shuffled = n.orderBy(F.rand(9)).repartition(7)
    for f in (nodes.mean_node_stay_days, nodes.distinct_node_count, nodes.node_occupancy_by_day):
        frames_match(spark_frame(f(shuffled)), spark_frame(f(n)))
    with_regions = (
        nodes.allocation_day_percentiles,
        nodes.customer_region_history,
        nodes.node_stay_day_percentiles,
    )
    for f in with_regions:
        frames_match(spark_frame(f(shuffled, r)), spark_frame(f(n, r)))
