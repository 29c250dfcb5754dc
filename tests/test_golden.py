"""Analyses on the small hand-built tables against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.plans import activity, balances, capacity, flows, nodes
from ledgerlens.streaming.balances import balances_of
from tests import fixtures


@pytest.fixture(scope="module")
def txns(spark):
    return fixtures.ledger(spark)


@pytest.fixture(scope="module")
def alloc(spark):
    return fixtures.nodes(spark), fixtures.regions(spark)


def by_customer(df, customer, col, order=("txn_date", "txn_id")):
    rows = df.where(df.customer_id == customer).orderBy(*order).collect()
    return [r[col] for r in rows]


def month_values(df, col, key="month_end", first=dt.date(2020, 1, 31), last=dt.date(2020, 4, 30)):
    return [r[col] for r in df.orderBy(key).collect() if first <= r[key] <= last]


def test_txn_type_totals(txns):
    got = {r.txn_type: (r.txn_count, r.total_amount) for r in activity.txn_type_totals(txns).collect()}
    assert got == {"deposit": (10, 1627), "purchase": (4, 225), "withdrawal": (3, 220), "fee": (1, 40)}


def test_mean_customer_totals(txns):
    (row,) = activity.mean_customer_totals(txns).collect()
    assert (row.txn_type, row.avg_txn_count, row.avg_total_amount) == ("deposit", 2.0, 325.4)
    assert activity.mean_customer_totals(txns, "refund").collect() == []


def test_monthly_active_customers(txns):
    rows = activity.monthly_active_customers(txns).collect()
    assert [(r.month_id, r.month_name, r.customer_count) for r in rows] == [(1, "January", 1)]


def test_sign_rules_differ_on_unknown_types(txns):
    def feb(df):
        return [r.net_flow for r in df.where("customer_id = 5").collect() if r.month_end == dt.date(2020, 2, 29)]

    assert feb(flows.month_end_net_flow(txns)) == [-40]
    assert feb(flows.month_end_net_flow_credit_default(txns)) == [40]
    strict = flows.monthly_net_flow(txns).where("customer_id = 5 AND year = 2020 AND month_name = 'February'")
    assert [r.net_flow for r in strict.collect()] == [0]


def test_net_flow_decline_share(txns):
    assert flows.net_flow_decline_share(txns).collect()[0].pct_customers == 40.0


def test_balance_growth_share(txns):
    assert flows.balance_growth_share(txns).collect()[0].pct_customers == "50.00"


def test_period_running_flow(txns):
    df = balances.period_running_flow(txns)
    assert by_customer(df, 1, "running_flow") == [-100, 300]
    assert by_customer(df, 4, "running_flow") == [200]
    assert df.count() == 3


def test_period_running_mean(txns):
    df = balances.period_running_mean(txns)
    assert by_customer(df, 1, "running_mean") == [-25.0]
    assert by_customer(df, 4, "running_mean") == [30.0, 5.0]
    assert by_customer(df, 6, "running_mean") == [7.0]


def test_running_balance_shares_the_day(txns):
    expected = [100, 250, 250, 150, 550, 525]
    assert by_customer(balances.running_balance(txns), 1, "balance") == expected
    assert by_customer(balances.balance_through_day(txns), 1, "balance") == expected


def test_balance_stats(txns):
    row = balances.balance_stats(txns).where("customer_id = 1").collect()[0]
    assert (row.min_balance, row.max_balance) == (100, 550)
    assert row.avg_balance == pytest.approx(1825 / 6)


def test_running_balance_per_txn(txns):
    assert by_customer(balances.running_balance_per_txn(txns), 1, "balance") == [100, 300, 250, 150, 550, 525]


def test_month_to_date_flow(txns):
    df = balances.month_to_date_flow(txns)
    assert by_customer(df, 1, "running_flow") == [100, 300, 250, -100, 300, -25]
    assert by_customer(df, 5, "running_flow") == [500, 0, 510]


def test_capacity_by_monthly_peak_order(txns):
    rows = capacity.capacity_by_monthly_peak(txns).collect()
    assert [(r.month_id, r.capacity) for r in rows] == [(1, 810), (3, 500), (2, 30), (4, 12)]


def test_capacity_by_mean_balance(txns):
    got = {r.month_id: r.capacity for r in capacity.capacity_by_mean_balance(txns).collect()}
    assert got == {1: 1377, 2: 425, 3: 647, 4: 654}


def test_balance_through_month(txns):
    df = balances.balance_through_month(txns)
    assert by_customer(df, 1, "balance") == [250, 250, 250, 550, 550, 525]
    assert by_customer(df, 5, "balance") == [510, 510, 510]


def test_lifetime_balance_and_stream_balance(txns):
    expected = {1: 525, 2: 80, 3: -150, 4: 210, 5: 510, 6: 7}
    life = balances.lifetime_balance(txns)
    assert {r.customer_id: r.balance for r in life.collect()} == expected
    streamed = {r.customer_id: (r.balance, r.capacity) for r in balances_of(txns).collect()}
    assert streamed == {c: (b, max(b, 0)) for c, b in expected.items()}


def test_closing_balances_carry_idle_months(txns):
    df = capacity.closing_balances(txns).where("customer_id = 1")
    assert month_values(df, "balance") == [250, 250, 550, 525]
    months = [r.month_end for r in df.orderBy("month_end").collect()]
    assert months[0] == dt.date(2020, 1, 31) and months[-1] == dt.date(2021, 1, 31)
    assert len(months) == 13


def test_next_month_balance(txns):
    df = capacity.next_month_balance(txns).where("customer_id = 1").orderBy("month_end")
    rows = df.collect()
    assert [r.next_balance for r in rows[:4]] == [250, 550, 525, 525]
    assert rows[-1].next_balance is None


def test_capacity_by_previous_close(txns):
    assert month_values(capacity.capacity_by_previous_close(txns), "capacity") == [0, 750, 830, 1330]


def test_capacity_by_trailing_mean(txns):
    got = month_values(capacity.capacity_by_trailing_mean(txns), "capacity")
    assert got == pytest.approx([720, 752.6667, 970, 1318.9], abs=1e-4)


def test_capacity_realtime(txns):
    assert month_values(capacity.capacity_realtime(txns), "capacity") == [850, 830, 1330, 1335]


def test_trailing_mean_balance_starts_at_first_row(txns):
    df = capacity.trailing_mean_balance(txns).where("customer_id = 6").orderBy("balance_date")
    rows = df.collect()
    assert rows[0].balance_date == dt.date(2020, 4, 30)
    assert rows[0].avg_balance == pytest.approx(7 / 30)
    assert rows[29].avg_balance == pytest.approx(7.0)


def test_monthly_customer_statement_idle_month(txns):
    df = capacity.monthly_customer_statement(txns).where("customer_id = 1").orderBy("month_end")
    feb = df.collect()[1]
    assert (feb.deposit_count, feb.purchase_count, feb.withdrawal_count, feb.net_flow) == (0, 0, 0, 0)
    assert feb.closing_balance == 250


# Node allocation -------------------------------------------------------------------------------


def test_distinct_node_count(alloc):
    assert nodes.distinct_node_count(alloc[0]).collect()[0].node_count == 5


def test_allocations_and_rank(alloc):
    rows = nodes.region_allocation_rank(*alloc).collect()
    got = {r.region_name: (r.allocation_count, r.allocation_rank) for r in rows}
    assert got == {"North": (7, 1), "South": (2, 2), "East": (2, 2), "West": (1, 3)}


def test_customers_by_region(alloc):
    got = {r.region_name: r.customer_count for r in nodes.customers_by_region(*alloc).collect()}
    assert got == {"North": 2, "South": 1, "East": 2, "West": 1}


def test_mean_allocation_days(alloc):
    assert nodes.mean_allocation_days(alloc[0]).collect()[0].avg_days == 7.0


def test_allocation_day_percentiles(alloc):
    got = {r.region_name: (r.p50, r.p80, r.p95) for r in nodes.allocation_day_percentiles(*alloc).collect()}
    assert got == {"North": (8, 10, None), "South": (None, None, None)}


def test_distinct_nodes_by_region(alloc):
    got = {r.region_name: r.node_count for r in nodes.distinct_nodes_by_region(*alloc).collect()}
    assert got == {"North": 3, "South": 2, "East": 1, "West": 1}


def test_mean_node_stay_days(alloc):
    assert nodes.mean_node_stay_days(alloc[0]).collect()[0].avg_days == pytest.approx(50 / 6)


def test_node_stay_day_percentiles(alloc):
    # North's closed stays last 7, 6, 8 and 10 days; South's single stay 0 days; region 9 is unknown.
    got = {r.region_name: (r.p50, r.p80, r.p95) for r in nodes.node_stay_day_percentiles(*alloc).collect()}
    assert got == {"North": (8, None, None), "South": (None, None, None)}


def test_node_stays_carry_region_and_node(alloc):
    stays = nodes.node_stays(alloc[0]).where("customer_id = 2").orderBy("first_start").collect()
    assert [(s.region_id, s.node_id, s.open) for s in stays] == [(1, 2, 0), (1, 1, 0), (1, 2, 1)]


def test_percentile_needs_twenty_values(spark):
    regions = fixtures.regions(spark)

    def p95(n):
        rows = [(i, 1, 1, "2020-01-01", (dt.date(2020, 1, 1) + dt.timedelta(days=i)).isoformat()) for i in range(1, n + 1)]
        return nodes.allocation_day_percentiles(fixtures.nodes(spark, rows), regions).collect()[0].p95

    assert p95(19) is None
    assert p95(20) == 20


# Edge cases ------------------------------------------------------------------------------------


def test_empty_tables(spark):
    empty_l = fixtures.ledger(spark, [])
    empty_n = fixtures.nodes(spark, [])
    regions = fixtures.regions(spark)
    assert nodes.distinct_node_count(empty_n).collect()[0].node_count == 0
    assert nodes.mean_allocation_days(empty_n).collect()[0].avg_days is None
    assert flows.net_flow_decline_share(empty_l).collect()[0].pct_customers is None
    assert flows.balance_growth_share(empty_l).collect()[0].pct_customers is None
    for f in (activity.txn_type_totals, balances.running_balance, capacity.capacity_by_monthly_peak,
              capacity.closing_balances, capacity.capacity_realtime, balances.balance_stats):
        assert f(empty_l).collect() == []
    assert nodes.allocations_by_region(empty_n, regions).collect() == []


def test_dirty_types_and_nulls(spark):
    # Made-up rows: odd spellings, an unknown type, NULL type, date and amount, a repeated row.
    rows = [
        (1, 1, "2020-01-01", " Deposit", 100),
        (2, 1, "2020-01-01", "purchase\t", 30),
        (3, 1, None, "deposit", 5),
        (4, 1, "2020-01-02", None, 7),
        (5, 1, "2020-01-03", "WITHDRAWAL", None),
        (6, 1, "2020-01-03", "interest", 9),
        (6, 1, "2020-01-03", "interest", 9),
    ]
    df = fixtures.ledger(spark, rows)
    totals = {r.txn_type: (r.txn_count, r.total_amount) for r in activity.txn_type_totals(df).collect()}
    assert totals == {"deposit": (2, 105), "purchase": (1, 30), None: (0, 7),
                      "withdrawal": (1, None), "interest": (2, 18)}
    bal = {r.txn_id: r.balance for r in balances.running_balance(df).collect()}
    # The undated row counts before every day and alone on itself.
    assert bal == {3: 5, 1: 75, 2: 75, 4: 75, 5: 75, 6: 75}
    flows_ = {r.month_end: r.net_flow for r in flows.month_end_net_flow(df).collect()}
    assert flows_ == {dt.date(2020, 1, 31): 100 - 30 - 7 - 18}
    credit = {r.month_end: r.net_flow for r in flows.month_end_net_flow_credit_default(df).collect()}
    assert credit == {dt.date(2020, 1, 31): 100 - 30 + 7 + 18, None: 5}


def test_properties_on_fixture(txns):
    per_txn = balances.running_balance_per_txn(txns)
    last = {}
    for r in per_txn.orderBy("txn_date", "txn_id").collect():
        last[r.customer_id] = r.balance
    life = {r.customer_id: r.balance for r in balances.lifetime_balance(txns).collect()}
    monthly = {}
    for r in flows.monthly_net_flow(txns).collect():
        monthly[r.customer_id] = monthly.get(r.customer_id, 0) + r.net_flow
    assert last == life == monthly


def test_overdraft_days(txns):
    df = capacity.overdraft_days(txns)
    c3 = {r.month_end: (r.overdraft_days, r.lowest_balance) for r in df.where("customer_id = 3").collect()}
    assert c3[dt.date(2020, 1, 31)] == (17, -100)
    assert c3[dt.date(2020, 2, 29)] == (29, -150)
    assert c3[dt.date(2021, 1, 31)] == (31, -150)
    c2 = {r.month_end: (r.overdraft_days, r.lowest_balance) for r in df.where("customer_id = 2").collect()}
    assert c2[dt.date(2020, 1, 31)] == (0, 0)
    assert sum(r.overdraft_days for r in df.where("customer_id = 1").collect()) == 0
