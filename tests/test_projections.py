"""Interest and forecasts against plain day-by-day calculations."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict

import pytest

from ledgerlens import jobs
from ledgerlens.plans.capacity import closing_balances
from ledgerlens.plans.projections import capacity_forecast, capacity_with_interest
from tests.conftest import data_dir
from tests.fixtures import ledger, nodes

SIGN = {"deposit": 1, "purchase": -1, "withdrawal": -1}


def month_end(day):
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def by_day(rows, rate):
    """Month end to ``(interest, capacity)``, every customer followed through every day."""
    rows = [(c, d, SIGN.get((t or "").strip().lower(), 0) * (a or 0)) for _, c, d, t, a in rows if d]
    flows, values, interest, out = defaultdict(int), defaultdict(float), 0.0, {}
    for customer, day, amount in rows:
        flows[customer, day] += amount
    day, last = min(r[1] for r in rows), month_end(max(r[1] for r in rows))
    customers = {r[0] for r in rows}
    while day <= last:
        for c in customers:
            values[c] += flows.get((c, day), 0)
            if values[c] > 0:
                interest += values[c] * rate / 365
                values[c] += values[c] * rate / 365
        if day == month_end(day):
            out[day] = (interest, sum(max(v, 0) for v in values.values()))
            interest = 0.0
        day += dt.timedelta(1)
    return out


@pytest.mark.parametrize("rate", [0.06, 0.5, 0.0])
def test_interest_equals_a_daily_loop(spark, rate):
    small = ledger(spark).collect()
    given = spark.read.parquet(f"{data_dir('odd')}/customer_transactions.parquet")
    some = given.where("customer_id < 60").collect()
    for rows, table in [(small, ledger(spark)), (some, given.where("customer_id < 60"))]:
        want = by_day(map(tuple, rows), rate)
        found = {r.month_end: (r.interest, r.capacity) for r in capacity_with_interest(table, rate).collect()}
        assert found.keys() == want.keys()
        for month, pair in want.items():
            assert found[month] == pytest.approx(pair, rel=1e-9, abs=1e-6)


def test_interest_of_one_deposit(spark):
    txns = ledger(spark, [(1, 1, "2020-01-30", "deposit", 36500), (2, 1, "2020-02-01", "purchase", 40000)])
    january, february = sorted(map(tuple, capacity_with_interest(txns, 0.01).collect()))
    assert january == (dt.date(2020, 1, 31), pytest.approx(2.0000274), pytest.approx(36502.0000274))
    assert february == (dt.date(2020, 2, 29), 0.0, 0.0)


def test_without_interest_capacity_is_the_closing_balances(spark):
    txns = ledger(spark)
    closing = defaultdict(int)
    for r in closing_balances(txns).collect():
        closing[r.month_end] += max(r.balance, 0)
    assert {r.month_end: r.capacity for r in capacity_with_interest(txns, 0).collect()} == closing
    assert capacity_with_interest(txns.limit(0)).count() == 0


def test_forecast_continues_the_line(spark):
    held = nodes(spark, [(1, 1, 1, "2020-01-01", "9999-12-31"), (2, 1, 2, "2020-01-01", "9999-12-31"), (3, 2, None, "2020-01-01", "2020-02-28")])
    txns = ledger(
        spark,
        [
            (1, 1, "2020-01-02", "deposit", 100),
            (2, 1, "2020-02-02", "deposit", 10),
            (3, 1, "2020-03-02", "deposit", 10),
            (4, 2, "2020-01-02", "deposit", 70),  # stays level
            (5, 3, "2020-01-02", "deposit", 60),  # leaves the node: 60, 0, 0
        ],
    )
    found = {(r.region_id, r.node_id, r.month_end.month): r.capacity for r in capacity_forecast(txns, held).collect()}
    assert [found[1, 1, m] for m in (4, 5, 6)] == [130, 140, 150]
    assert [found[1, 2, m] for m in (4, 5, 6)] == [70, 70, 70]
    assert [found[2, None, m] for m in (4, 5, 6)] == [0, 0, 0]
    # Without a node at the end of February and March: 0, 60, 60.
    assert [found[None, None, m] for m in (4, 5, 6)] == [100, 130, 160]
    one_month = capacity_forecast(txns.where("txn_date < '2020-02-01'"), held, 1).collect()
    assert {(r.region_id, r.node_id): (r.month_end, r.capacity) for r in one_month} == {
        (1, 1): (dt.date(2020, 2, 29), 100), (1, 2): (dt.date(2020, 2, 29), 70), (2, None): (dt.date(2020, 2, 29), 60)
    }


def test_doubled_amounts_double_forecasts(spark):
    folder = data_dir("sf0.001")
    txns, held = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("customer_transactions", "customer_nodes"))
    single = {tuple(r)[:3]: r.capacity for r in jobs.capacity_forecast(spark, folder).collect()}
    double = {tuple(r)[:3]: r.capacity for r in capacity_forecast(txns.withColumn("txn_amount", txns.txn_amount * 2), held).collect()}
    assert double == {k: pytest.approx(2 * v) for k, v in single.items()}
