"""Reported balances, deliveries, node capacity and level changes worked out by hand."""

from __future__ import annotations

import datetime as dt

from ledgerlens.plans.capacity import capacity_by_node
from ledgerlens.plans.deliveries import delivery_effect_by_month
from ledgerlens.plans.level_changes import flow_level_change
from ledgerlens.plans.reported import balances_as_reported
from ledgerlens.sources.schemas import FEED_SCHEMA
from tests.fixtures import ledger, nodes

D = dt.date
JAN, FEB, MAR = D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31)


def feed(spark, rows):
    return spark.createDataFrame([(i, c, D.fromisoformat(d), t, a, dt.datetime.fromisoformat(at)) for i, c, d, t, a, at in rows], FEED_SCHEMA)


LEDGER = [(1, 1, "2020-01-10", "deposit", 100), (1, 1, "2020-01-10", "deposit", 100), (2, 1, "2020-03-05", "purchase", 30), (3, 2, "2020-02-01", "deposit", 8)]
FEED = [
    (1, 1, "2020-01-10", "deposit", 150, "2020-02-29T23:59:59+00:00"),  # corrected just in time for February
    (1, 1, "2020-01-10", "deposit", 150, "2020-05-01T00:00:00+00:00"),  # delivered again
    (4, 1, "2020-01-20", "deposit", 7, "2020-03-01T00:00:00+00:00"),  # new, too late for February
    (5, 2, "2020-03-02", "purchase", 3, "2020-04-02T00:00:00+00:00"),  # after the last month
    (3, 1, "2020-02-01", "deposit", 8, "2020-03-09T00:00:00+00:00"),  # moved to another customer
]


def test_balances_as_reported(spark):
    found = balances_as_reported(ledger(spark, LEDGER), feed(spark, FEED)).collect()
    assert sorted(map(tuple, found)) == [
        (1, JAN, 100, 157),
        (1, FEB, 150, 165),
        (1, MAR, 135, 135),
        (2, FEB, 8, 0),
        (2, MAR, 0, -3),
    ]
    alone = balances_as_reported(ledger(spark, LEDGER), feed(spark, [])).collect()
    assert sorted(map(tuple, alone)) == [(1, JAN, 100, 100), (1, FEB, 100, 100), (1, MAR, 70, 70), (2, FEB, 8, 8), (2, MAR, 8, 8)]


def test_delivery_effects(spark):
    found = delivery_effect_by_month(ledger(spark, LEDGER), feed(spark, FEED)).collect()
    assert sorted(map(tuple, found)) == [
        (JAN, 1, 1, 1, 7, 50),  # one new and late, one corrected; its redelivery changes nothing
        (FEB, 0, 0, 1, 0, 0),  # a new owner, the same amount
        (MAR, 1, 1, 0, -3, 0),
    ]


def test_capacity_follows_customers_to_other_nodes(spark):
    held = nodes(
        spark,
        [
            (1, 1, 1, "2020-01-01", "2020-02-28"),
            (1, 1, 2, "2020-02-29", "9999-12-31"),  # moved on the last day of February
            (2, 1, 1, "2020-01-01", "2020-12-31"),
            (2, 1, 1, "2020-02-01", "2020-03-01"),  # overlaps on the same node
            (2, 2, 5, "2020-03-31", "2020-03-31"),  # held twice on one day
        ],
    )
    txns = ledger(spark, [(1, 1, "2020-01-01", "deposit", 10), (2, 2, "2020-02-01", "deposit", 5), (3, 3, "2020-03-01", "deposit", 4), (4, 3, "2020-03-02", "purchase", 9)])
    found = {tuple(r)[:3]: r.capacity for r in capacity_by_node(txns, held).collect()}
    assert found == {
        (JAN, 1, 1): 10,
        (FEB, 1, 1): 5,
        (FEB, 1, 2): 10,
        (MAR, 1, 1): 5,
        (MAR, 1, 2): 10,
        (MAR, 2, 5): 5,
        (MAR, None, None): 0,
    }


def test_level_changes(spark):
    flows = {
        1: [100, 100, 100, 20, 20, 20, 20],  # a step
        2: [50] * 7,  # level
        3: [0, 0, 0, 0, 0, 0, 90],  # a step too close to the end
        4: [10, -10, 10, -10, 10, -10, 10],  # no level
        5: [5, 5, 5, -5, -5, -5],
    }
    rows, last = [], 7
    for customer, months in flows.items():
        first = last - len(months) + 1
        rows += [(len(rows) + i, customer, f"2020-{first + i:02}-15", "deposit" if flow >= 0 else "purchase", abs(flow)) for i, flow in enumerate(months)]
    want = [(1, D(2020, 4, 30), 100.0, 20.0), (5, D(2020, 5, 31), 5.0, -5.0)]
    assert sorted(map(tuple, flow_level_change(ledger(spark, rows)).collect())) == want
    doubled = [(*r[:4], 10**9 * r[4]) for r in rows]
    assert [tuple(r)[:2] for r in flow_level_change(ledger(spark, doubled)).orderBy("customer_id").collect()] == [w[:2] for w in want]
