"""Regional business, retention, inactivity and double bookings on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens import jobs
from ledgerlens.plans.double_bookings import possible_double_bookings
from ledgerlens.plans.loyalty import customer_retention, inactivity_risk
from ledgerlens.plans.regions import activity_by_region, region_stays
from tests.conftest import data_dir
from tests.fixtures import ledger, nodes, regions

D = dt.date


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_business_follows_customers_between_regions(spark):
    held = nodes(
        spark,
        [
            (1, 1, 1, "2020-01-01", "2020-01-10"),
            (1, 1, 2, "2020-01-05", "2020-01-15"),  # overlaps in the same region
            (1, 2, 1, "2020-01-15", "9999-12-31"),  # both regions hold the customer on the 15th
            (2, None, 1, "2020-01-01", "2020-01-31"),
            (3, 1, 1, None, "2020-01-31"),
            (4, 9, 1, "2020-01-01", "9999-12-31"),
        ],
    )
    txns = ledger(
        spark,
        [
            (1, 1, "2020-01-07", " Deposit", 10),
            (2, 1, "2020-01-15", "purchase", 4),
            (2, 1, "2020-01-15", "purchase", 4),
            (3, 1, "2020-02-01", "fee", 9),
            (4, 2, "2020-01-31", "withdrawal", 5),
            (5, 2, "2020-01-31", "deposit", None),
            (6, 3, "2020-01-02", "deposit", 7),
            (7, 4, "2020-01-02", "deposit", 1),
            (8, 1, None, "deposit", 100),
        ],
    )
    jan, feb = D(2020, 1, 31), D(2020, 2, 29)
    assert rows(activity_by_region(txns, held, regions(spark))) == sorted(
        [
            (jan, 1, "North", 1, 10, 8, 0),
            (jan, 2, "South", 1, 0, 8, 0),
            (jan, None, None, 2, 7, 0, 5),
            (jan, 9, None, 1, 1, 0, 0),
            (feb, 2, "South", 1, 0, 0, 0),
        ],
        key=repr,
    )
    assert activity_by_region(txns.limit(0), held, regions(spark)).count() == 0
    assert (1, 1, D(2020, 1, 1), D(2020, 1, 15)) in rows(region_stays(held))


def test_retention_counts_idle_months(spark):
    txns = ledger(
        spark,
        [
            (1, 1, "2020-01-05", "deposit", 1),
            (2, 1, "2020-03-05", "fee", None),
            (3, 2, "2020-01-31", "deposit", 1),
            (4, 3, "2020-03-01", "deposit", 1),
            (5, 3, None, "deposit", 1),
            (6, 4, None, "deposit", 1),
        ],
    )
    jan, feb, mar = D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31)
    want = [(jan, jan, 2, 2, 1.0), (jan, feb, 2, 0, 0.0), (jan, mar, 2, 1, 0.5), (mar, mar, 1, 1, 1.0)]
    assert rows(customer_retention(txns)) == sorted(want, key=repr)
    assert rows(customer_retention(txns.union(txns))) == sorted(want, key=repr)


@pytest.fixture(scope="module")
def outcomes(spark):
    """Risk and whether the customer was inactive, for the ledger's last month."""
    folder = data_dir("sf0.1")
    txns = spark.read.parquet(f"{folder}/customer_transactions.parquet")
    active = {r[0] for r in txns.where("txn_date >= '2021-03-01'").select("customer_id").distinct().collect()}
    known = {r[0] for r in txns.where("txn_date < '2021-03-01'").select("customer_id").distinct().collect()}
    risks = {r.customer_id: r.risk for r in jobs.inactivity_risk(spark, folder).collect()}
    assert risks.keys() == known
    return [(risk, customer not in active) for customer, risk in risks.items()]


def test_inactivity_risks_rank_and_level(outcomes):
    lost, kept = ([risk for risk, inactive in outcomes if inactive == side] for side in (True, False))
    assert len(kept) >= 20
    below = sum((a > b) + 0.5 * (a == b) for a in lost for b in kept)
    assert below / (len(lost) * len(kept)) >= 0.85
    assert abs(sum(r for r, _ in outcomes) / len(outcomes) - len(lost) / len(outcomes)) <= 0.1


def test_inactivity_risk_uses_earlier_months_only(spark):
    txns = spark.read.parquet(f"{data_dir('sf0.001')}/customer_transactions.parquet")
    month = D(2020, 9, 15)
    before = rows(inactivity_risk(txns.where("txn_date < '2020-09-01'"), month))
    assert rows(inactivity_risk(txns, month)) == before
    assert all(0 <= risk <= 1 for _, risk in before)
    assert inactivity_risk(txns, D(2021, 4, 1)).count() == txns.dropna(subset=["txn_date"]).select("customer_id").distinct().count()
    assert rows(inactivity_risk(ledger(spark), D(2020, 2, 1))) == [(c, 0.5) for c in (1, 2, 3, 5)]
    assert inactivity_risk(txns.limit(0)).count() == 0


@pytest.mark.parametrize("chunk_ids", [1, 3, 1 << 20])
def test_double_bookings(spark, chunk_ids):
    txns = ledger(
        spark,
        [
            (1, 1, "2020-01-01", "deposit", 5),
            (1, 1, "2020-01-01", "deposit", 5),  # a copy, not a booking
            (4, 1, "2020-01-01", "Deposit ", 5),
            (3, 1, "2020-01-01", "deposit", 5),
            (2, 1, "2020-01-04", "deposit", 5),
            (5, 1, "2020-01-08", "deposit", 5),  # four days later
            (6, 2, "2020-01-01", "deposit", 5),
            (7, 1, "2020-01-01", "purchase", 5),
            (8, 1, None, "deposit", 5),
            (9, 1, "2020-01-01", None, 5),
            (10, 1, "2020-01-01", None, 5),
        ],
    )
    found = possible_double_bookings(txns, chunk_ids=chunk_ids).select("txn_id", "earlier_txn_id")
    assert rows(found) == [(2, 4), (3, 1), (4, 3)]
