"""Counts, flows and balances per type, month and calendar month against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.plans import activity, balances, capacity, flows, nodes
from tests import fixtures


@pytest.fixture(scope="module")
def txns(spark):
    """The small ledger with an undated deposit of 1 for customer 5, who has rows in two years."""
    return fixtures.ledger(spark, [*fixtures.LEDGER_ROWS, (19, 5, None, "deposit", 1)])


def of_customer(df, customer, keys, *values):
    """``{keys: values}`` of one customer's rows; single keys and values stand alone."""

    def pick(row, columns):
        return row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)

    rows = df.where(df.customer_id == customer).collect()
    found = {pick(r, keys): pick(r, values) for r in rows}
    assert len(found) == len(rows)
    return found


def test_customer_type_totals(txns):
    df = activity.customer_type_totals(txns)
    assert of_customer(df, 1, ["txn_type"], "txn_count", "total_amount") == {"deposit": (3, 700), "purchase": (2, 75), "withdrawal": (1, 100)}
    assert of_customer(df, 5, ["txn_type"], "txn_count", "total_amount") == {"deposit": (3, 511), "fee": (1, 40)}
    assert df.count() == 11


COUNTS = ("deposit_count", "purchase_count", "withdrawal_count")


def test_customer_type_counts(txns):
    df = activity.customer_type_counts(txns)
    assert of_customer(df, 1, ["txn_type"], *COUNTS) == {"deposit": (3, 0, 0), "purchase": (0, 2, 0), "withdrawal": (0, 0, 1)}
    assert of_customer(df, 5, ["txn_type"], *COUNTS) == {"deposit": (3, 0, 0), "fee": (0, 0, 0)}


def test_monthly_type_counts(txns):
    df = activity.monthly_type_counts(txns)
    assert of_customer(df, 1, ["month_id", "month_name"], *COUNTS) == {
        (1, "January"): (2, 1, 0), (3, "March"): (1, 0, 1), (4, "April"): (0, 1, 0)
    }
    assert of_customer(df, 5, ["month_id", "month_name"], *COUNTS) == {
        (1, "January"): (2, 0, 0), (2, "February"): (0, 0, 0), (None, None): (1, 0, 0)
    }


def test_monthly_type_counts_by_year(txns):
    df = activity.monthly_type_counts(txns, by_year=True)
    assert of_customer(df, 5, ["year", "month_id", "month_name"], *COUNTS) == {
        (2020, 1, "January"): (1, 0, 0),
        (2020, 2, "February"): (0, 0, 0),
        (2021, 1, "January"): (1, 0, 0),
        (None, None, None): (1, 0, 0),
    }


def test_monthly_active_customers_by_year(spark):
    # With a purchase in January 2021, customer 5 is active only if both Januaries are merged.
    df = fixtures.ledger(spark, [*fixtures.LEDGER_ROWS, (19, 5, "2021-01-09", "purchase", 1)])
    merged = activity.monthly_active_customers(df).collect()
    assert [tuple(r) for r in merged] == [(1, "January", 2)]
    apart = activity.monthly_active_customers(df, by_year=True).collect()
    assert [tuple(r) for r in apart] == [(2020, 1, "January", 1)]


def test_observed_months_and_days(txns):
    months = {(r.year, r.month_id, r.month_name) for r in activity.observed_months(txns).collect()}
    assert months == {
        (2020, 1, "January"), (2020, 2, "February"), (2020, 3, "March"), (2020, 4, "April"), (2021, 1, "January"), (None, None, None)
    }
    days = [r.day for r in activity.observed_days(txns).collect()]
    assert days == [31, 30, 29, 20, 15, 10, 5, 4, 3, 2, 1, None]


def test_month_end_net_flow_labelled(txns):
    df = flows.month_end_net_flow_labelled(txns)
    assert of_customer(df, 5, ["month_end"], "month_id", "month_name", "net_flow") == {
        dt.date(2020, 1, 31): (1, "January", 500),
        dt.date(2020, 2, 29): (2, "February", -40),
        dt.date(2021, 1, 31): (1, "January", 10),
    }


def test_running_mean_per_txn(txns):
    df = balances.running_mean_per_txn(txns)
    means = of_customer(df, 1, ["txn_id"], "running_mean")
    assert means == pytest.approx({1: 100, 2: 150, 3: 250 / 3, 4: 37.5, 5: 110, 6: 87.5})
    # The undated row comes first; the fee counts as 0.
    assert of_customer(df, 5, ["txn_id"], "running_mean") == pytest.approx({19: 1, 15: 250.5, 16: 167, 17: 127.75})


STATS = ("min_balance", "max_balance", "avg_balance")


def test_monthly_balance_stats(txns):
    df = balances.monthly_balance_stats(txns)
    assert of_customer(df, 1, ["month_name"], *STATS) == {"January": (100, 250, 200), "March": (150, 550, 350), "April": (525, 525, 525)}
    assert of_customer(df, 5, ["month_name"], *STATS) == {"January": (501, 511, 506), "February": (501, 501, 501), None: (1, 1, 1)}


def test_monthly_balance_stats_by_year(txns):
    df = balances.monthly_balance_stats_by_year(txns)
    assert of_customer(df, 5, ["year", "month_id", "month_name"], *STATS) == {
        (2020, 1, "January"): (501, 501, 501),
        (2020, 2, "February"): (501, 501, 501),
        (2021, 1, "January"): (511, 511, 511),
        (None, None, None): (1, 1, 1),
    }


def test_running_values_by_year(txns):
    flow = balances.month_to_date_flow_by_year(txns)
    assert of_customer(flow, 5, ["txn_id"], "running_flow") == {19: 1, 15: 500, 16: 0, 17: 10}
    balance = balances.balance_through_month_by_year(txns)
    assert of_customer(balance, 5, ["txn_id"], "balance") == {19: 1, 15: 501, 16: 501, 17: 511}


def test_capacity_by_year(txns):
    peaks = [tuple(r) for r in capacity.capacity_by_monthly_peak_by_year(txns).collect()]
    assert peaks == [(2020, 1, 800), (2020, 3, 500), (2020, 2, 30), (2020, 4, 12), (2021, 1, 10), (None, None, 1)]
    # Customer 5 has a mean of 378.5, so February's 293.5 and January 2021 are rounded up.
    means = {(r.year, r.month_id): r.capacity for r in capacity.capacity_by_mean_balance_by_year(txns).collect()}
    assert means == {(2020, 1): 735, (2020, 2): 294, (2020, 3): 647, (2020, 4): 654, (2021, 1): 379, (None, None): 379}


def test_customer_node_counts(spark):
    counts = nodes.customer_node_counts(fixtures.nodes(spark)).collect()
    assert {(r.customer_id, r.region_id): r.node_count for r in counts} == {
        (1, 1): 3, (2, 1): 2, (3, 2): 2, (4, 3): 1, (5, 3): 1, (6, 9): 1, (7, 4): 1
    }
