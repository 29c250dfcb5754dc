"""Repaired allocations and unusual spending on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
import re
import statistics

from ledgerlens.plans import spending
from ledgerlens.plans.spending import unusual_spending
from ledgerlens.sources.repair import close_allocations, judge_allocations, repair_allocation_history
from ledgerlens.sources.tables import scan_nodes
from tests.fixtures import ledger, nodes

D = dt.date


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_allocations_are_repaired(spark, tmp_path):
    held = nodes(
        spark,
        [
            (1, 1, 1, "2020-01-01", "2020-01-31"),  # runs into the next one
            (1, 1, 1, "2020-01-01", "2020-01-31"),
            (1, 1, 2, "2020-01-20", None),  # ends when the next one starts
            (1, 2, 1, "2020-03-01", "2020-03-10"),
            (1, None, 9, "2020-03-01", "2020-03-10"),  # same start and end, smaller region
            (1, 2, 3, None, "2020-03-31"),  # starts after the 10th
            (1, 2, 4, "2020-05-01", None),  # stays open
            (1, 2, 5, "2020-06-02", "2020-06-01"),
            (2, 1, 1, None, "2020-01-31"),
            (2, 1, 1, None, None),
            (3, 1, 1, "2020-01-01", None),
            (3, 1, 2, "2020-01-01", "2020-01-02"),  # any end is later than none
        ],
    )
    want = [
        (1, 1, 1, D(2020, 1, 1), D(2020, 1, 19)),
        (1, 1, 2, D(2020, 1, 20), D(2020, 2, 29)),
        (1, 2, 1, D(2020, 3, 1), D(2020, 3, 10)),
        (1, 2, 3, D(2020, 3, 11), D(2020, 3, 31)),
        (1, 2, 4, D(2020, 5, 1), D(9999, 12, 31)),
        (3, 1, 2, D(2020, 1, 1), D(2020, 1, 2)),
    ]
    repaired = repair_allocation_history(spark, held, str(tmp_path))
    assert rows(repaired) == want
    left_out = spark.read.parquet(f"{tmp_path}/allocations_left_out.parquet")
    assert sorted((r.customer_id, r.node_id, r.fault) for r in left_out.collect()) == [
        (1, 5, "ends_before_start"),
        (1, 9, "same_start"),
        (2, 1, "no_dates"),
        (2, 1, "unknown_start"),
        (3, 1, "same_start"),
    ]
    again = close_allocations(judge_allocations(scan_nodes(spark, str(tmp_path))))
    assert rows(again) == want
    assert close_allocations(judge_allocations(held.limit(0))).count() == 0


def judged_one_by_one(held):
    """Every distinct allocation with its start and fault, found by comparing it with all others."""
    dated, held = [], set(held)
    for row in held:
        customer, _, _, start, end = row
        before = [e for c, _, _, _, e in held if c == customer is not None and None not in (e, end) and e < end]
        first = start or (max(before) + dt.timedelta(1) if before else None)
        fault = "no_dates" if start is end is None else "ends_before_start" if start and end and end < start else None if first else "unknown_start"
        dated.append((row, first, fault))

    def place(row):
        return [(v is not None, v) for v in (row[4], row[1], row[2])]

    def beaten(row, first):
        return row[0] is None or any(f is None and (r[0], s) == (row[0], first) and place(r) > place(row) for r, s, f in dated)

    return [(*row, first, fault or ("same_start" if beaten(row, first) else None)) for row, first, fault in dated]


def test_allocations_are_judged_as_one_by_one(spark):
    # Made-up allocations, many of them repeated, without dates or without a customer.
    pick = random.Random(3)
    day = [None, *(D(2020, 1, d) for d in range(1, 9))]
    held = [(pick.choice([None, 1, 2, 3, 4, 5]), pick.choice([None, 1, 2]), pick.choice([None, 1]), pick.choice(day), pick.choice(day)) for _ in range(250)]
    table = spark.createDataFrame(held + held[:50], "customer_id bigint, region_id int, node_id int, start_date date, end_date date")
    want = judged_one_by_one(held)
    assert {w[-1] for w in want} == {None, "no_dates", "ends_before_start", "unknown_start", "same_start"}
    assert rows(judge_allocations(table)) == sorted(want, key=repr)
    sound = {(c, start) for c, _, _, _, _, start, fault in want if fault is None}
    assert sorted((r.customer_id, r.start_date) for r in close_allocations(judge_allocations(table)).collect()) == sorted(sound)


def test_allocations_are_dealt_once_to_be_judged(spark):
    # Each further exchange moves the whole table again; only rows without a start need the ends of others.
    text = judge_allocations(nodes(spark))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(.*\bstart#", text)) == 1
    assert text.count("LeftSemi") == 1


def test_spending_above_ten_medians(spark):
    day = [f"2020-01-{d:02}" for d in range(1, 32)]
    txns = ledger(
        spark,
        [(i, 1, day[i], "purchase" if i % 2 else " Withdrawal", 10 + i % 2) for i in range(10)]
        + [
            (10, 1, day[10], "purchase", 105),  # exactly ten times 10.5
            (11, 1, day[10], "purchase", 106),
            (11, 1, day[10], "purchase", 106),
            (12, 1, day[10], "deposit", 9999),
            (13, 1, day[9], "purchase", 5000),  # nine earlier days only
            (14, 1, None, "purchase", 5000),
            (15, 2, day[20], "purchase", 5000),
        ],
    )
    # Transaction 13 is part of the history on the next day: its median is 11 of eleven amounts.
    assert rows(unusual_spending(txns)) == []
    assert rows(unusual_spending(txns.where("txn_id <> 13"))) == [(11, 1, D(2020, 1, 11), 106, 10.5)]
    assert unusual_spending(txns.limit(0)).count() == 0


def test_medians_equal_brute_force(spark):
    pick = random.Random(5)
    made = [(i, i % 3, f"2020-01-{pick.randint(1, 31):02}", "purchase", int(10 ** pick.uniform(0, 12))) for i in range(600)]
    want = []
    for i, customer, day, _, amount in made:
        history = [a for _, c, d, _, a in made if c == customer and d < day]
        if len(history) >= 4 and amount > 3 * statistics.median(history):
            want.append((i, customer, D.fromisoformat(day), amount, float(statistics.median(history))))
    assert want and rows(unusual_spending(ledger(spark, made), 3, 4)) == sorted(want, key=repr)


def test_medians_count_only_customers_with_large_amounts(spark, monkeypatch):
    # Made-up purchases: customer 1 ends with a large one, customer 2 never has one.
    day = dt.date(2020, 1, 1)
    bought = [(100 * c + i, c, day + dt.timedelta(i), "purchase", 900 if (c, i) == (1, 10) else 5) for c in (1, 2) for i in range(11)]
    counted, by_rank = [], spending.amounts_by_rank
    monkeypatch.setattr(spending, "amounts_by_rank", lambda daily, ranks: counted.append(daily) or by_rank(daily, ranks))
    txns = spark.createDataFrame(bought, "txn_id bigint, customer_id bigint, txn_date date, txn_type string, txn_amount bigint")
    assert [(r.txn_id, r.usual_amount) for r in unusual_spending(txns).collect()] == [(110, 5.0)]
    assert {r.customer_id for r in counted[0].collect()} == {1}
