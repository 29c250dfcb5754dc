"""The audit counts every fault of small made-up tables and stores the faulty rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from ledgerlens.sources.audit import FAULTS, audit_source_tables, count_faults, faulty_allocations, faulty_transactions
from ledgerlens.sources.tables import scan_nodes, write_table
from tests.fixtures import ledger, nodes, regions


def counts(df):
    return {(r.table_name, r.fault): r.row_count for r in df.collect() if r.row_count}


def test_faulty_transactions(spark):
    txns = ledger(
        spark,
        [
            (1, 1, "2020-01-01", " DEPOSIT\t", 5),
            (2, 1, None, "fee", -5),
            (2, 1, None, "fee", -5),
            (2, 1, None, "fee", -5),
            (3, 1, "2020-01-01", None, None),
        ],
    )
    found = faulty_transactions(txns, "customer_transactions").select("faults", "copies", "transaction.txn_id").collect()
    assert sorted((r.txn_id, r.copies, r.faults) for r in found) == [
        (2, 3, ["missing_date", "unknown_type", "negative_amount", "repeated"]),
        (3, 1, ["missing_amount", "unknown_type"]),
    ]


def test_faulty_allocations(spark):
    held = nodes(
        spark,
        [
            (1, 1, 1, "2020-01-01", "2020-03-31"),  # holds the next two
            (1, 1, 2, "2020-02-01", "2020-02-10"),
            (1, 1, 3, "2020-03-31", "2020-04-30"),
            (1, 1, 4, "2020-05-01", "9999-12-31"),  # follows, shares no day
            (2, 1, 1, "2020-01-01", "2020-01-01"),
            (2, 1, 1, "2020-01-01", "2020-01-01"),  # a copy shares no day with itself
            (3, 1, 1, "2020-01-01", "2020-01-05"),
            (3, 1, 2, "2020-01-01", "2020-01-05"),  # same start
            (4, 9, 1, "2020-02-01", "2020-01-01"),  # ends before it starts
            (4, 1, 1, "2020-01-15", None),
            (4, 1, 1, "2020-01-10", "2020-02-20"),
        ],
    )
    faulty = faulty_allocations(held, regions(spark))
    assert counts(count_faults(faulty)) == {
        ("customer_nodes", "overlap"): 5,
        ("customer_nodes", "repeated"): 1,
        ("customer_nodes", "unknown_region"): 1,
        ("customer_nodes", "ends_before_start"): 1,
        ("customer_nodes", "missing_value"): 1,
    }


def test_faulty_allocations_equal_a_comparison_of_all_pairs(spark):
    # Made-up allocations, many of them repeated, without dates or without a customer.
    pick = random.Random(4)
    day = [None, *(dt.date(2020, 1, d) for d in range(1, 29))]
    held = [(pick.choice([None, *range(30)]), pick.choice([None, 1, 9]), pick.choice([None, 1]), pick.choice(day), pick.choice(day)) for _ in range(120)]
    held += held[:40] + held[:1] * 20
    copies = Counter(held)

    def meets(a, b):
        return a != b and None not in (a[0], *a[3:], *b[3:]) and a[0] == b[0] and a[3] <= a[4] and b[3] <= b[4] and a[3] <= b[4] and b[3] <= a[4]

    want = {
        "missing_value": {r for r in copies if None in r},
        "unknown_region": {r for r in copies if r[1] == 9},
        "ends_before_start": {r for r in copies if None not in r[3:] and r[4] < r[3]},
        "overlap": {r for r in copies if any(meets(r, other) for other in copies)},
        "repeated": {r for r in copies if copies[r] > 1},
    }
    assert all(want.values())
    table = spark.createDataFrame(held, "customer_id bigint, region_id int, node_id int, start_date date, end_date date")
    found = faulty_allocations(table, regions(spark)).collect()
    assert {tuple(r.allocation): r.copies for r in found} == {r: copies[r] for r in set().union(*want.values())}
    assert len(found) == len({r.allocation for r in found})
    for fault, rows in want.items():
        assert {tuple(r.allocation) for r in found if fault in r.faults} == rows


def test_allocations_are_dealt_once(spark, tmp_path):
    # Copies, starts and the join that brings overlaps back to the rows all use one exchange of the table.
    held = nodes(spark, [(1, 1, 1, "2020-01-01", "2020-03-31"), (1, 1, 2, "2020-02-01", "2020-02-10")])
    write_table(spark, held, "customer_nodes", str(tmp_path))
    faulty = faulty_allocations(scan_nodes(spark, str(tmp_path)), regions(spark))
    faulty.collect()
    final = faulty._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ["ReusedExchange" in line for line in final.splitlines() if "REPARTITION_BY_NUM" in line] == [False, True]


def test_ledger_rows_are_dealt_with_their_own_columns(spark):
    text = faulty_transactions(ledger(spark), "customer_transactions")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(txn_id" in text and "null" not in text[text.index("hashpartitioning(") :]


def test_audit_writes_the_faulty_rows(spark, tmp_path):
    source, target = f"{tmp_path}/source", f"{tmp_path}/audit"
    feed = ledger(spark).selectExpr("*", "timestamp'2020-05-01' AS received_at")
    for name, table in [("customer_transactions", ledger(spark)), ("txn_feed", feed), ("customer_nodes", nodes(spark)), ("regions", regions(spark))]:
        write_table(spark, table, name, source)
    found = audit_source_tables(spark, source, target)
    assert found.count() == sum(map(len, FAULTS.values()))
    assert counts(found) == {
        ("customer_transactions", "unknown_type"): 1,
        ("txn_feed", "unknown_type"): 1,
        ("customer_nodes", "missing_value"): 1,
        ("customer_nodes", "unknown_region"): 1,
    }
    stored = spark.read.parquet(f"{target}/quarantine.parquet")
    assert stored.count() == 4
    assert stored.where("table_name = 'txn_feed'").first().transaction.txn_type == "fee"
