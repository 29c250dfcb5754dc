"""Region history and daily node occupancy on small built allocation tables.

Occupancy is checked against hand-worked days and against a brute-force count that walks every
day of every allocation. All rows are made up.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.plans import nodes
from tests import fixtures

OPEN = "9999-12-31"

# Overlaps and repeats that the consecutive-interval layout never produces, plus a region move.
ODD_ROWS = [
    (1, 1, 1, "2020-01-01", "2020-01-08"),
    (1, 1, 1, "2020-01-01", "2020-01-08"),  # repeated row
    (1, 1, 1, "2020-01-05", "2020-01-10"),  # overlaps the one above
    (1, 1, 2, "2020-01-11", OPEN),
    (2, 1, 1, "2020-01-03", "2020-01-04"),
    (2, 1, 1, "2020-01-05", "2020-01-06"),  # adjacent on the same node
    (2, 2, 1, "2020-01-07", OPEN),  # moved to region 2
    (3, 1, 1, "2020-01-09", "2020-01-09"),  # zero-day allocation
    (4, 1, 1, "2020-01-02", None),  # unknown end: not counted
    (5, None, 1, "2020-01-02", "2020-01-05"),  # unknown region: not counted
    (6, 1, None, "2020-01-02", "2020-01-05"),  # unknown node: not counted
    (7, 1, 1, "2020-01-06", "2020-01-04"),  # ends before it starts: not counted
    (8, 1, 2, "2020-01-12", "2020-01-14"),
]


def _brute_force(rows):
    known = [
        (c, r, n, dt.date.fromisoformat(s), dt.date.fromisoformat(e))
        for c, r, n, s, e in rows
        if None not in (r, n, s, e) and e >= s
    ]
    lo = min(s for _, _, _, s, _ in known)
    closed = [e for *_, e in known if e != dt.date(9999, 12, 31)]
    hi = max([s for _, _, _, s, _ in known] + closed)
    out = {}
    for r, n in {(r, n) for _, r, n, _, _ in known}:
        day = lo
        while day <= hi:
            held = {c for c, rr, nn, s, e in known if (rr, nn) == (r, n) and s <= day <= e}
            out[(r, n, day)] = len(held)
            day += dt.timedelta(days=1)
    return out


def d(day):
    return dt.date(2020, 1, day)


def _occupancy(df):
    return {(r.region_id, r.node_id, r.day): r.customer_count for r in df.collect()}


@pytest.mark.parametrize("rows", [fixtures.NODE_ROWS, ODD_ROWS], ids=["fixture", "overlaps"])
def test_node_occupancy_matches_brute_force(spark, rows):
    got = _occupancy(nodes.node_occupancy_by_day(fixtures.nodes(spark, rows)))
    assert got == _brute_force(rows)


def test_node_occupancy_hand_worked(spark):
    got = _occupancy(nodes.node_occupancy_by_day(fixtures.nodes(spark, ODD_ROWS)))
    # Customer 1 counts once on days covered by its repeated and overlapping rows.
    assert [got[(1, 1, d(i))] for i in range(1, 11)] == [1, 1, 2, 2, 2, 2, 1, 1, 2, 1]
    assert got[(1, 2, d(13))] == 2 and got[(1, 2, d(11))] == 1
    assert got[(2, 1, d(7))] == 1 and got[(2, 1, d(6))] == 0
    # The span ends on the latest start or closed end: 2020-01-14.
    assert max(day for _, _, day in got) == d(14)
    assert min(day for _, _, day in got) == d(1)


def test_customer_region_history(spark):
    regions = fixtures.regions(spark)
    rows = nodes.customer_region_history(fixtures.nodes(spark, ODD_ROWS), regions).collect()
    got = {
        (r.customer_id, r.region_id): (
            r.region_name, r.first_day, r.last_day, r.is_current, r.allocation_count, r.region_count
        )
        for r in rows
    }
    assert got[(1, 1)] == ("North", d(1), None, True, 4, 1)
    assert got[(2, 1)] == ("North", d(3), d(6), False, 2, 2)
    assert got[(2, 2)] == ("South", d(7), None, True, 1, 2)
    assert got[(3, 1)] == ("North", d(9), d(9), False, 1, 1)
    # An unknown end is neither closed nor open.
    assert got[(4, 1)] == ("North", d(2), None, False, 1, 1)
    assert (5, None) not in got
    assert got[(7, 1)] == ("North", d(6), d(4), False, 1, 1)


def test_region_history_keeps_unknown_regions(spark):
    rows = nodes.customer_region_history(fixtures.nodes(spark), fixtures.regions(spark)).collect()
    (unknown,) = [r for r in rows if r.region_id == 9]
    assert (unknown.customer_id, unknown.region_name, unknown.last_day) == (6, None, dt.date(2020, 1, 20))
    assert len(rows) == 7
