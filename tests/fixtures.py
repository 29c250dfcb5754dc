"""Small hand-built tables whose expected results are worked out by hand.

The ledger covers a same-day tie and an idle month (customer 1), a zero balance and a leap day
(2), a deepening overdraft (3), growth of exactly 5% (4), an unknown type and a second year (5)
and a single row (6). The allocations include a repeated node, a zero-day allocation, a NULL
end, an unknown region (9) and a region without allocations. All values are made up.
"""

from __future__ import annotations

import datetime as dt

from ledgerlens.sources.schemas import LEDGER_SCHEMA, NODES_SCHEMA, REGIONS_SCHEMA


def _d(s: str | None):
    return None if s is None else dt.date.fromisoformat(s)


LEDGER_ROWS = [
    (1, 1, "2020-01-05", "deposit", 100),
    (2, 1, "2020-01-20", "deposit", 200),
    (3, 1, "2020-01-20", "purchase", 50),
    (4, 1, "2020-03-10", "withdrawal", 100),
    (5, 1, "2020-03-31", "deposit", 400),
    (6, 1, "2020-04-01", "purchase", 25),
    (7, 2, "2020-01-10", "deposit", 100),
    (8, 2, "2020-01-31", "withdrawal", 100),
    (9, 2, "2020-02-29", "deposit", 80),
    (10, 3, "2020-01-15", "purchase", 100),
    (11, 3, "2020-02-15", "purchase", 50),
    (12, 4, "2020-03-01", "deposit", 200),
    (13, 4, "2020-04-10", "deposit", 30),
    (14, 4, "2020-04-20", "withdrawal", 20),
    (15, 5, "2020-01-02", "deposit", 500),
    (16, 5, "2020-02-03", "fee", 40),
    (17, 5, "2021-01-04", "deposit", 10),
    (18, 6, "2020-04-30", "deposit", 7),
]

REGION_ROWS = [(1, "North"), (2, "South"), (3, "East"), (4, "West"), (5, "Central")]

NODE_ROWS = [
    (1, 1, 1, "2020-01-01", "2020-01-03"),
    (1, 1, 1, "2020-01-04", "2020-01-08"),
    (1, 1, 2, "2020-01-09", "2020-01-15"),
    (1, 1, 3, "2020-01-16", "9999-12-31"),
    (2, 1, 2, "2020-02-25", "2020-03-04"),
    (2, 1, 1, "2020-03-05", "2020-03-15"),
    (2, 1, 2, "2020-03-16", "9999-12-31"),
    (3, 2, 1, "2020-01-10", "2020-01-10"),
    (3, 2, 4, "2020-01-11", "9999-12-31"),
    (4, 3, 2, "2020-01-01", "9999-12-31"),
    (5, 3, 2, "2020-01-01", None),
    (6, 9, 5, "2020-01-01", "2020-01-20"),
    (7, 4, 1, "2020-01-01", "9999-12-31"),
]


def ledger(spark, rows=LEDGER_ROWS):
    return spark.createDataFrame(
        [(i, c, _d(d), t, a) for i, c, d, t, a in rows], LEDGER_SCHEMA
    )


def regions(spark, rows=REGION_ROWS):
    return spark.createDataFrame(rows, REGIONS_SCHEMA)


def nodes(spark, rows=NODE_ROWS):
    return spark.createDataFrame(
        [(c, r, n, _d(s), _d(e)) for c, r, n, s, e in rows], NODES_SCHEMA
    )
