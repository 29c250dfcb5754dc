"""Operators: the range split of busy customer-days gives the same answers however narrow the
ranges, and the month-name lookup agrees with Spark's date formatting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_name

from ledgerlens.operators.ledger import ordered_peaks, ordered_running, prepare
from ledgerlens.sources.tables import scan_transactions
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def ledger(spark):
    return prepare(scan_transactions(spark, data_dir("odd")))


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def _running(df):
    return _sorted((r.txn_id, r.run_sum, r.run_n) for r in df.select("txn_id", "run_sum", "run_n").collect())


def _peaks(df, group):
    return _sorted((r.customer_id, *[r[g] for g in group], r.peak) for r in df.collect())


@pytest.mark.parametrize("group", [(), ("month_id",), ("year", "month_id")])
def test_ordered_running_independent_of_range_width(ledger, group):
    wide = _running(ordered_running(ledger, *group))
    for width in (1, 3):
        assert _running(ordered_running(ledger, *group, chunk_ids=width)) == wide


@pytest.mark.parametrize("group", [("month_id",), ("year", "month_id")])
def test_ordered_peaks_independent_of_range_width(ledger, group):
    wide = _peaks(ordered_peaks(ledger, *group), group)
    for width in (1, 3):
        assert _peaks(ordered_peaks(ledger, *group, chunk_ids=width), group) == wide


def test_month_name_every_month_and_null(spark):
    days = [(dt.date(2020, m, 28),) for m in range(1, 13)] + [(None,)]
    df = spark.createDataFrame(days, "d date")
    rows = df.select(month_name("d").alias("a"), F.date_format("d", "MMMM").alias("b")).collect()
    assert [r.a for r in rows] == [r.b for r in rows]
    assert rows[-1].a is None and rows[2].a == "March"
