"""Calendars of months and days, and helpers that fill idle periods without a join.

Ledger-wide bounds (first and last date) are scalar subqueries: Spark evaluates them once and
uses the value as a literal, so no row is ever joined to a one-row table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def one_month() -> Column:
    """A one-month step for ``sequence`` over dates."""
    return F.expr("INTERVAL 1 MONTH")


def month_start(d: str | Column) -> Column:
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def last_date(dated: DataFrame, col: str = "txn_date") -> Column:
    """The latest value of ``col``, as a scalar subquery."""
    return dated.select(F.max(col)).scalar()


def date_bounds(dated: DataFrame, col: str = "txn_date") -> Column:
    """The first and last value of ``col`` as one scalar subquery with fields ``lo, hi``."""
    return dated.select(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi"))).scalar()


def months_between_dates(start: Column, stop: Column) -> Column:
    """Array of the first days of every month from ``start``'s month to ``stop``'s month."""
    return F.sequence(month_start(start), month_start(stop), one_month())


def ledger_months(dated: DataFrame, col: str = "txn_date") -> DataFrame:
    """One row per month (``month_start``) from the first to the last month of ``col``.

    Built from a one-row aggregate, so its size is the ledger's span in months.
    """
    bounds = dated.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.select(F.explode(months_between_dates(F.col("lo"), F.col("hi"))).alias("month_start"))


def ledger_days(dated: DataFrame, col: str = "txn_date") -> DataFrame:
    """One row per day (``day``) from the first date to the last day of the last month."""
    bounds = dated.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", F.last_day("hi"))).alias("day"))
