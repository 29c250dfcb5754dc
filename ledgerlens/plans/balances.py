"""Running balances and running flows on every transaction, and statistics over them.

Every per-row value is computed on the customer-day grain (see ``ledgerlens.operators.ledger``)
and joined back to the rows, so no window ever holds all of one customer's rows:

* ``RANGE``-style values (rows of one day share the end-of-day value) are prefix sums over the
  customer-day table, ordered by date, month number or calendar month.
* ``ROWS``-style values (after each single transaction, in ``(txn_date, txn_id)`` order) add a
  window per customer-day to the totals of the earlier days.

All balances use the strict sign rule: deposit +, purchase and withdrawal -, other types 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import calendar_columns, month_name
from ledgerlens.operators.ledger import (
    ROW_COLUMNS,
    customer_days,
    ordered_running,
    prepare,
    rows_with_day_values,
    running,
    through_peers,
)


def _day_balances(ledger: DataFrame) -> DataFrame:
    """Customer-day table with ``balance``: the all-history total through the end of the day.

    The undated day sorts first, so it holds the total of the undated rows alone and every dated
    day includes it.
    """
    days = customer_days(ledger)
    return days.withColumn("balance", F.sum("day_sum").over(running("txn_date")))


def running_balance(txns: DataFrame) -> DataFrame:
    """End-of-day all-history balance on each transaction."""
    ledger = prepare(txns)
    return rows_with_day_values(ledger, _day_balances(ledger), "balance")


def balance_through_day(txns: DataFrame) -> DataFrame:
    """The same values as :func:`running_balance`, a separate name for the same question."""
    return running_balance(txns)


def balance_through_month(txns: DataFrame, by_year: bool = False) -> DataFrame:
    """On each transaction, the total through the end of its month.

    By default the month is the month *number*, so years merge and January 2021 counts before
    February 2020; ``by_year`` uses the calendar month instead. Undated rows count first.
    """
    ledger = prepare(txns)
    d = F.col("txn_date")
    order = (F.year(d) * 12 + F.month(d)) if by_year else F.month(d)
    days = customer_days(ledger).withColumn("balance", F.sum("day_sum").over(through_peers(order)))
    return rows_with_day_values(ledger, days, "balance")


def balance_through_month_by_year(txns: DataFrame) -> DataFrame:
    return balance_through_month(txns, by_year=True)


def lifetime_balance(txns: DataFrame) -> DataFrame:
    """The customer's final balance over all rows, repeated on every transaction."""
    ledger = prepare(txns)
    days = customer_days(ledger).withColumn(
        "balance", F.sum("day_sum").over(Window.partitionBy("customer_id"))
    )
    return rows_with_day_values(ledger, days, "balance")


def _period(txns: DataFrame, year: int, month: int) -> DataFrame:
    """Rows dated in one calendar month, as a date range the Parquet scan can push down."""
    first = dt.date(year, month, 1)
    nxt = dt.date(year + month // 12, month % 12 + 1, 1)
    d = F.col("txn_date")
    return txns.where((d >= F.lit(first)) & (d < F.lit(nxt)))


def period_running_flow(txns: DataFrame, year: int = 2020, month: int = 3) -> DataFrame:
    """Running flow per customer within one calendar month, earlier history excluded."""
    ledger = prepare(_period(txns, year, month))
    days = customer_days(ledger).withColumn(
        "running_flow", F.sum("day_sum").over(running("txn_date"))
    )
    return rows_with_day_values(ledger, days, "running_flow")


def period_running_mean(txns: DataFrame, year: int = 2020, month: int = 4) -> DataFrame:
    """Running mean of signed amounts per customer within one calendar month.

    Other types count as 0 in the mean; NULL amounts on known types are skipped.
    """
    ledger = prepare(_period(txns, year, month))
    w = running("txn_date")
    days = customer_days(ledger).withColumn(
        "running_mean",
        F.try_divide(F.sum("day_sum").over(w).cast("double"), F.sum("day_n").over(w)),
    )
    return rows_with_day_values(ledger, days, "running_mean")


def _ordered_rows(txns: DataFrame, *group: str) -> DataFrame:
    return ordered_running(prepare(txns), *group)


def running_balance_per_txn(txns: DataFrame) -> DataFrame:
    """Balance after each single transaction, in ``(txn_date, txn_id)`` order."""
    rows = _ordered_rows(txns)
    return rows.select(*ROW_COLUMNS, *calendar_columns(), F.col("run_sum").alias("balance"))


def running_mean_per_txn(txns: DataFrame) -> DataFrame:
    """Running mean of signed amounts after each transaction, in ``(txn_date, txn_id)`` order."""
    rows = _ordered_rows(txns)
    mean = F.try_divide(F.col("run_sum").cast("double"), F.col("run_n"))
    return rows.select(*ROW_COLUMNS, *calendar_columns(), mean.alias("running_mean"))


def month_to_date_flow(txns: DataFrame, by_year: bool = False) -> DataFrame:
    """Running flow after each transaction, restarted for each month.

    By default a month is a month *name*, so January 2021 continues January 2020; ``by_year``
    restarts for each calendar month. Undated rows are one group.
    """
    group = ("year", "month_id") if by_year else ("month_id",)
    rows = _ordered_rows(txns, *group)
    return rows.select(*ROW_COLUMNS, *calendar_columns(), F.col("run_sum").alias("running_flow"))


def month_to_date_flow_by_year(txns: DataFrame) -> DataFrame:
    return month_to_date_flow(txns, by_year=True)


def _balance_stats(ledger: DataFrame, *group) -> DataFrame:
    """Min, max and transaction-weighted mean of the end-of-day balance per customer (and
    ``group``), computed on the customer-day table with each day weighted by its row count."""
    days = _day_balances(ledger)
    b = F.col("balance")
    weight = F.when(b.isNotNull(), F.col("day_rows"))
    weighted = (b.cast("decimal(38,0)") * F.col("day_rows")).cast("decimal(38,0)")
    return days.groupBy("customer_id", *group).agg(
        F.min(b).alias("min_balance"),
        F.max(b).alias("max_balance"),
        F.try_divide(F.sum(weighted).cast("double"), F.sum(weight)).alias("avg_balance"),
    )


def balance_stats(txns: DataFrame) -> DataFrame:
    """Minimum, maximum and mean running balance per customer, weighted by transaction."""
    return _balance_stats(prepare(txns))


def monthly_balance_stats(txns: DataFrame, by_year: bool = False) -> DataFrame:
    """:func:`balance_stats` per customer and month name (years merged), or per calendar month
    with ``by_year``. The balance carries across months."""
    d = F.col("txn_date")
    if by_year:
        stats = _balance_stats(prepare(txns), F.year(d).alias("year"), F.month(d).alias("month_id"))
        return stats.select(
            "customer_id",
            "year",
            "month_id",
            month_name(F.make_date("year", "month_id", F.lit(1))).alias("month_name"),
            "min_balance",
            "max_balance",
            "avg_balance",
        )
    stats = _balance_stats(prepare(txns), F.month(d).alias("month_id"))
    return stats.select(
        "customer_id",
        month_name(F.make_date(F.lit(2000), "month_id", F.lit(1))).alias("month_name"),
        "min_balance",
        "max_balance",
        "avg_balance",
    )


def monthly_balance_stats_by_year(txns: DataFrame) -> DataFrame:
    return monthly_balance_stats(txns, by_year=True)
