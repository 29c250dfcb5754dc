"""Preparation of ledger rows and the customer-day grain the running analyses work on.

A running balance is a prefix sum over a customer's history. Computing it with a window over
raw rows partitioned by customer would put the busiest customer (who can own a large share of
the ledger) into a single task. Instead the rows are first reduced to one row per customer and
day with a map-side partial aggregate; the prefix sums run over that small table, whose size per
customer is bounded by the number of days in the ledger's span; and the values are joined back
to the rows on ``(customer_id, day)``, which spreads a busy customer over one key per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import calendar_columns, normalized_type, signed_amount
from ledgerlens.operators.partitions import spread

ROW_COLUMNS = ["txn_id", "customer_id", "txn_date", "txn_type", "txn_amount"]

# Join and partition keys of the customer-day grain. A NULL txn_date becomes its own day:
# ``undated`` tells it apart, and ``day_key`` holds a placeholder so the key stays a plain
# equi-join key (no null-safe comparison, which would defeat partitioning reuse).
DAY_KEYS = ["customer_id", "undated", "day_key"]
_PLACEHOLDER_DAY = dt.date(1970, 1, 1)


# Date parts an ordering may restart on.
_DATE_PARTS = {
    "month_id": F.month,
    "year": F.year,
}


def prepare(txns: DataFrame, rule: str | None = "strict") -> DataFrame:
    """Ledger rows with the normalized type and, unless ``rule`` is None, a ``signed`` amount."""
    df = txns.select(
        "txn_id", "customer_id", "txn_date", normalized_type().alias("txn_type"), "txn_amount"
    )
    if rule is not None:
        df = df.withColumn("signed", signed_amount(rule))
    return df


def with_day_keys(df: DataFrame, date_col: str = "txn_date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns(
        {"undated": d.isNull(), "day_key": F.coalesce(d, F.lit(_PLACEHOLDER_DAY))}
    )


def customer_days(ledger: DataFrame, *extra: Column) -> DataFrame:
    """One row per customer and day (NULL date one day) with the day's signed totals.

    ``day_sum`` is the sum of signed amounts (NULL if all are NULL), ``day_n`` the number of
    non-NULL signed amounts and ``day_rows`` the number of rows. ``txn_date`` is restored, NULL
    for the undated day, so windows ordered by it put that day first.
    """
    days = (
        with_day_keys(ledger)
        .groupBy(*DAY_KEYS)
        .agg(
            F.sum("signed").alias("day_sum"),
            F.count("signed").alias("day_n"),
            F.count(F.lit(1)).alias("day_rows"),
            *extra,
        )
    )
    return spread(days, "customer_id").withColumn("txn_date", F.when(~F.col("undated"), F.col("day_key")))


def running(order: str | Column = "txn_date", *partition: str) -> Window:
    """Rows from the start of the partition through the current row."""
    return (
        Window.partitionBy("customer_id", *partition)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def through_peers(order: str | Column, *partition: str) -> Window:
    """Rows whose order value is at most the current one (a ``RANGE`` frame: peers share)."""
    return (
        Window.partitionBy("customer_id", *partition)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )


def rows_with_day_values(ledger: DataFrame, day_values: DataFrame, *value_cols: str) -> DataFrame:
    """Attach per-day values to every ledger row, with the calendar columns of its date."""
    rows = with_day_keys(ledger)
    joined = rows.join(day_values.select(*DAY_KEYS, *value_cols), DAY_KEYS)
    return joined.select(*ROW_COLUMNS, *calendar_columns(), *value_cols)


# Width of the txn_id ranges that split one customer-day for order-dependent running values.
# Ranges are contiguous in (txn_date, txn_id) order, so a busy customer's day is spread over
# several window partitions; an ordinary customer-day fits in one range.
CHUNK_IDS = 1 << 20

CHUNK_KEYS = [*DAY_KEYS, "chunk"]


def with_chunk_keys(df: DataFrame, chunk_ids: int = CHUNK_IDS) -> DataFrame:
    return with_day_keys(df).withColumn("chunk", F.expr(f"txn_id div {int(chunk_ids)}"))


def chunk_offsets(chunks: DataFrame, *group: str) -> DataFrame:
    """Totals of everything before each customer-day-range in ``(txn_date, txn_id)`` order.

    ``chunks`` has one row per range (``CHUNK_KEYS``) with ``c_sum`` and ``c_n``. One window per
    customer (and ``group``) over that table, ordered by date and range, gives each range the
    totals of the earlier ones; the table holds a row per day for an ordinary customer and only
    as many rows per day as a busy customer has ranges, never raw rows.
    Adds ``txn_date``, the ``group`` columns, ``prev_sum`` (0 when nothing was summed) and
    ``prev_n``.
    """
    dated = chunks.withColumn("txn_date", F.when(~F.col("undated"), F.col("day_key")))
    dated = dated.withColumns({g: _DATE_PARTS[g](F.col("txn_date")) for g in group})
    earlier = (
        Window.partitionBy("customer_id", *group)
        .orderBy("txn_date", "chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    zero = F.lit(0)
    return spread(dated, "customer_id", *group).withColumns(
        {
            "prev_sum": F.coalesce(F.sum("c_sum").over(earlier), zero),
            "prev_n": F.coalesce(F.sum("c_n").over(earlier), zero),
        }
    )


def _in_range() -> Window:
    return (
        Window.partitionBy(*CHUNK_KEYS)
        .orderBy("txn_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def ordered_running(ledger: DataFrame, *group: str, chunk_ids: int = CHUNK_IDS) -> DataFrame:
    """Running sum and count of ``signed`` after each row, in ``(txn_date, txn_id)`` order.

    The order restarts for each value of ``group`` (columns derived from the date, such as
    ``month_id``). No window holds all of one customer's rows: each customer-day is split into
    ranges of ``chunk_ids`` transaction ids, every range gets the totals of what precedes it
    from :func:`chunk_offsets`, and a window per range ordered by ``txn_id`` adds its own rows.
    Identical repeated rows get consecutive values in either order.

    Returns the ledger rows plus ``run_sum`` (NULL while every summed amount is NULL) and
    ``run_n`` (the number of non-NULL signed amounts so far).
    """
    rows = with_chunk_keys(ledger, chunk_ids)
    chunks = rows.groupBy(*CHUNK_KEYS).agg(
        F.sum("signed").alias("c_sum"), F.count("signed").alias("c_n")
    )
    offsets = chunk_offsets(chunks, *group).select(*CHUNK_KEYS, "prev_sum", "prev_n")
    joined = rows.join(offsets, CHUNK_KEYS)
    w = _in_range()
    n = F.col("prev_n") + F.count("signed").over(w)
    total = F.col("prev_sum") + F.coalesce(F.sum("signed").over(w), F.lit(0))
    return joined.withColumns({"run_n": n, "run_sum": F.when(n > 0, total)})


def exact_mean(c: str | Column) -> Column:
    """Mean as one double division of an exact (decimal) sum by the count; NULL if empty."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c.cast("decimal(38,0)")).cast("double"), F.count(c))


def ordered_peaks(ledger: DataFrame, *group: str, chunk_ids: int = CHUNK_IDS) -> DataFrame:
    """Per customer and ``group``, the maximum of the running sum of ``signed`` after each row in
    ``(txn_date, txn_id)`` order (NULLs skipped, as in :func:`ordered_running`).

    Rows are never joined: each customer-day-range first reduces its rows to the largest
    prefix within the range (over all rows, and over rows where something non-NULL was summed),
    then adds the totals of what precedes the range. One row per customer and group.
    """
    prefixes = spread(with_chunk_keys(ledger, chunk_ids), *CHUNK_KEYS).select(
        *CHUNK_KEYS, "signed", F.sum("signed").over(_in_range()).alias("in_sum")
    )
    chunks = prefixes.groupBy(*CHUNK_KEYS).agg(
        F.sum("signed").alias("c_sum"),
        F.count("signed").alias("c_n"),
        F.max(F.coalesce(F.col("in_sum"), F.lit(0))).alias("max_any"),
        F.max("in_sum").alias("max_summed"),
    )
    ranges = chunk_offsets(chunks, *group)
    peak = F.when(F.col("prev_n") > 0, F.col("prev_sum") + F.col("max_any")).otherwise(
        F.col("max_summed")
    )
    return ranges.groupBy("customer_id", *group).agg(F.max(peak).alias("peak"))
