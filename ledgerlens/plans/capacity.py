"""Storage capacity sized from balances, and month-end balances over a customer's calendar.

Sizes that sum floored balances over all customers (previous close, real-time) never expand a
customers x days grid. Each customer contributes only at the days or months where their floored
balance changes (a ``lag`` delta over their sparse customer-day or customer-month rows); those
deltas are summed per day or month and accumulated along a calendar with one row per day or month
of the ledger's span. Idle months of a customer's own calendar are filled by exploding each active
month over the months until the next one, so no join is needed there either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.calendar import (
    date_bounds,
    last_date,
    ledger_days,
    ledger_months,
    month_start,
    months_between_dates,
    one_month,
)
from ledgerlens.operators.ledger import ordered_peaks, prepare
from ledgerlens.operators.partitions import spread

_UPTO = (Window.unboundedPreceding, Window.currentRow)


def _dated(txns: DataFrame, rule: str = "strict") -> DataFrame:
    return prepare(txns, rule).where(F.col("txn_date").isNotNull())


def _day_flows(dated: DataFrame) -> DataFrame:
    """Each customer's ``flow`` on each of their dated days, dealt by customer for a window.

    Rows are dealt by customer and day before they are summed: a sum over the files' own partitions
    would keep nearly every row of a file in memory, since most customers have few rows a day.
    """
    rows = spread(dated, "customer_id", "txn_date")
    days = rows.groupBy("customer_id", "txn_date").agg(F.sum("signed").alias("flow"))
    return spread(days, "customer_id")


def _floored_deltas(sparse: DataFrame, key: str) -> DataFrame:
    """Change of each customer's floored balance at each of their sparse ``key`` rows.

    ``sparse`` has one row per customer and ``key`` with ``flow``; the balance is the running
    total (0 while nothing is summed), floored at 0 since an overdraft frees no storage.
    """
    w = Window.partitionBy("customer_id").orderBy(key)
    balance = F.coalesce(F.sum("flow").over(w.rowsBetween(*_UPTO)), F.lit(0))
    floored = sparse.withColumn("floored", F.greatest(balance, F.lit(0)))
    return floored.withColumn(
        "delta", F.col("floored") - F.lag("floored", 1, 0).over(w)
    ).groupBy(key).agg(F.sum("delta").alias("delta"))


def _along(calendar: DataFrame, deltas: DataFrame, key: str) -> DataFrame:
    """Accumulate per-``key`` deltas along the calendar (one row per day or month of the span;
    the only window without a partition key, and its input is that small calendar)."""
    w = Window.orderBy(key).rowsBetween(*_UPTO)
    return calendar.join(deltas, key, "left").withColumn(
        "total", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(w)
    )


def capacity_by_previous_close(txns: DataFrame) -> DataFrame:
    """Per ledger month, the sum over customers of last month's closing balance floored at 0."""
    dated = _dated(txns)
    months = dated.groupBy("customer_id", month_start("txn_date").alias("month_start")).agg(
        F.sum("signed").alias("flow")
    )
    totals = _along(ledger_months(dated), _floored_deltas(months, "month_start"), "month_start")
    previous = F.lag("total", 1, 0).over(Window.orderBy("month_start"))
    return totals.select(
        F.last_day("month_start").alias("month_end"), previous.cast("bigint").alias("capacity")
    )


def capacity_realtime(txns: DataFrame) -> DataFrame:
    """Per ledger month, the highest daily total of floored end-of-day balances."""
    dated = _dated(txns)
    days = _day_flows(dated).withColumnRenamed("txn_date", "day")
    totals = _along(ledger_days(dated), _floored_deltas(days, "day"), "day")
    return totals.groupBy(F.last_day("day").alias("month_end")).agg(
        F.max("total").cast("bigint").alias("capacity")
    )


def _segments(dated: DataFrame, end_of_ledger: Column) -> DataFrame:
    """Each customer's end-of-day balance as constant segments ``[seg_start, seg_end]``.

    One row per dated customer-day; a segment lasts until the day before the customer's next
    active day, the last one until the end of the ledger's last month.
    """
    days = _day_flows(dated).withColumnRenamed("txn_date", "seg_start")
    w = Window.partitionBy("customer_id").orderBy("seg_start")
    return days.select(
        "customer_id",
        "seg_start",
        F.coalesce(F.date_sub(F.lead("seg_start").over(w), 1), end_of_ledger).alias("seg_end"),
        F.coalesce(F.sum("flow").over(w.rowsBetween(*_UPTO)), F.lit(0)).alias("balance"),
    )


def trailing_mean_balance(txns: DataFrame, days: int = 30) -> DataFrame:
    """For each customer-day from their first dated row to the end of the ledger's last month,
    the sum of the last ``days`` end-of-day balances (that day included, earlier days 0) / days.

    A day's flow raises the trailing sum by that flow on each day from its own on, and stops
    doing so ``days`` days later. Between two such changes the sum is a straight line given by two
    running totals, so only the changes are sorted; the dense days are expanded last.
    """
    dated = _dated(txns)
    end_of_ledger = F.last_day(last_date(dated))
    flows = _day_flows(dated).withColumn("flow", F.coalesce("flow", F.lit(0)))
    starts = F.struct(F.col("txn_date").alias("day"), F.col("flow").alias("change"))
    stops = F.struct(F.date_add("txn_date", days).alias("day"), (-F.col("flow")).alias("change"))
    changes = flows.select("customer_id", F.inline(F.array(starts, stops)))
    changes = changes.where(F.col("day") <= end_of_ledger)
    w = Window.partitionBy("customer_id").orderBy("day")
    upto = w.rowsBetween(*_UPTO)
    lines = changes.select(
        "customer_id",
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), end_of_ledger).alias("until"),
        F.sum("change").over(upto).alias("slope"),
        F.sum(F.col("change") * (F.datediff(end_of_ledger, "day") + 1)).over(upto).alias("at_end"),
    )
    # Of several changes on one day, the last has the totals of all.
    daily = lines.where(F.col("day") <= F.col("until")).select(
        "customer_id", "slope", "at_end", F.explode(F.sequence("day", "until")).alias("balance_date")
    )
    total = F.col("at_end") - F.col("slope") * F.datediff(end_of_ledger, "balance_date")
    return daily.select(
        "customer_id", "balance_date", (total.cast("double") / F.lit(days)).alias("avg_balance")
    )


def capacity_by_trailing_mean(txns: DataFrame, days: int = 30) -> DataFrame:
    """Per ledger month, the sum over customers of their floored ``days``-day balance sum at the
    month's last day, divided once by ``days``.

    Each balance segment contributes ``balance x overlap`` to the windows ending on the month
    ends it reaches, so the work is proportional to customer-days plus customer-months.
    """
    dated = _dated(txns)
    bounds = date_bounds(dated)
    end_of_ledger = F.last_day(bounds["hi"])
    seg = _segments(dated, end_of_ledger)
    reach = F.least(F.date_add("seg_end", days - 1), end_of_ledger)
    ends = seg.select(
        "customer_id",
        "seg_start",
        "seg_end",
        "balance",
        F.explode(F.sequence(month_start("seg_start"), month_start(reach), one_month())).alias("m"),
    ).withColumn("month_end", F.last_day("m"))
    lo = F.greatest(F.col("seg_start"), F.date_sub("month_end", days - 1))
    hi = F.least(F.col("seg_end"), F.col("month_end"))
    overlap = F.greatest(F.datediff(hi, lo) + 1, F.lit(0))
    window_sums = ends.groupBy("customer_id", "month_end").agg(
        F.sum(F.col("balance") * overlap).alias("w")
    )
    per_month = window_sums.groupBy("month_end").agg(
        F.sum(F.greatest(F.col("w"), F.lit(0))).alias("floored")
    )
    months = txns.sparkSession.range(1).select(F.explode(months_between_dates(bounds["lo"], bounds["hi"])).alias("m"))
    calendar = months.select(F.last_day("m").alias("month_end"))
    return calendar.join(per_month, "month_end", "left").select(
        "month_end",
        (F.coalesce(F.col("floored"), F.lit(0)).cast("double") / F.lit(days)).alias("capacity"),
    )


def overdraft_days(txns: DataFrame) -> DataFrame:
    """Per customer and month of their calendar (first dated month to the ledger's last month):
    the number of days whose end-of-day balance is below zero, and the lowest end-of-day balance.

    Days before the customer's first row are not in the calendar. Each constant balance segment
    adds its overlap with every month it touches, so the work is proportional to customer-days
    plus customer-months, not to a customers x days grid.
    """
    dated = _dated(txns)
    seg = _segments(dated, F.last_day(last_date(dated)))
    months = seg.select(
        "customer_id",
        "seg_start",
        "seg_end",
        "balance",
        F.explode(F.sequence(month_start("seg_start"), month_start("seg_end"), one_month())).alias("m"),
    )
    lo = F.greatest(F.col("seg_start"), F.col("m"))
    hi = F.least(F.col("seg_end"), F.last_day("m"))
    days = F.datediff(hi, lo) + 1
    return months.groupBy("customer_id", F.last_day("m").alias("month_end")).agg(
        F.sum(F.when(F.col("balance") < 0, days).otherwise(0)).cast("bigint").alias("overdraft_days"),
        F.min("balance").alias("lowest_balance"),
    )


def capacity_by_monthly_peak(txns: DataFrame, by_year: bool = False) -> DataFrame:
    """Per month number (or calendar month with ``by_year``), the sum over customers of their
    peak month-to-date flow, negative peaks included, largest capacity first."""
    group = ["year", "month_id"] if by_year else ["month_id"]
    peaks = ordered_peaks(prepare(txns), *group)
    return (
        peaks.groupBy(*group)
        .agg(F.sum("peak").alias("capacity"))
        .orderBy(F.col("capacity").desc_nulls_last())
    )


def capacity_by_monthly_peak_by_year(txns: DataFrame) -> DataFrame:
    return capacity_by_monthly_peak(txns, by_year=True)


def _int_div(a: Column, b: Column) -> Column:
    """Exact integral division ``a div b`` (decimal or integer operands, non-negative here)."""
    return F.call_function("div", a, b)


def capacity_by_mean_balance(txns: DataFrame, by_year: bool = False) -> DataFrame:
    """Capacity per month number sized from each customer's mean running monthly balance.

    Per customer, month number and year: ``flow``. ``running`` accumulates flows by month number
    (years ignored, one month number of two years counting together, undated rows first), or by
    calendar month with ``by_year``. Each customer's ``mean`` of ``running`` over their rows is
    held exactly at four decimals (half away from zero), added over the customer-month rows of
    each month and rounded half away from zero to a whole number. Integer arithmetic on 10^-4
    units keeps the sum independent of row order.
    """
    d = F.col("txn_date")
    ledger = prepare(txns)
    months = ledger.groupBy(
        "customer_id", F.month(d).alias("month_id"), F.year(d).alias("year")
    ).agg(F.sum("signed").alias("flow"))
    order = (F.col("year") * 12 + F.col("month_id")) if by_year else F.col("month_id")
    upto = Window.partitionBy("customer_id").orderBy(order).rangeBetween(*_UPTO)
    whole = Window.partitionBy("customer_id")
    months = months.withColumn("running", F.sum("flow").over(upto))
    s = F.sum(F.col("running").cast("decimal(38,0)")).over(whole)
    n = F.count("running").over(whole)
    mean_e4 = F.when(n > 0, F.signum(s).cast("bigint") * _int_div(F.abs(s) * 20000 + n, n * 2))
    months = months.withColumn("mean_e4", mean_e4)
    group = ["year", "month_id"] if by_year else ["month_id"]
    total = F.sum(F.col("mean_e4").cast("decimal(38,0)"))
    sized = months.groupBy(*group).agg(total.alias("total_e4"))
    t = F.col("total_e4")
    capacity = F.signum(t).cast("bigint") * _int_div(F.abs(t) * 2 + 10000, F.lit(20000))
    return sized.select(*group, capacity.cast("bigint").alias("capacity"))


def capacity_by_mean_balance_by_year(txns: DataFrame) -> DataFrame:
    return capacity_by_mean_balance(txns, by_year=True)


def _active_months(txns: DataFrame) -> DataFrame:
    """Sparse customer-months with type counts, flow, closing balance and the months each one
    covers until the next active month (or the ledger's last month)."""
    dated = _dated(txns)
    t = F.col("txn_type")
    months = dated.groupBy("customer_id", month_start("txn_date").alias("month_start")).agg(
        F.count_if(t == "deposit").alias("deposit_count"),
        F.count_if(t == "purchase").alias("purchase_count"),
        F.count_if(t == "withdrawal").alias("withdrawal_count"),
        F.coalesce(F.sum("signed"), F.lit(0)).alias("net_flow"),
    )
    w = Window.partitionBy("customer_id").orderBy("month_start")
    last_month = month_start(last_date(dated))
    balance = F.sum("net_flow").over(w.rowsBetween(*_UPTO))
    return months.withColumns(
        {
            "closing_balance": balance,
            "next_balance": F.lead(balance).over(w),
            "covers_to": F.coalesce(F.add_months(F.lead("month_start").over(w), -1), last_month),
        }
    )


def _fill_idle(active: DataFrame) -> DataFrame:
    return active.select(
        "*",
        F.posexplode(F.sequence("month_start", "covers_to", one_month())).alias("offset", "month"),
    )


def closing_balances(txns: DataFrame) -> DataFrame:
    """Cumulative month-end balance per customer for every month from their first dated month to
    the ledger's last month; idle months repeat the previous balance."""
    filled = _fill_idle(_active_months(txns))
    return filled.select(
        "customer_id",
        F.last_day("month").alias("month_end"),
        F.col("closing_balance").alias("balance"),
    )


def next_month_balance(txns: DataFrame) -> DataFrame:
    """:func:`closing_balances` beside the following month's balance (NULL on the last)."""
    filled = _fill_idle(_active_months(txns))
    nxt = F.when(F.col("month") < F.col("covers_to"), F.col("closing_balance")).otherwise(
        F.col("next_balance")
    )
    return filled.select(
        "customer_id",
        F.last_day("month").alias("month_end"),
        F.col("closing_balance").alias("balance"),
        nxt.alias("next_balance"),
    )


def monthly_customer_statement(txns: DataFrame) -> DataFrame:
    """Monthly statement per customer for every month of their calendar: type counts, net flow
    and closing balance; idle months carry the balance with zero counts and flow."""
    filled = _fill_idle(_active_months(txns))
    first = F.col("offset") == 0

    def own(c: str) -> Column:
        return F.when(first, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c)

    return filled.select(
        "customer_id",
        F.last_day("month").alias("month_end"),
        own("deposit_count"),
        own("purchase_count"),
        own("withdrawal_count"),
        own("net_flow"),
        "closing_balance",
    )


__all__ = [
    "capacity_by_mean_balance",
    "capacity_by_mean_balance_by_year",
    "capacity_by_monthly_peak",
    "capacity_by_monthly_peak_by_year",
    "capacity_by_previous_close",
    "capacity_by_trailing_mean",
    "capacity_realtime",
    "closing_balances",
    "monthly_customer_statement",
    "next_month_balance",
    "overdraft_days",
    "trailing_mean_balance",
]


def capacity_by_node(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per month end, region and node: the floored balances of the customers held there that day.

    A customer held by several nodes counts fully in each, one held by none under NULL. An
    allocation is expanded to the month ends it covers within the ledger's span, never to days.
    """
    dated = _dated(txns)
    closing = closing_balances(txns)
    bounds = date_bounds(dated)
    inside = nodes.select(
        "customer_id",
        "region_id",
        "node_id",
        F.greatest("start_date", month_start(bounds["lo"])).alias("start"),
        F.least("end_date", F.last_day(bounds["hi"])).alias("stop"),
    ).where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start") <= F.col("stop")))
    held = (
        inside.withColumn("m", F.explode(months_between_dates(F.col("start"), F.col("stop"))))
        .withColumn("month_end", F.last_day("m"))
        .where(F.col("month_end").between(F.col("start"), F.col("stop")))
        .select("customer_id", "month_end", "region_id", "node_id")
        .distinct()
    )
    return (
        closing.join(held, ["customer_id", "month_end"], "left")
        .groupBy("month_end", "region_id", "node_id")
        .agg(F.sum(F.greatest("balance", F.lit(0))).cast("bigint").alias("capacity"))
    )
