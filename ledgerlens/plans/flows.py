"""Monthly net flows and the two month-on-month shares built on them.

Net flows are grouped aggregates (partial aggregation before the shuffle). The shares compare a
customer's month with their previous active month through a ``lag`` over the customer-month
table, whose size per customer is bounded by the months in the ledger's span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_name
from ledgerlens.operators.ledger import prepare


def _month_end_flows(txns: DataFrame, rule: str, keep_undated: bool) -> DataFrame:
    ledger = prepare(txns, rule)
    if not keep_undated:
        ledger = ledger.where(F.col("txn_date").isNotNull())
    return ledger.groupBy("customer_id", F.last_day("txn_date").alias("month_end")).agg(
        F.sum("signed").alias("net_flow")
    )


def month_end_net_flow(txns: DataFrame) -> DataFrame:
    """Net flow inside each dated customer-month; unknown and NULL types count as debits."""
    return _month_end_flows(txns, "debit_default", keep_undated=False)


def month_end_net_flow_labelled(txns: DataFrame) -> DataFrame:
    """:func:`month_end_net_flow` with the month number and name of ``month_end``."""
    flows = _month_end_flows(txns, "debit_default", keep_undated=False)
    return flows.select(
        "customer_id",
        "month_end",
        F.month("month_end").alias("month_id"),
        month_name("month_end").alias("month_name"),
        "net_flow",
    )


def month_end_net_flow_credit_default(txns: DataFrame) -> DataFrame:
    """Net flow per customer-month with unknown types as credits; undated rows form a group."""
    return _month_end_flows(txns, "credit_default", keep_undated=True)


def monthly_net_flow(txns: DataFrame) -> DataFrame:
    """Net flow per customer and calendar month under the strict sign rule (other types 0)."""
    d = F.col("txn_date")
    flows = (
        prepare(txns, "strict")
        .groupBy("customer_id", F.year(d).alias("year"), F.month(d).alias("month_id"))
        .agg(F.sum("signed").alias("net_flow"))
    )
    return flows.select(
        "customer_id",
        month_name(F.make_date("year", "month_id", F.lit(1))).alias("month_name"),
        "year",
        "net_flow",
    )


def net_flow_decline_share(txns: DataFrame, threshold: float = 5) -> DataFrame:
    """Percent of depositing or withdrawing customers whose positive monthly net flow fell by
    more than ``threshold`` percent from their previous active month.

    Only deposit and withdrawal rows are read. ``prev`` is the previous month's flow before any
    filter; the test ``100 * (prev - cur) / cur > threshold`` is evaluated multiplied out, which
    is exact because ``cur > 0``.
    """
    ledger = prepare(txns, None).where(F.col("txn_type").isin("deposit", "withdrawal"))
    signed = F.when(F.col("txn_type") == "deposit", F.col("txn_amount")).otherwise(
        -F.col("txn_amount")
    )
    months = ledger.groupBy("customer_id", F.last_day("txn_date").alias("month_end")).agg(
        F.sum(signed).alias("cur")
    )
    prev = F.lag("cur").over(Window.partitionBy("customer_id").orderBy("month_end"))
    cur = F.col("cur")
    falls = (cur > 0) & ((prev - cur) * 100 > F.lit(threshold) * cur)
    customers = (
        months.withColumn("falls", F.when(falls, 1).otherwise(0))
        .groupBy("customer_id")
        .agg(F.max("falls").alias("qualifies"))
    )
    return customers.agg(
        F.try_divide(F.sum("qualifies") * F.lit(100.0), F.count(F.lit(1))).alias("pct_customers")
    )


def balance_growth_share(txns: DataFrame, threshold: int = 5) -> DataFrame:
    """Percent of all ledger customers whose cumulative month-end balance grew by more than
    ``threshold`` percent over their previous active month at least once, as text with two
    decimals (``50.00``).

    Balances use the credit-default sign rule and accumulate over dated rows. Growth is
    ``(close - prev) / prev * 100`` compared multiplied out (the comparison flips for a negative
    ``prev``), so exactly ``threshold`` never qualifies and no rounding can decide a case. A zero
    or missing ``prev`` never qualifies, which is also why undated rows cannot matter here.
    The percentage is rounded half up in integer arithmetic.
    """
    ledger = prepare(txns, "credit_default")
    months = (
        ledger.where(F.col("txn_date").isNotNull())
        .groupBy("customer_id", F.last_day("txn_date").alias("month_end"))
        .agg(F.sum("signed").alias("flow"))
    )
    by_month = Window.partitionBy("customer_id").orderBy("month_end")
    close = F.coalesce(
        F.sum("flow").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        F.lit(0),
    )
    months = months.withColumn("close", close).withColumn("prev", F.lag("close").over(by_month))
    change = (F.col("close") - F.col("prev")) * 100
    limit = F.lit(threshold) * F.col("prev")
    grows = F.when(F.col("prev") > 0, change > limit).when(F.col("prev") < 0, change < limit)
    qualifying = (
        months.withColumn("grows", F.when(grows, 1).otherwise(0))
        .groupBy("customer_id")
        .agg(F.max("grows").alias("qualifies"))
    )
    # The denominator counts every ledger customer, undated-only ones included; as a scalar
    # subquery it needs no join of two customer-sized tables.
    customers = ledger.select(F.count_distinct("customer_id")).scalar()
    counts = qualifying.agg(F.coalesce(F.sum("qualifies"), F.lit(0)).alias("q")).select(
        "q", customers.alias("n")
    )
    # Hundredths of a percent, rounded half up: floor((20000 q + n) / 2n).
    hundredths = F.expr("(q * 20000 + n) div (2 * n)")
    text = (hundredths.cast("decimal(20,0)") / 100).cast("decimal(22,2)").cast("string")
    return counts.select(F.when(F.col("n") > 0, text).alias("pct_customers"))
