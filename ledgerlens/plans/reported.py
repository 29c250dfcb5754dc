"""Month-end balances as they were known that day, beside what is known now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import normalized_type, signed_amount
from ledgerlens.operators.calendar import last_date, month_start, one_month

#: When ledger rows became known: before every delivery.
FROM_THE_START = "timestamp'0001-01-01 00:00:00+00:00'"


def transaction_versions(txns: DataFrame, feed: DataFrame) -> DataFrame:
    """Every dated version of every transaction, with the months from and until which it was known.

    A ledger row is known from the start; each delivery replaces the version before it, and the
    last is never replaced (NULL). Of copies of a row, all but one are replaced at once. Months are
    those of UTC.
    """
    columns = ["txn_id", "customer_id", "txn_date", "signed"]
    strict = signed_amount("strict", normalized_type())
    ledger = txns.withColumns({"signed": strict, "known_at": F.expr(FROM_THE_START)})
    feed = feed.withColumns({"signed": strict, "known_at": F.col("received_at")})
    rows = ledger.select(*columns, "known_at").unionByName(feed.select(*columns, "known_at"))
    replaced = F.lead("known_at").over(Window.partitionBy("txn_id").orderBy("known_at"))

    def month(moment: Column) -> Column:
        return month_start(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int")))

    rows = rows.withColumn("replaced_at", replaced).where(F.col("txn_date").isNotNull())
    return rows.select(
        "customer_id",
        month_start("txn_date").alias("month"),
        F.coalesce("signed", F.lit(0)).alias("signed"),
        month(F.col("known_at")).alias("known"),
        month(F.col("replaced_at")).alias("replaced"),
    )


def balances_as_reported(txns: DataFrame, feed: DataFrame) -> DataFrame:
    """Per customer and month: the balance as known at the month's end, and as known now.

    A version counts in the reported balances from the month in which it is both dated and known
    until the month in which it is replaced. So each version adds at most three entries to its
    customer's months, and running totals over these give all balances; no month end looks at
    the versions again.
    """
    signed, nothing = F.col("signed"), F.lit(0).cast("bigint")
    versions = transaction_versions(txns, feed)
    since = F.greatest("month", "known")
    counts = F.col("replaced").isNull() | (since < F.col("replaced"))

    def entry(month: Column, reported: Column, current: Column) -> Column:
        return F.struct(month.alias("month"), reported.alias("reported"), current.alias("current"))

    entries = F.array(
        entry(F.col("month"), nothing, F.when(F.col("replaced").isNull(), signed).otherwise(0)),
        F.when(counts, entry(since, signed, nothing)),
        F.when(counts & F.col("replaced").isNotNull(), entry(F.col("replaced"), -signed, nothing)),
    )
    last = month_start(F.greatest(last_date(txns), last_date(feed)))
    months = versions.select("customer_id", F.inline(F.array_compact(entries))).where(F.col("month") <= last)
    months = months.groupBy("customer_id", "month").agg(F.sum("reported").alias("reported"), F.sum("current").alias("current"))
    w = Window.partitionBy("customer_id").orderBy("month")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = months.select(
        "customer_id",
        F.sum("reported").over(upto).alias("reported_balance"),
        F.sum("current").over(upto).alias("current_balance"),
        F.sequence("month", F.coalesce(F.add_months(F.lead("month").over(w), -1), last), one_month()).alias("months"),
    )
    return filled.select("customer_id", F.explode("months").alias("month"), "reported_balance", "current_balance").select(
        "customer_id", F.last_day("month").alias("month_end"), "reported_balance", "current_balance"
    )
