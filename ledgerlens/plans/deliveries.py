"""What deliveries change in months that are already booked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import normalized_type, signed_amount

_VERSION = ["customer_id", "txn_date", "txn_type", "txn_amount"]


def _signed(version: str) -> Column:
    return F.coalesce(F.col(f"{version}.signed"), F.lit(0))


def delivery_effect_by_month(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Per booking month, the new, late and corrected transactions and their effect on net flow.

    A transaction's first version is its ledger row or, if it is new, its earliest delivery;
    its final version is the latest delivery. New ones are late if they arrive after the month
    they are booked in. A correction changes the owner, date, type or amount. Ledger and feed
    are each reduced to one row per ``txn_id`` and joined once.
    """
    version = F.struct(*_VERSION, "signed")
    clean = {"txn_type": normalized_type(), "txn_amount": F.col("txn_amount")}
    ledger = ledger.withColumns(clean).withColumn("signed", signed_amount("strict"))
    booked = ledger.groupBy("txn_id").agg(F.first(version).alias("booked"))
    feed = feed.withColumns(clean).withColumn("signed", signed_amount("strict"))
    delivered = feed.groupBy("txn_id").agg(
        F.min_by(version, "received_at").alias("earliest"),
        F.max_by(version, "received_at").alias("final"),
        F.min("received_at").alias("received_at"),
    )
    both = delivered.join(booked, "txn_id", "left").select(
        F.coalesce("booked", "earliest").alias("first"), "final", "received_at", F.col("booked").isNull().alias("new")
    )
    # Counted in seconds of UTC, whatever the session's time zone is.
    month_over = (F.unix_date(F.last_day("first.txn_date")) + 1).cast("long") * 86400
    late = F.col("new") & F.coalesce(F.unix_seconds("received_at") >= month_over, F.lit(False))
    same = F.struct(*[f"first.{c}" for c in _VERSION]).eqNullSafe(F.struct(*[f"final.{c}" for c in _VERSION]))

    def entry(version: str, new: Column, late: Column, corrected: Column, flow: Column) -> Column:
        return F.struct(
            F.last_day(f"{version}.txn_date").alias("month_end"),
            new.cast("bigint").alias("new"),
            late.cast("bigint").alias("late"),
            corrected.cast("bigint").alias("corrected"),
            F.when(late, _signed(version)).otherwise(0).alias("late_flow"),
            flow.alias("correction_flow"),
        )

    no = F.lit(False)
    entries = F.array(entry("first", F.col("new"), late, ~same, -_signed("first")), entry("final", no, no, no, _signed("final")))
    return (
        both.select(F.explode(entries).alias("e"))
        .groupBy("e.month_end")
        .agg(
            *[F.sum(f"e.{c}").cast("bigint").alias(f"{c}_count") for c in ("new", "late", "corrected")],
            *[F.sum(f"e.{c}").cast("bigint").alias(c) for c in ("late_flow", "correction_flow")],
        )
    )
