"""Ingest jobs: read a raw table under its declared schema, normalize it, write it as a table.

The written folder holds ``<table>.parquet`` entries, so it is itself a source folder that the
analyses (or another ingest) can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import normalized_type
from ledgerlens.sources.tables import (
    Source,
    scan_feed,
    scan_nodes,
    scan_regions,
    scan_transactions,
    write_table,
)

LEDGER_COLUMNS = ["txn_id", "customer_id", "txn_date", "txn_type", "txn_amount"]


def normalize_ledger(txns: DataFrame) -> DataFrame:
    """Ledger rows with the type trimmed and lower-cased; every other value unchanged."""
    return txns.select(
        "txn_id", "customer_id", "txn_date", normalized_type().alias("txn_type"), "txn_amount"
    )


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with normalized types, rows identical in all six columns kept once.

    Rows that share ``(txn_id, received_at)`` are copies, so de-duplicating on that key is the
    same as on all columns and shuffles only what the key needs.
    """
    return feed.withColumn("txn_type", normalized_type()).dropDuplicates(["txn_id", "received_at"])


def ingest_transactions(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Write the normalized ledger table ``customer_transactions``; repeated rows are kept."""
    return write_table(
        spark, normalize_ledger(scan_transactions(spark, source, recheck=True)), "customer_transactions", target
    )


def ingest_allocations(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Write the allocation table ``customer_nodes`` unchanged (dirty rows included)."""
    return write_table(spark, scan_nodes(spark, source, recheck=True), "customer_nodes", target)


def ingest_regions(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Write the region dimension ``regions`` unchanged."""
    return write_table(spark, scan_regions(spark, source, recheck=True), "regions", target)


def ingest_feed(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Write the normalized delivery feed ``txn_feed`` without outright duplicate deliveries."""
    return write_table(spark, normalize_feed(scan_feed(spark, source, recheck=True)), "txn_feed", target)


def merge_feed(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the ledger, one row per ``txn_id``.

    A transaction id present in the feed takes its latest delivered row wholesale (NULLs
    included); otherwise the ledger row stays, repeated copies collapsing to one. One
    ``groupBy(txn_id)`` with ``max_by`` picks the winner: a feed row ranks above any ledger row,
    and a later ``received_at`` above an earlier one. Copies of a delivery are identical, so
    they need no separate de-duplication: the feed and the ledger are shuffled once, by
    ``txn_id``, and partial aggregation keeps that to one row per id and input partition.
    """
    ranked_ledger = normalize_ledger(ledger).select(
        *LEDGER_COLUMNS, F.lit(0).alias("from_feed"), F.lit(None).cast("timestamp").alias("received_at")
    )
    ranked_feed = feed.withColumn("txn_type", normalized_type()).select(
        *LEDGER_COLUMNS, F.lit(1).alias("from_feed"), "received_at"
    )
    both = ranked_ledger.unionByName(ranked_feed)
    row = F.struct(*[F.col(c) for c in LEDGER_COLUMNS[1:]])
    rank = F.struct("from_feed", "received_at")
    merged = both.groupBy("txn_id").agg(F.max_by(row, rank).alias("row"))
    return merged.select("txn_id", *[F.col("row")[c].alias(c) for c in LEDGER_COLUMNS[1:]])


def merge_feed_into_ledger(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the merged ledger table ``customer_transactions`` from a source's ledger and feed."""
    merged = merge_feed(scan_transactions(spark, source, recheck=True), scan_feed(spark, source, recheck=True))
    return write_table(spark, merged, "customer_transactions", target)
