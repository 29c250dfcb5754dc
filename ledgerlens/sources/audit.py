"""Audit of the source tables: find faulty rows, count them by fault and set them aside.

Identical transactions are counted together before they are dealt, so one delivered many times costs no
more than one. Allocations are dealt once, by customer and start day, for their copies and overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import normalized_type
from ledgerlens.functions.columns import KNOWN_TYPES
from ledgerlens.operators.partitions import spread
from ledgerlens.sources.tables import Source, scan_feed, scan_nodes, scan_regions, scan_transactions, write_table

TRANSACTION_FAULTS = ("missing_date", "missing_amount", "unknown_type", "negative_amount", "repeated")
ALLOCATION_FAULTS = ("missing_value", "unknown_region", "ends_before_start", "overlap", "repeated")
#: Faults that each table is searched for.
FAULTS = {"customer_transactions": TRANSACTION_FAULTS, "txn_feed": TRANSACTION_FAULTS, "customer_nodes": ALLOCATION_FAULTS}


def _distinct_rows(table: DataFrame) -> DataFrame:
    return table.groupBy(*table.columns).agg(F.count("*").alias("copies"))


def _faulty(rows: DataFrame, name: str, conditions: dict[str, Column]) -> DataFrame:
    """The rows with a fault, as the quarantine table has them."""
    conditions = conditions | {"repeated": F.col("copies") > 1}
    faults = F.array_compact(F.array(*(F.when(conditions[fault], F.lit(fault)) for fault in FAULTS[name])))
    values = F.struct(*(c for c in rows.columns if c not in ("copies", "overlaps", "region_known")))
    kind = "allocation" if name == "customer_nodes" else "transaction"
    out = rows.select(F.lit(name).alias("table_name"), faults.alias("faults"), "copies", values.alias(kind))
    return out.where(F.size("faults") > 0)


def faulty_transactions(txns: DataFrame, name: str) -> DataFrame:
    """Distinct faulty rows of the ledger or the delivery feed."""
    kind = normalized_type()
    conditions = {
        "missing_date": F.col("txn_date").isNull(),
        "missing_amount": F.col("txn_amount").isNull(),
        "unknown_type": kind.isNull() | ~kind.isin(*KNOWN_TYPES),
        "negative_amount": F.col("txn_amount") < 0,
    }
    rows = _distinct_rows(txns)
    if "received_at" not in txns.columns:
        rows = rows.withColumn("received_at", F.lit(None).cast("timestamp"))
    return _faulty(rows, name, conditions)


def _overlaps(nodes: DataFrame) -> DataFrame:
    """The distinct rows of known customers with their ``copies`` and whether each one ``overlaps`` another.

    Whether a row shares a day with another of its customer follows from the latest end among
    earlier starts and from the next start. Both are found on one row per customer and start
    day, so no rows are paired and no customer's rows have to fit into one task. Only starts where
    rows meet are joined back.
    """
    rows = spread(nodes.where("customer_id IS NOT NULL"), "customer_id", "start_date")
    same_row = Window.partitionBy("customer_id", "start_date", "end_date", "region_id", "node_id")
    rows = rows.withColumn("copy", F.row_number().over(same_row.orderBy("node_id"))).withColumn("copies", F.count("*").over(same_row)).where("copy = 1").drop("copy")
    holds = F.col("start_date") <= F.col("end_date")
    # No row is filtered out before the windows, so that both sides of the join read one exchange.
    same_start = Window.partitionBy("customer_id", "start_date")
    starts = rows.select(
        "customer_id",
        "start_date",
        F.row_number().over(same_start.orderBy("end_date", "region_id", "node_id")).alias("place"),
        F.max(F.when(holds, F.col("end_date"))).over(same_start).alias("reach"),
        (F.count_if(holds).over(same_start) > 1).alias("shared"),
    ).where("place = 1 AND reach IS NOT NULL")
    w = Window.partitionBy("customer_id").orderBy("start_date")
    reached = F.max("reach").over(w.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("start_date")
    starts = starts.select(
        "customer_id",
        "start_date",
        "reach",
        (F.col("shared") | F.coalesce(reached, F.lit(False))).alias("met"),
        F.lead("start_date").over(w).alias("next_start"),
    )
    meeting = starts.where("met OR next_start <= reach").drop("reach")
    met = F.coalesce(F.col("met"), F.lit(False)) | F.coalesce(F.col("next_start") <= F.col("end_date"), F.lit(False))
    return rows.join(meeting, ["customer_id", "start_date"], "left").select(*nodes.columns, "copies", (holds & met).alias("overlaps"))


def faulty_allocations(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct faulty rows of the allocation history."""
    unowned = _distinct_rows(nodes.where("customer_id IS NULL")).withColumn("overlaps", F.lit(False))
    rows = _overlaps(nodes).unionByName(unowned)
    known = regions.select("region_id").distinct().withColumn("region_known", F.lit(True))
    rows = rows.join(known, "region_id", "left").select(*nodes.columns, "copies", "overlaps", "region_known")
    missing = F.lit(False)
    for column in nodes.columns:
        missing |= F.col(column).isNull()
    conditions = {
        "missing_value": missing,
        "unknown_region": F.col("region_id").isNotNull() & F.col("region_known").isNull(),
        "ends_before_start": F.col("end_date") < F.col("start_date"),
        "overlap": F.col("overlaps"),
    }
    return _faulty(rows, "customer_nodes", conditions)


def count_faults(quarantine: DataFrame) -> DataFrame:
    """Rows of each table by fault, 0 where none has it. Of repeated rows, the first is no fault."""
    found = quarantine.select("table_name", F.explode("faults").alias("fault"), "copies")
    rows = F.col("copies") - F.when(F.col("fault") == "repeated", 1).otherwise(0)
    counts = found.groupBy("table_name", "fault").agg(F.sum(rows).alias("row_count"))
    every = quarantine.sparkSession.createDataFrame([(t, f) for t, faults in FAULTS.items() for f in faults], "table_name string, fault string")
    return every.join(counts, ["table_name", "fault"], "left").select("table_name", "fault", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def audit_source_tables(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Write every faulty row to the table ``quarantine`` and return the number of rows by fault.

    The quarantine has ``table_name, faults, copies`` and the row itself, as the struct
    ``transaction`` or ``allocation``; identical rows are one row with their number of copies.
    """
    ledger = faulty_transactions(scan_transactions(spark, source, recheck=True), "customer_transactions")
    feed = faulty_transactions(scan_feed(spark, source, recheck=True), "txn_feed")
    nodes = faulty_allocations(scan_nodes(spark, source, recheck=True), scan_regions(spark, source, recheck=True))
    faulty = ledger.unionByName(feed).unionByName(nodes, allowMissingColumns=True)
    return count_faults(write_table(spark, faulty, "quarantine", target))
