"""Repair of the allocation history: one place per customer and day, and no missing date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.partitions import spread
from ledgerlens.sources.tables import Source, scan_nodes, write_table

#: The end date of an allocation that still holds.
OPEN_END = dt.date(9999, 12, 31)


def _missing_starts(nodes: DataFrame) -> DataFrame:
    """The allocations with an end date only, and as ``start`` the day after the customer's latest earlier end.

    Only the ends of customers with such an allocation are compared. A window holds each end date once,
    so no more rows than there are days.
    """
    missing = nodes.where("start_date IS NULL AND end_date IS NOT NULL")
    ends = nodes.where("end_date IS NOT NULL").select("customer_id", "end_date")
    ends = spread(ends.join(missing.select("customer_id"), "customer_id", "left_semi"), "customer_id", "end_date").distinct()
    before = F.lag("end_date").over(Window.partitionBy("customer_id").orderBy("end_date"))
    starts = ends.withColumn("start", F.date_add(before, 1))
    return missing.join(starts, ["customer_id", "end_date"], "left").select(*nodes.columns, "start")


def judge_allocations(nodes: DataFrame) -> DataFrame:
    """The distinct allocations with a ``start``, the missing ones filled in, and a ``fault``.

    A missing start is the day after the customer's latest end before the row's own end. Faults
    are ``no_dates``, ``ends_before_start``, ``unknown_start`` where there is no such end, and
    ``same_start`` where another allocation of that start is kept: the one that ends last, then
    that with the largest region and node. Sound rows have none. No row without a customer is kept.

    Rows are dealt once, by customer and start, which brings together copies and rivals. One sort then
    serves both; ``distinct`` would keep the rows in memory beside it.
    """
    dated = nodes.where("start_date IS NOT NULL OR end_date IS NULL").withColumn("start", F.col("start_date"))
    rows = spread(dated.unionByName(_missing_starts(nodes)), "customer_id", "start")
    copies = Window.partitionBy("customer_id", "start", "start_date", "end_date", "region_id", "node_id").orderBy("node_id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    fault = (
        F.when(F.col("start_date").isNull() & F.col("end_date").isNull(), "no_dates")
        .when(F.col("end_date") < F.col("start_date"), "ends_before_start")
        .when(F.col("start").isNull(), "unknown_start")
    )
    place = F.struct("end_date", "region_id", "node_id")
    kept = F.max(F.when(fault.isNull(), place)).over(Window.partitionBy("customer_id", "start"))
    beaten = F.col("customer_id").isNull() | ~place.eqNullSafe(kept)
    return rows.select(*nodes.columns, "start", F.coalesce(fault, F.when(beaten, "same_start")).alias("fault"))


def close_allocations(judged: DataFrame) -> DataFrame:
    """The sound allocations, each ended before the customer's next one starts.

    Sound rows of one customer and start are alike, and one of them is left. There are at most two, one
    of them with a start that was missing, so a window holds no more than two rows a day.
    """
    sound = judged.where("fault IS NULL").select("customer_id", "region_id", "node_id", F.col("start").alias("start_date"), "end_date")
    following = F.lead("start_date").over(Window.partitionBy("customer_id").orderBy("start_date"))
    last = sound.withColumn("following", following).where("following IS NULL OR following > start_date")
    # ``least`` skips NULLs: a missing end, or no next allocation.
    return last.withColumn("end_date", F.coalesce(F.least("end_date", F.date_sub("following", 1)), F.lit(OPEN_END))).select(
        "customer_id", "region_id", "node_id", "start_date", "end_date"
    )


def repair_allocation_history(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Write the repaired ``customer_nodes`` and return it.

    The distinct rows left out go to the table ``allocations_left_out`` with their ``fault``.
    """
    judged = write_table(spark, judge_allocations(scan_nodes(spark, source, recheck=True)), "judged_allocations")
    write_table(spark, judged.where("fault IS NOT NULL").drop("start"), "allocations_left_out", target)
    return write_table(spark, close_allocations(judged), "customer_nodes", target)
