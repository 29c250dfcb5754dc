"""Business by region: ledger days matched with where the customer was held that day.

A customer's ledger rows are first summed per day and their allocations merged into disjoint
stays per region, so matching both compares at most days with stays of one customer. No
allocation is expanded into days, and a customer with a large share of the ledger counts no more
rows than the ledger has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.calendar import date_bounds
from ledgerlens.operators.ledger import prepare

TYPES = ("deposit", "purchase", "withdrawal")


def region_stays(nodes: DataFrame) -> DataFrame:
    """Disjoint intervals ``customer_id, region_id, first_day, last_day`` that allocations cover.

    Overlapping, adjacent and repeated allocations of one region become one stay. Allocations
    with a NULL date cover nothing; a NULL region is a region of its own.
    """
    covering = nodes.where(F.col("start_date") <= F.col("end_date"))
    starts = covering.groupBy("customer_id", "region_id", "start_date").agg(F.max("end_date").alias("end_date"))
    w = Window.partitionBy("customer_id", "region_id").orderBy("start_date")
    reach = F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    begins = starts.withColumn("begins", F.when(reach >= F.date_sub("start_date", 1), 0).otherwise(1))
    numbered = begins.withColumn("stay", F.sum("begins").over(w))
    stays = numbered.groupBy("customer_id", "region_id", "stay")
    return stays.agg(F.min("start_date").alias("first_day"), F.max("end_date").alias("last_day")).drop("stay")


def activity_by_region(txns: DataFrame, nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per month and region: active customers and unsigned totals per transaction type.

    A day's rows count in every region that held the customer that day, and under NULL if none
    did. Undated rows are left out.
    """
    dated = prepare(txns, None).where(F.col("txn_date").isNotNull())
    totals = [F.sum(F.when(F.col("txn_type") == t, F.col("txn_amount"))).alias(f"{t}_total") for t in TYPES]
    days = dated.groupBy("customer_id", "txn_date").agg(*totals)
    bounds = date_bounds(dated)
    within = nodes.where((F.col("start_date") <= bounds["hi"]) & (F.col("end_date") >= bounds["lo"]))
    stays = region_stays(within).withColumnRenamed("customer_id", "held_id")
    held = (F.col("customer_id") == F.col("held_id")) & F.col("txn_date").between(F.col("first_day"), F.col("last_day"))
    sums = [F.sum(f"{t}_total").alias(f"{t}_total") for t in TYPES]
    month_end = F.last_day("txn_date").alias("month_end")
    customers = days.join(stays, held, "left").groupBy(month_end, "region_id", "customer_id").agg(*sums)
    by_region = customers.groupBy("month_end", "region_id").agg(F.count("*").alias("active_customers"), *sums)
    return by_region.join(regions.select("region_id", "region_name"), "region_id", "left").select(
        "month_end",
        "region_id",
        "region_name",
        "active_customers",
        *(F.coalesce(f"{t}_total", F.lit(0)).cast("bigint").alias(f"{t}_total") for t in TYPES),
    )
