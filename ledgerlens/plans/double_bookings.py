"""Transactions that may have been booked twice under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import CHUNK_IDS, prepare

#: Transactions that can be each other's copy agree in these.
ALIKE = ("customer_id", "txn_type", "txn_amount")


def possible_double_bookings(txns: DataFrame, days: int = 3, chunk_ids: int = CHUNK_IDS) -> DataFrame:
    """Each transaction that follows one of equal customer, type and amount within ``days`` days.

    ``earlier_txn_id`` is the one just before it by date, then id. Rows that repeat a ``txn_id``
    are one transaction; those without date, type or amount are left out.

    Equal bookings of one day are split into ranges of ids, and a window per range finds the
    predecessors inside it. The first transaction of each range follows the last one of the range
    before, which takes only one row per range, so frequent amounts never fill one task.
    """
    rows = prepare(txns, None).dropna(subset=["txn_date", "txn_type", "txn_amount"])
    rows = rows.withColumn("chunk", F.expr(f"txn_id div {int(chunk_ids)}"))
    chunk = [*ALIKE, "txn_date", "chunk"]
    before = F.lag("txn_id").over(Window.partitionBy(*chunk).orderBy("txn_id"))
    # A copy of a row stands right behind it and would follow itself.
    inside = rows.withColumn("earlier_txn_id", before).where(F.col("earlier_txn_id") < F.col("txn_id"))
    ends = rows.groupBy(*chunk).agg(F.min("txn_id").alias("txn_id"), F.max("txn_id").alias("last_id"))
    order = Window.partitionBy(*ALIKE).orderBy("txn_date", "chunk")
    ends = ends.withColumns({"earlier_txn_id": F.lag("last_id").over(order), "earlier_date": F.lag("txn_date").over(order)})
    across = ends.where(F.datediff("txn_date", "earlier_date") <= days)
    columns = ["txn_id", "customer_id", "txn_date", "txn_type", "txn_amount", "earlier_txn_id"]
    return inside.select(columns).unionByName(across.select(columns))
