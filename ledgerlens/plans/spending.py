"""Purchases and withdrawals far above what the customer usually spent until then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import prepare
from ledgerlens.operators.partitions import spread
from ledgerlens.sources.tables import write_table

#: Amounts are narrowed down by this many bits at a time, that is to one of 16 ranges.
STEP_BITS = 4
_DAY = ["customer_id", "txn_date"]


def amounts_by_rank(daily: DataFrame, ranks: DataFrame) -> DataFrame:
    """The ``rank``-th smallest amount of a customer before a day, for each row of ``ranks``.

    ``daily`` has ``customer_id, txn_date, txn_amount, n`` with positive amounts, ``ranks`` has
    ``customer_id, txn_date, rank`` with ranks that exist. Returns ``customer_id, txn_date, amount``.

    All amounts start in one range. Each step splits the ranges in 16, counts the earlier amounts
    in each part, and goes on with the part that holds the wanted rank. A window holds one
    customer's days in one range, never all their amounts.
    """
    parts = 1 << STEP_BITS
    largest = daily.agg(F.max("txn_amount")).first()[0] or 0
    steps = -(-largest.bit_length() // STEP_BITS)
    found = ranks.select(*_DAY, "rank", F.lit(0).cast("bigint").alias("range"))
    earlier = Window.partitionBy("customer_id", "range").orderBy(F.unix_date("txn_date")).rangeBetween(Window.unboundedPreceding, -1)
    for step in reversed(range(steps)):
        piece = F.shiftright("txn_amount", step * STEP_BITS)
        split = daily.select(*_DAY, "n", F.shiftright(piece, STEP_BITS).alias("range"), piece.bitwiseAND(parts - 1).alias("part"))
        counts = split.groupBy(*_DAY, "range").agg(*(F.sum(F.when(F.col("part") <= p, F.col("n"))).alias(f"upto{p}") for p in range(parts)))
        seen = F.array(F.lit(0).cast("bigint"), *(F.coalesce(F.sum(f"upto{p}").over(earlier), F.lit(0)) for p in range(parts)))
        both = found.unionByName(counts, allowMissingColumns=True).select(*_DAY, "rank", "range", seen.alias("seen")).where("rank IS NOT NULL")
        both = both.withColumn("part", F.size(F.filter("seen", lambda n: n < F.col("rank"))) - 1)
        found = both.select(*_DAY, (F.col("rank") - F.col("seen")[F.col("part")]).alias("rank"), (F.col("range") * parts + F.col("part")).alias("range"))
    return found.select(*_DAY, F.col("range").alias("amount"))


def unusual_spending(txns: DataFrame, factor: float = 10, min_history: int = 10) -> DataFrame:
    """Purchases and withdrawals of more than ``factor`` times the median of those on earlier days.

    Customers need at least ``min_history`` earlier ones. Rows that repeat a ``txn_id`` are one
    transaction; those without date or positive amount are left out.
    """
    spark = txns.sparkSession
    spent = prepare(txns, None).where("txn_type IN ('purchase', 'withdrawal') AND txn_date IS NOT NULL AND txn_amount > 0")
    spent = spent.dropDuplicates(["txn_id"]).select("txn_id", *_DAY, "txn_amount")
    spent = write_table(spark, spent, "spending")
    daily = write_table(spark, spent.groupBy(*_DAY, "txn_amount").agg(F.count("*").alias("n")), "daily_spending")

    earlier = Window.partitionBy("customer_id").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)
    days = daily.groupBy(*_DAY).agg(F.sum("n").alias("n"), F.min("txn_amount").alias("least"), F.max("txn_amount").alias("most"))
    days = spread(days, "customer_id").select(*_DAY, "most", F.sum("n").over(earlier).alias("history"), F.min("least").over(earlier).alias("least"))
    # A median is never below the least amount, so most days need none.
    days = days.where((F.col("history") >= max(1, min_history)) & (F.col("most") > F.col("least") * factor))
    middle = F.array(F.expr("(history + 1) div 2"), F.expr("history div 2 + 1"))
    ranks = write_table(spark, days.select(*_DAY, F.explode(middle).alias("rank")), "spending_ranks")
    # Few customers have such days; the amounts of the others are not counted again and again.
    asked = daily.join(ranks.select("customer_id").distinct(), "customer_id", "left_semi")
    usual = amounts_by_rank(write_table(spark, asked, "asked_spending"), ranks)
    usual = usual.groupBy(*_DAY).agg(F.avg("amount").alias("usual_amount"))
    return spent.join(usual, _DAY).where(F.col("txn_amount") > F.col("usual_amount") * factor).select("txn_id", *_DAY, "txn_amount", "usual_amount")
