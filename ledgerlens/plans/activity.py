"""Transaction activity: counts and unsigned totals by type, customer and month.

All of these are grouped aggregates. Spark computes them with a map-side partial aggregate
before the shuffle, so a customer who owns a large share of the ledger costs one partial row per
input partition, not one task holding all of their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import month_name, normalized_type
from ledgerlens.operators.ledger import exact_mean


def _typed(txns: DataFrame) -> DataFrame:
    return txns.select(
        "customer_id", "txn_date", normalized_type().alias("txn_type"), "txn_amount"
    )


def _name_of_month(month_id: str | Column = "month_id") -> Column:
    m = F.col(month_id) if isinstance(month_id, str) else month_id
    return month_name(F.make_date(F.lit(2000), m, F.lit(1)))


def _type_counters() -> list[Column]:
    t = F.col("txn_type")
    return [
        F.count_if(t == "deposit").alias("deposit_count"),
        F.count_if(t == "purchase").alias("purchase_count"),
        F.count_if(t == "withdrawal").alias("withdrawal_count"),
    ]


def txn_type_totals(txns: DataFrame) -> DataFrame:
    """Count of rows with a type and unsigned total amount per normalized type (NULL a group)."""
    return _typed(txns).groupBy("txn_type").agg(
        F.count("txn_type").alias("txn_count"), F.sum("txn_amount").alias("total_amount")
    )


def customer_type_totals(txns: DataFrame) -> DataFrame:
    """Count and unsigned total per customer and normalized type."""
    return _typed(txns).groupBy("customer_id", "txn_type").agg(
        F.count("txn_type").alias("txn_count"), F.sum("txn_amount").alias("total_amount")
    )


def mean_customer_totals(txns: DataFrame, txn_type: str = "deposit") -> DataFrame:
    """Mean per-customer count and total of one type over the customers who have it.

    One row when some customer has the type, no row otherwise.
    """
    per_customer = (
        _typed(txns)
        .where(F.col("txn_type") == txn_type)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("txn_amount").alias("total"))
    )
    return (
        per_customer.agg(
            F.count(F.lit(1)).alias("customers"),
            exact_mean("n").alias("avg_txn_count"),
            exact_mean("total").alias("avg_total_amount"),
        )
        .where(F.col("customers") > 0)
        .select(F.lit(txn_type).alias("txn_type"), "avg_txn_count", "avg_total_amount")
    )


def customer_type_counts(txns: DataFrame) -> DataFrame:
    """Deposit, purchase and withdrawal counters per customer and type.

    Because the type is a grouping key, at most one counter is non-zero on a row.
    """
    return _typed(txns).groupBy("customer_id", "txn_type").agg(*_type_counters())


def _month_keys(by_year: bool) -> list[Column]:
    d = F.col("txn_date")
    keys = [F.month(d).alias("month_id")]
    return [F.year(d).alias("year"), *keys] if by_year else keys


def monthly_type_counts(txns: DataFrame, by_year: bool = False) -> DataFrame:
    """Type counters per customer and month number; ``by_year`` keeps years apart."""
    counts = _typed(txns).groupBy("customer_id", *_month_keys(by_year)).agg(*_type_counters())
    head = ["customer_id", "year", "month_id"] if by_year else ["customer_id", "month_id"]
    return counts.select(
        *head,
        _name_of_month().alias("month_name"),
        "deposit_count",
        "purchase_count",
        "withdrawal_count",
    )


def monthly_active_customers(
    txns: DataFrame, min_deposits: int = 2, by_year: bool = False
) -> DataFrame:
    """Per month, the customers with ``min_deposits``+ deposits and a purchase or withdrawal."""
    counts = _typed(txns).groupBy("customer_id", *_month_keys(by_year)).agg(*_type_counters())
    active = counts.where(
        (F.col("deposit_count") >= min_deposits)
        & ((F.col("purchase_count") + F.col("withdrawal_count")) >= 1)
    )
    # customer_id is a grouping key of ``counts``, so each row is a distinct customer.
    head = ["year", "month_id"] if by_year else ["month_id"]
    return (
        active.groupBy(*head)
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .select(*head, _name_of_month().alias("month_name"), "customer_count")
    )


def observed_months(txns: DataFrame) -> DataFrame:
    """Distinct calendar months of the ledger (one all-NULL row if some date is NULL)."""
    d = F.col("txn_date")
    return (
        txns.select(F.month(d).alias("month_id"), F.year(d).alias("year"))
        .distinct()
        .select("month_id", _name_of_month().alias("month_name"), "year")
    )


def observed_days(txns: DataFrame) -> DataFrame:
    """Distinct days of the month, largest first, a NULL day last."""
    return (
        txns.select(F.dayofmonth("txn_date").alias("day"))
        .distinct()
        .orderBy(F.col("day").desc_nulls_last())
    )
