"""How long customers stay active, and who is likely to stop.

Both analyses reduce the ledger to each customer's set of active months first: one small row per
customer, however many transactions they have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.calendar import last_date, month_start, months_between_dates

#: Months before the predicted one whose outcomes the risks are learned from.
TAUGHT_MONTHS = 3
#: Months up to the last active one in which regular activity is counted.
REGULAR_MONTHS = 6
#: Longer idle times count as this many months.
LONGEST_IDLE = 12
#: Customers' worth of weight that the rate of all customers with the same idle time has.
PRIOR_WEIGHT = 10


def customer_retention(txns: DataFrame) -> DataFrame:
    """Per cohort (month of customers' first transaction) and later month: how many are active.

    Every month from the cohort's own to the ledger's last has a row, active or not.
    """
    dated = txns.where(F.col("txn_date").isNotNull())
    customers = dated.groupBy("customer_id").agg(F.collect_set(month_start("txn_date")).alias("months"))
    seen = customers.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    active = seen.groupBy("cohort", "month").agg(F.count("*").alias("active_customers"))
    cohorts = active.where(F.col("cohort") == F.col("month")).select("cohort", F.col("active_customers").alias("cohort_size"))
    calendar = cohorts.select("*", F.explode(months_between_dates(F.col("cohort"), last_date(dated))).alias("month"))
    kept = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return calendar.join(active, ["cohort", "month"], "left").select(
        F.last_day("cohort").alias("cohort_month_end"),
        F.last_day("month").alias("month_end"),
        "cohort_size",
        kept.alias("active_customers"),
        (kept / F.col("cohort_size")).alias("retention"),
    )


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def _histories(customers: DataFrame) -> DataFrame:
    """Customers known before the month ``at`` with their idle months and regular activity until then."""
    month = F.col("at")
    past = F.filter("months", lambda m: m < month)
    last = F.array_max(past)
    return customers.where(F.size(past) > 0).select(
        "customer_id",
        F.least(month - last - 1, F.lit(LONGEST_IDLE)).alias("idle"),
        F.size(F.filter(past, lambda m: m > last - REGULAR_MONTHS)).alias("regular"),
        (~F.array_contains("months", month)).cast("int").alias("inactive"),
    )


def inactivity_risk(txns: DataFrame, month: dt.date | None = None) -> DataFrame:
    """Each known customer's probability of making no transaction in ``month``.

    ``month`` is any day of the calendar month to predict, by default that of the latest
    transaction; only rows before it are used. A risk is the share of customers who were inactive
    in the months before, among those who had then been idle as long and active as regularly.
    Few such customers are filled up with those who had only been idle as long.
    """
    dated = txns.where(F.col("txn_date").isNotNull())
    day = last_date(dated) if month is None else F.lit(month)
    target = _month_number(day)
    numbered = dated.where(F.col("txn_date") < month_start(day)).select("customer_id", _month_number(F.col("txn_date")).alias("m"))
    customers = numbered.groupBy("customer_id").agg(F.collect_set("m").alias("months"))
    taught = customers.select("*", F.explode(F.sequence(F.lit(1), F.lit(TAUGHT_MONTHS))).alias("ago")).withColumn("at", target - F.col("ago"))
    outcomes = _histories(taught).groupBy("idle", "regular").agg(F.sum("inactive").alias("lost"), F.count("*").alias("n"))
    alike = Window.partitionBy("idle")
    rate = (F.sum("lost").over(alike) + 1) / (F.sum("n").over(alike) + 2)
    rates = outcomes.select("idle", "regular", ((F.col("lost") + PRIOR_WEIGHT * rate) / (F.col("n") + PRIOR_WEIGHT)).alias("exact"))
    # Histories that did not occur before take the rate of the longest idle time up to theirs.
    by_idle = outcomes.groupBy("idle").agg(((F.sum("lost") + 1) / (F.sum("n") + 2)).alias("rate"))
    steps = by_idle.agg(F.array_sort(F.collect_list(F.struct("idle", "rate"))).alias("steps")).select("steps").scalar()
    known = _histories(customers.withColumn("at", target)).join(rates, ["idle", "regular"], "left").withColumn("steps", steps)
    nearest = F.try_element_at(F.filter("steps", lambda s: s["idle"] <= F.col("idle")), F.lit(-1))["rate"]
    return known.select("customer_id", F.coalesce("exact", nearest, F.lit(0.5)).alias("risk"))
