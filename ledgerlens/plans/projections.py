"""Storage capacity under assumptions: balances that earn interest, and trends carried on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.calendar import last_date, ledger_months, month_start, months_between_dates
from ledgerlens.operators.ledger import prepare
from ledgerlens.plans.capacity import capacity_by_node

#: Days by which a yearly rate is divided, in leap years too.
YEAR_DAYS = 365


def capacity_with_interest(txns: DataFrame, annual_rate: float = 0.06) -> DataFrame:
    """Per ledger month, the interest of all customers and the capacity with interest included.

    Each day its signed amounts come first, then positive values earn a day's interest. A value
    depends on its own past, as overdrafts earn nothing, so each customer's days are followed in
    order. Only active days and month ends are visited: in between, a value either stays or
    grows by a power of the daily rate.
    """
    daily = 1 + annual_rate / YEAR_DAYS
    dated = prepare(txns).where(F.col("txn_date").isNotNull())
    days = dated.groupBy("customer_id", F.col("txn_date").alias("day")).agg(F.coalesce(F.sum("signed"), F.lit(0)).cast("double").alias("flow"))
    visit = F.struct("day", F.lit(False).alias("closes"), "flow")
    customers = days.groupBy("customer_id").agg(F.collect_list(visit).alias("visits"), F.min("day").alias("first"))
    customers = customers.withColumn("last", last_date(dated))
    ends = F.transform(
        months_between_dates(F.col("first"), F.col("last")),
        lambda m: F.struct(F.last_day(m).alias("day"), F.lit(True).alias("closes"), F.lit(0.0).alias("flow")),
    )
    none = F.struct(
        F.lit(0.0).alias("value"),
        F.lit(0.0).alias("interest"),
        F.lit(None).cast("date").alias("day"),
        F.array().cast("array<struct<month_end:date,interest:double,value:double>>").alias("months"),
    )

    def follow(state: Column, visit: Column) -> Column:
        # A month end earns its own day's interest unless the customer was active that day; an
        # active day earns it after its amounts.
        idle = F.datediff(visit["day"], state["day"]) - F.when(visit["closes"], 0).otherwise(1)
        grown = F.when(state["value"] > 0, state["value"] * F.pow(F.lit(daily), idle)).otherwise(state["value"])
        before = grown + visit["flow"]
        value = F.when(~visit["closes"] & (before > 0), before * daily).otherwise(before)
        interest = state["interest"] + (value - visit["flow"] - state["value"])
        month = F.struct(visit["day"].alias("month_end"), interest.alias("interest"), value.alias("value"))
        return F.struct(
            value.alias("value"),
            F.when(visit["closes"], 0.0).otherwise(interest).alias("interest"),
            visit["day"].alias("day"),
            F.when(visit["closes"], F.array_append(state["months"], month)).otherwise(state["months"]).alias("months"),
        )

    followed = F.aggregate(F.array_sort(F.concat("visits", ends)), none, follow, lambda state: state["months"])
    months = customers.select(F.inline(followed))
    return months.groupBy("month_end").agg(F.sum("interest").alias("interest"), F.sum(F.greatest("value", F.lit(0.0))).alias("capacity"))


def capacity_forecast(txns: DataFrame, nodes: DataFrame, months: int = 3) -> DataFrame:
    """Capacity that each node will need in the next ``months`` months, from its linear trend.

    The trend is the least-squares line through the node's month-end capacities, 0 where it held
    nobody, over all ledger months; a forecast below 0 is 0. Sums are exact, so a level history
    forecasts itself.
    """
    dated = txns.where(F.col("txn_date").isNotNull())
    span = ledger_months(dated).agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"), F.count("*").alias("n"))
    span = span.select(F.struct("*")).scalar()
    history = capacity_by_node(txns, nodes)

    def exact(c: Column) -> Column:
        return c.cast("decimal(38,0)")

    x = F.months_between(month_start("month_end"), span["first"]).cast("bigint") + 1
    sums = history.groupBy("region_id", "node_id").agg(
        F.sum(exact(F.col("capacity"))).alias("y"), F.sum(exact(F.col("capacity")) * x).alias("xy"), F.first(span).alias("span")
    )
    # With months 1 to n, the squares of their distances from the mean add up to n (n^2 - 1) / 12.
    n = F.col("span.n")
    ahead = sums.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead"))
    slope = exact(12 * F.col("xy") - 6 * (n + 1) * F.col("y"))
    distance = n + 2 * F.col("ahead") - 1  # twice the distance from the mean month
    rise = F.when(n > 1, exact(slope * distance).cast("double") / (2 * n * (n * n - 1)).cast("double")).otherwise(0.0)
    return ahead.select(
        "region_id",
        "node_id",
        F.last_day(F.add_months(F.col("span.last"), F.col("ahead"))).alias("month_end"),
        F.greatest(F.col("y").cast("double") / n + rise, F.lit(0.0)).alias("capacity"),
    )
