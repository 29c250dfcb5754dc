"""The month in which a customer's monthly net flow moved to a new level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.capacity import monthly_customer_statement


def _exact(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def flow_level_change(txns: DataFrame, min_months: int = 3) -> DataFrame:
    """Customers whose months fall into two parts with clearly different mean net flow.

    The best split has the least sum of squared differences from the means of its parts, each of
    at least ``min_months`` months; the earliest one wins a tie. Customers have a row if that sum
    is at most half of what it is without a split, and this is not 0.

    With the sum ``s`` of a part's ``k`` flows, a split is the better the larger the sum of
    ``s * s / k`` of both parts. A single pass over a customer's months, one value per month of the
    ledger's span, follows the running sum and compares these fractions as whole numbers.
    """
    month = F.struct("month_end", _exact(F.col("net_flow")).alias("flow"))
    customers = monthly_customer_statement(txns).groupBy("customer_id").agg(
        F.array_sort(F.collect_list(month)).alias("months"),
        F.count("*").alias("n"),
        _exact(F.sum("net_flow")).alias("total"),
        F.sum(_exact(_exact(F.col("net_flow")) * F.col("net_flow"))).alias("squares"),
    )
    customers = customers.where(F.col("n") >= 2 * min_months)
    n, total = F.col("n"), F.col("total")

    def split(k: Column, before: Column, top: Column, below: Column) -> Column:
        """A split after ``k`` months and the value ``top / below`` by which it is compared."""
        return F.struct(k.cast("bigint").alias("k"), _exact(before).alias("before"), _exact(top).alias("top"), _exact(below).alias("below"))

    def follow(state: Column, month: Column) -> Column:
        k, before, best = state["k"] + 1, _exact(state["before"] + month["flow"]), state["best"]
        after = _exact(total - before)
        top = _exact(_exact(before * before) * (n - k)) + _exact(_exact(after * after) * k)
        this = split(k, before, top, k * (n - k))
        better = k.between(min_months, n - min_months) & (_exact(this["top"] * best["below"]) > _exact(best["top"] * this["below"]))
        return F.struct(k.alias("k"), before.alias("before"), F.when(better, this).otherwise(best).alias("best"))

    zero = F.lit(0)
    none = F.struct(zero.cast("bigint").alias("k"), _exact(zero).alias("before"), split(zero, zero, F.lit(-1), F.lit(1)).alias("best"))
    found = customers.withColumn("best", F.aggregate("months", none, follow, lambda state: state["best"]))
    k, before = F.col("best.k"), F.col("best.before")
    spread = _exact(n * F.col("squares")) - _exact(total * total)
    # The rest after the split is at most half of the spread: both sides multiplied by 2 n.
    clear = _exact(_exact(_exact(n * F.col("squares")) + _exact(total * total)) * F.col("best.below")) <= _exact(2 * n * F.col("best.top"))
    return found.where((spread > 0) & clear).select(
        "customer_id",
        F.element_at("months", (k + 1).cast("int"))["month_end"].alias("change_month_end"),
        (before.cast("double") / k).alias("flow_before"),
        (_exact(total - before).cast("double") / (n - k)).alias("flow_after"),
    )
