"""How customers are spread over storage nodes and regions, and for how long.

Counts per region are aggregated on ``region_id`` first and joined to ``regions`` afterwards:
the join then sees one row per region instead of every allocation, and Spark's adaptive planner
broadcasts whichever side its runtime statistics show to be small. Percentiles use a histogram
of ``(region, duration)`` counts, so no single task sorts all allocations of a region.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.partitions import spread

# The end_date that marks an allocation that is still open.
OPEN_END = dt.date(9999, 12, 31)


def _closed(nodes: DataFrame) -> DataFrame:
    end = F.col("end_date")
    return nodes.where(end.isNotNull() & (end != F.lit(OPEN_END)))


def _duration() -> Column:
    return F.datediff("end_date", "start_date")


def _with_region_names(per_region: DataFrame, regions: DataFrame) -> DataFrame:
    return per_region.join(regions.select("region_id", "region_name"), "region_id")


def distinct_node_count(nodes: DataFrame) -> DataFrame:
    """Number of distinct non-NULL node ids over all allocations (0 for an empty table)."""
    return nodes.agg(F.count_distinct("node_id").alias("node_count"))


def allocations_by_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Allocation rows with a non-NULL node per known region (rows, not distinct nodes)."""
    counts = nodes.groupBy("region_id").agg(F.count("node_id").alias("allocation_count"))
    return _with_region_names(counts, regions).select(
        "region_id", "region_name", "allocation_count"
    )


def region_allocation_rank(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """:func:`allocations_by_region` with a dense rank, largest count first.

    The rank's window has no partition key; its input has one row per region.
    """
    counts = allocations_by_region(nodes, regions)
    rank = F.dense_rank().over(Window.orderBy(F.col("allocation_count").desc()))
    return counts.withColumn("allocation_rank", rank.cast("int"))


def customers_by_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct customers ever allocated in each known region."""
    counts = nodes.groupBy("region_id").agg(F.count_distinct("customer_id").alias("customer_count"))
    return _with_region_names(counts, regions).select("region_id", "region_name", "customer_count")


def approx_customers_by_region(
    nodes: DataFrame, regions: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct customers per known region with a HyperLogLog++ sketch.

    ``rsd`` is the sketch's relative standard deviation; the estimate is capped at the region's
    row count, which it can never truly exceed. Sketches merge map-side, so the shuffle carries
    one small sketch per region and partition.
    """
    counts = nodes.groupBy("region_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("estimate"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return _with_region_names(counts, regions).select(
        "region_id",
        "region_name",
        F.least("estimate", "row_count").alias("customer_count"),
    )


def distinct_nodes_by_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct non-NULL storage nodes used per known region."""
    counts = nodes.groupBy("region_id").agg(F.count_distinct("node_id").alias("node_count"))
    return _with_region_names(counts, regions).select("region_id", "region_name", "node_count")


def customer_node_counts(nodes: DataFrame) -> DataFrame:
    """Distinct nodes per customer and region id (NULL region a group, no region join)."""
    return nodes.groupBy("customer_id", "region_id").agg(
        F.count_distinct("node_id").alias("node_count")
    )


def mean_allocation_days(nodes: DataFrame) -> DataFrame:
    """Mean length in days of closed allocations, over every region (NULL when none)."""
    days = _duration()
    return _closed(nodes).agg(
        F.try_divide(F.sum(days).cast("double"), F.count(days)).alias("avg_days")
    )


def allocation_day_percentiles(
    nodes: DataFrame, regions: DataFrame, ps: tuple[int, ...] = (50, 80, 95)
) -> DataFrame:
    """Percentiles of closed allocation lengths per region name by the position rule.

    In a group of ``n`` durations sorted ascending with NULLs first, the ``p``-th value is the
    smallest non-NULL duration at a 1-based position ``i`` with ``100 * (i - 1) >= p * n``. A
    duration's last position is its cumulative count, so the rule is evaluated on the histogram
    of distinct durations, exactly.
    """
    hist = (
        _closed(nodes)
        .groupBy("region_id", _duration().alias("days"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return _position_percentiles(hist, regions, ps)


def _position_percentiles(hist: DataFrame, regions: DataFrame, ps: tuple[int, ...]) -> DataFrame:
    """Position-rule percentiles per region name from counts ``c`` per ``(region_id, days)``.

    The window per region name runs over distinct durations only, so its size is bounded by the
    spread of durations, not by the number of allocations.
    """
    hist = (
        _with_region_names(hist, regions)
        .groupBy("region_name", "days")
        .agg(F.sum("c").alias("c"))
    )
    by_days = Window.partitionBy("region_name").orderBy(F.col("days").asc_nulls_first())
    hist = hist.withColumns(
        {
            "cum": F.sum("c").over(by_days.rowsBetween(Window.unboundedPreceding, 0)),
            "n": F.sum("c").over(Window.partitionBy("region_name")),
        }
    )
    picks = [
        F.min(
            F.when(F.col("days").isNotNull() & ((F.col("cum") - 1) * 100 >= F.col("n") * p), F.col("days"))
        ).alias(f"p{p}")
        for p in ps
    ]
    return hist.groupBy("region_name").agg(*picks)


def approx_allocation_day_percentiles(
    nodes: DataFrame, regions: DataFrame, ps: tuple[int, ...] = (50, 80, 95), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of closed allocation lengths per region name.

    ``percentile_approx`` keeps a mergeable quantile summary per group and returns durations
    that occur in the data, with rank error about ``1 / accuracy``. NULL durations are ignored.
    """
    closed = _closed(nodes).select("region_id", _duration().alias("days"))
    named = closed.join(regions.select("region_id", "region_name"), "region_id")
    q = F.percentile_approx("days", [p / 100 for p in ps], accuracy)
    return (
        named.where(F.col("days").isNotNull())
        .groupBy("region_name")
        .agg(q.alias("q"))
        .select("region_name", *[F.col("q")[i].alias(f"p{p}") for i, p in enumerate(ps)])
    )


def mean_node_stay_days(nodes: DataFrame) -> DataFrame:
    """Mean days a customer stays before moving to a different node.

    Stays come from :func:`node_stays`; those that contain an open or NULL end are dropped, and
    a stay lasts from its first start to its last end.
    """
    days = F.datediff("last_end", "first_start")
    return node_stays(nodes).where(F.col("open") == 0).agg(
        F.try_divide(F.sum(days).cast("double"), F.count(days)).alias("avg_days")
    )


def node_stay_day_percentiles(
    nodes: DataFrame, regions: DataFrame, ps: tuple[int, ...] = (50, 80, 95)
) -> DataFrame:
    """Percentiles of closed stay lengths per region name, by the position rule.

    The lengths are those :func:`mean_node_stay_days` averages: consecutive allocations on one
    node are merged, and stays with an open or NULL end are left out. Percentiles are picked as
    in :func:`allocation_day_percentiles`; stays in a region missing from ``regions`` drop out.
    """
    stays = node_stays(nodes).where(F.col("open") == 0)
    hist = stays.groupBy(
        "region_id", F.datediff("last_end", "first_start").alias("days")
    ).agg(F.count(F.lit(1)).alias("c"))
    return _position_percentiles(hist, regions, ps)


def node_stays(nodes: DataFrame) -> DataFrame:
    """One row per stay: a customer's time on one node before moving to a different one.

    A stay is a maximal run of a customer's allocations, ordered by start date, on one
    non-NULL ``(region_id, node_id)``; a row with a NULL region or node is a stay by itself, and
    identical repeated rows fall in one stay. Rows without a start date are left out. Columns:
    ``customer_id, region_id, node_id, first_start, last_end`` and ``open`` (1 when a row of the
    stay has an open or NULL end).

    A customer's allocations follow one another, at most one a day, so one window per customer
    is bounded by the days of the history.
    """
    cols = ["start_date", "end_date", "region_id", "node_id"]
    by_start = Window.partitionBy("customer_id").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    before = F.lag(F.struct(*cols)).over(by_start)
    rows = spread(nodes.where(F.col("start_date").isNotNull()), "customer_id").withColumn("before", before)
    repeated = F.struct(*cols).eqNullSafe(F.col("before"))
    same_place = (F.col("region_id") == F.col("before.region_id")) & (F.col("node_id") == F.col("before.node_id"))
    moved = F.when(repeated | same_place, 0).otherwise(1)
    upto = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("end_date")
    return (
        rows.withColumn("stay", F.sum(moved).over(upto))
        .groupBy("customer_id", "stay")
        .agg(
            # Every row of a stay has the same region and node, so max() just carries them along.
            F.max("region_id").alias("region_id"),
            F.max("node_id").alias("node_id"),
            F.min("start_date").alias("first_start"),
            F.max(end).alias("last_end"),
            F.max(F.when(end.isNull() | (end == F.lit(OPEN_END)), 1).otherwise(0)).alias("open"),
        )
        .drop("stay")
    )


def customer_region_history(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per customer, each region they were allocated to and when.

    ``first_day`` is the earliest start date in the region. ``is_current`` tells whether the
    customer still holds an open allocation there; ``last_day`` is the latest closed end date,
    NULL while the region is current. ``allocation_count`` counts allocation rows, repeated rows
    included, and ``region_count`` is the number of regions the customer has been in, so a
    customer who moved has more than one row. Rows with a NULL region are left out; a region
    missing from ``regions`` keeps a NULL name.

    The per-(customer, region) aggregate combines map-side, so a customer with a long history
    reaches the shuffle as one partial row per task; the per-customer count then runs over at
    most one row per region.
    """
    end = F.col("end_date")
    is_open = end == F.lit(OPEN_END)
    per_region = (
        nodes.where(F.col("region_id").isNotNull())
        .groupBy("customer_id", "region_id")
        .agg(
            F.min("start_date").alias("first_day"),
            F.max(F.when(~is_open, end)).alias("last_closed"),
            F.coalesce(F.bool_or(is_open), F.lit(False)).alias("is_current"),
            F.count(F.lit(1)).alias("allocation_count"),
        )
    )
    named = per_region.join(regions.select("region_id", "region_name"), "region_id", "left")
    return named.select(
        "customer_id",
        "region_id",
        "region_name",
        "first_day",
        F.when(~F.col("is_current"), F.col("last_closed")).alias("last_day"),
        "is_current",
        "allocation_count",
        F.count(F.lit(1)).over(Window.partitionBy("customer_id")).alias("region_count"),
    )


def node_occupancy_by_day(nodes: DataFrame) -> DataFrame:
    """Distinct customers held by each ``(region_id, node_id)`` on each day.

    Days run from the earliest start date to the latest known date (the greatest start or
    closed end date); an open allocation holds its customer through that last day. Rows with a
    NULL region, node, start or end, or ending before they start, are left out. Repeated rows
    and overlapping allocations of one customer on one node count that customer once.

    Intervals are never expanded into days. Each allocation becomes a +1 on its start day and a
    -1 on the day after its end; these are summed per (customer, node, day), which spreads a
    busy customer over one key per day. A running sum of those deltas per (customer, node)
    gives how many of the customer's allocations cover each event day, a window whose size is
    bounded by the days in the span rather than by the customer's row count. Where coverage
    turns positive or back to zero the customer arrives or leaves; arrivals and departures are
    summed per node and day, and a running sum over the node's calendar gives the count.
    """
    end = F.col("end_date")
    known = nodes.where(
        F.col("region_id").isNotNull()
        & F.col("node_id").isNotNull()
        & F.col("start_date").isNotNull()
        & end.isNotNull()
        & (end >= F.col("start_date"))
    )
    bounds = known.select(
        F.struct(
            F.min("start_date").alias("lo"),
            F.greatest(F.max("start_date"), F.max(F.when(end != F.lit(OPEN_END), end))).alias("hi"),
        )
    ).scalar()
    place = ["region_id", "node_id"]
    holder = ["customer_id", *place]
    leave = F.when(end != F.lit(OPEN_END), F.date_add(end, 1))
    events = known.select(
        *holder,
        F.inline(
            F.array(
                F.struct(F.col("start_date").alias("day"), F.lit(1).alias("delta")),
                F.struct(leave.alias("day"), F.lit(-1).alias("delta")),
            )
        ),
    ).where(F.col("day").isNotNull())
    per_day = events.groupBy(*holder, "day").agg(F.sum("delta").alias("delta"))
    by_day = Window.partitionBy(*holder).orderBy("day")
    present = (
        F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)) > 0
    ).cast("int")
    turns = per_day.withColumn("present", present).withColumn(
        "change", F.col("present") - F.lag("present", 1, 0).over(by_day)
    )
    changes = (
        turns.where(F.col("change") != 0)
        .groupBy(*place, "day")
        .agg(F.sum("change").alias("change"))
    )
    calendar = known.select(*place).distinct().select(
        *place, F.explode(F.sequence(bounds["lo"], bounds["hi"])).alias("day")
    )
    daily = calendar.join(changes, [*place, "day"], "left").fillna(0, ["change"])
    running = Window.partitionBy(*place).orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        *place, "day", F.sum("change").over(running).alias("customer_count")
    )
