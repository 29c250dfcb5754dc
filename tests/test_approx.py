"""Approximate node analyses stay within their stated bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.plans import nodes
from ledgerlens.sources.tables import scan_nodes, scan_regions
from tests.conftest import data_dir


def test_approx_customers_by_region(spark):
    src = data_dir("sf0.01")
    n, r = scan_nodes(spark, src), scan_regions(spark, src)
    exact = {x.region_id: x.customer_count for x in nodes.customers_by_region(n, r).collect()}
    rows = {x.region_id: x.customer_count for x in nodes.approx_customers_by_region(n, r).collect()}
    counts = {x.region_id: x["count"] for x in n.groupBy("region_id").count().collect()}
    assert set(rows) == set(exact)
    for k, v in rows.items():
        assert abs(v - exact[k]) <= 0.05 * exact[k]
        assert v <= counts[k]


def test_approx_percentiles_rank_error(spark):
    src = data_dir("odd")
    n, r = scan_nodes(spark, src), scan_regions(spark, src)
    approx = nodes.approx_allocation_day_percentiles(n, r).collect()
    closed = (
        n.join(r, "region_id")
        .where(F.col("end_date").isNotNull() & (F.col("end_date") != F.lit(nodes.OPEN_END)))
        .select("region_name", F.datediff("end_date", "start_date").alias("d"))
        .where(F.col("d").isNotNull())
    )
    groups = {}
    for row in closed.collect():
        groups.setdefault(row.region_name, []).append(row.d)
    assert {x.region_name for x in approx} == set(groups)
    for row in approx:
        values = sorted(groups[row.region_name])
        for p in (50, 80, 95):
            v = row[f"p{p}"]
            assert v in values
            below = sum(1 for x in values if x < v) / len(values)
            at_or_below = sum(1 for x in values if x <= v) / len(values)
            assert below - 0.01 <= p / 100 <= at_or_below + 0.01
