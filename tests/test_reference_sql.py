"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from ledgerlens.plans.reference_sql import reference_sql
from tests.compare import duckdb_frame, frames_match, spark_frame
from tests.conftest import data_dir

SQL = reference_sql()
# Queries whose row order is part of the result.
ORDERED = {"observed_days"}
# Sorted by a value with possible ties: compare the multiset, then check the sort separately.
SORTED_DESC = {"capacity_by_monthly_peak": "capacity", "capacity_by_monthly_peak_by_year": "capacity"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    source = data_dir(folder)
    df = getattr(jobs, name)(spark, source)
    got = spark_frame(df)
    want = duckdb_frame(source, SQL[name])
    frames_match(got, want, ordered=name in ORDERED)
    if name in SORTED_DESC:
        values = got[SORTED_DESC[name]].tolist()
        present = [v for v in values if v is not None and v == v]
        assert present == sorted(present, reverse=True)
        assert values[: len(present)] == present
