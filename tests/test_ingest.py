"""Ingest jobs reject wrong schemas, keep rows, and are idempotent; the feed merge obeys its laws."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources import ingest, tables
from ledgerlens.sources.schemas import SchemaMismatch
from ledgerlens.sources.tables import file_columns, scan_feed, scan_transactions, shared_dir
from tests.conftest import data_dir

ODD = data_dir("odd")


def multiset(df):
    return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_wrong_schema_is_rejected(spark, tmp_path):
    bad = scan_transactions(spark, ODD).withColumn("txn_amount", F.col("txn_amount").cast("double"))
    bad.write.parquet(str(tmp_path / "customer_transactions.parquet"))
    with pytest.raises(SchemaMismatch, match="txn_amount"):
        ingest.ingest_transactions(spark, str(tmp_path), target=str(tmp_path / "out"))
    extra = scan_transactions(spark, ODD).withColumn("note", F.lit("x"))
    with pytest.raises(SchemaMismatch, match="note"):
        ingest.normalize_ledger(scan_transactions(spark, extra))


def through_spark_only(spark, path):
    """The address of a local folder in a store that Spark opens and ``pyarrow`` does not."""
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.bank.link./data", f"file://{path}")
    return "viewfs://bank/data"


def test_files_in_any_store_are_checked(spark, tmp_path):
    good = scan_transactions(spark, ODD).coalesce(1)
    path = str(tmp_path / "customer_transactions.parquet")
    for _ in range(2):
        good.write.mode("append").parquet(path)
    store = through_spark_only(spark, tmp_path)
    assert ingest.ingest_transactions(spark, store, target=str(tmp_path / "out")).count() == 2 * good.count()
    good.drop("txn_amount").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="txn_amount"):
        ingest.ingest_transactions(spark, store, target=str(tmp_path / "next"))


def test_unreadable_footers_are_an_error(spark, tmp_path):
    damaged = tmp_path / "damaged.parquet"
    damaged.write_bytes(b"PAR1 made-up bytes without a footer")
    with pytest.raises(Exception, match="damaged.parquet"):
        file_columns(spark, [f"file://{damaged}"])


def test_files_are_checked_once_a_session(spark, tmp_path, monkeypatch):
    scan_transactions(spark, ODD).repartition(3).write.parquet(str(tmp_path / "customer_transactions.parquet"))
    checked = []
    monkeypatch.setattr(tables, "check_files", lambda *table: checked.append(table))
    for _ in range(3):
        scan_transactions(spark, str(tmp_path))
    assert len(checked) == 1
    ingest.ingest_transactions(spark, str(tmp_path), target=str(tmp_path / "out"))
    assert len(checked) == 2


@pytest.mark.parametrize("fault", ["retyped", "incomplete"])
def test_one_wrong_file_among_good_ones_is_rejected(spark, tmp_path, fault):
    good = scan_transactions(spark, ODD).coalesce(1)
    retyped = good.withColumn("txn_amount", F.col("txn_amount").cast("int"))
    bad = retyped if fault == "retyped" else good.drop("txn_amount")
    path = str(tmp_path / "customer_transactions.parquet")
    for part in (good, bad, good):
        part.write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        ingest.ingest_transactions(spark, str(tmp_path), target=str(tmp_path / "out"))


def test_writing_needs_a_shared_folder():
    session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda *_: None), sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_ingest_transactions_keeps_rows_and_is_idempotent(spark, tmp_path):
    raw = scan_transactions(spark, ODD)
    first = ingest.ingest_transactions(spark, ODD, target=str(tmp_path / "a"))
    assert first.count() == raw.count()
    copied = ["txn_id", "customer_id", "txn_date", "txn_amount"]
    assert multiset(first.select(copied)) == multiset(raw.select(copied))
    types = {r.txn_type for r in first.select("txn_type").distinct().collect()}
    assert all(t is None or (t == t.strip() and t == t.lower()) for t in types)
    second = ingest.ingest_transactions(spark, str(tmp_path / "a"), target=str(tmp_path / "b"))
    assert multiset(second) == multiset(first)


def test_ingest_never_overwrites(spark, tmp_path):
    ingest.ingest_regions(spark, ODD, target=str(tmp_path))
    with pytest.raises(Exception):
        ingest.ingest_regions(spark, ODD, target=str(tmp_path))


def test_ingest_allocations_and_regions_unchanged(spark, tmp_path):
    nodes = ingest.ingest_allocations(spark, ODD, target=str(tmp_path))
    assert multiset(nodes) == multiset(spark.read.parquet(f"{ODD}/customer_nodes.parquet"))
    regions = ingest.ingest_regions(spark, ODD, target=str(tmp_path))
    assert multiset(regions) == multiset(spark.read.parquet(f"{ODD}/regions.parquet"))


def test_ingest_feed_drops_outright_copies_only(spark, tmp_path):
    out = ingest.ingest_feed(spark, ODD, target=str(tmp_path))
    raw = scan_feed(spark, ODD)
    assert out.count() == raw.select("txn_id", "received_at").distinct().count()
    assert out.select("txn_id", "received_at").distinct().count() == out.count()
    again = ingest.ingest_feed(spark, str(tmp_path), target=str(tmp_path / "again"))
    assert multiset(again) == multiset(out)


def test_merge_laws(spark):
    ledger = scan_transactions(spark, ODD)
    feed = scan_feed(spark, ODD)
    merged = ingest.merge_feed(ledger, feed)
    rows = merged.collect()
    ids = [r.txn_id for r in rows]
    assert len(ids) == len(set(ids))
    all_ids = {r.txn_id for r in ledger.select("txn_id").union(feed.select("txn_id")).distinct().collect()}
    assert set(ids) == all_ids
    # Merging the same feed again changes nothing.
    assert multiset(ingest.merge_feed(merged, feed)) == multiset(merged)
    # Feed order does not matter.
    shuffled = feed.orderBy(F.rand(7)).repartition(5)
    assert multiset(ingest.merge_feed(ledger, shuffled)) == multiset(merged)


def test_merge_takes_latest_delivery_wholesale(spark):
    import datetime as dt

    from ledgerlens.sources.schemas import FEED_SCHEMA
    from tests import fixtures

    ledger = fixtures.ledger(spark, [(1, 10, "2020-01-01", "deposit", 100), (1, 10, "2020-01-01", "deposit", 100),
                                     (2, 11, "2020-01-02", "purchase", 5)])
    t0 = dt.datetime(2021, 1, 1, 12, 0)
    feed = spark.createDataFrame(
        [
            (1, 12, dt.date(2019, 12, 1), " Deposit", None, t0 + dt.timedelta(days=2)),
            (1, 10, dt.date(2020, 1, 1), "deposit", 150, t0),
            (3, 13, dt.date(2021, 1, 1), "withdrawal", 8, t0),
            (3, 13, dt.date(2021, 1, 1), "withdrawal", 8, t0),
        ],
        FEED_SCHEMA,
    )
    got = {r.txn_id: tuple(r)[1:] for r in ingest.merge_feed(ledger, feed).collect()}
    assert got == {
        1: (12, dt.date(2019, 12, 1), "deposit", None),
        2: (11, dt.date(2020, 1, 2), "purchase", 5),
        3: (13, dt.date(2021, 1, 1), "withdrawal", 8),
    }
