"""Streaming jobs: any file order and batch size, restart from the checkpoint, same final state."""

from __future__ import annotations

import datetime as dt
import random

from ledgerlens.sources.ingest import ingest_feed, ingest_transactions, merge_feed
from ledgerlens.sources.schemas import FEED_SCHEMA, LEDGER_SCHEMA
from ledgerlens.sources.tables import scan_feed, scan_transactions
from ledgerlens.streaming import balances as stream
from tests.conftest import data_dir

SMALL = data_dir("odd")


def _split(df, folder, parts, seed, ordered_by=None):
    """Write ``df`` as ``parts`` Parquet files; return their paths in a shuffled order."""
    df = df.orderBy(ordered_by) if ordered_by else df
    pieces = df.randomSplit([1.0] * parts, seed=seed) if not ordered_by else None
    paths = []
    if pieces is None:
        rows = df.collect()
        step = -(-len(rows) // parts)
        pieces = [df.sparkSession.createDataFrame(rows[i : i + step], df.schema) for i in range(0, len(rows), step)]
    for i, piece in enumerate(pieces):
        p = f"{folder}/part_{i:03d}"
        piece.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _as_dict(df):
    return {r.customer_id: (r.balance, r.capacity) for r in df.collect()}


def _move(spark, src, dst_dir, name):
    # Publish a prepared file into the watched folder under a new name (copy, then it is new).
    for f in spark.read.parquet(src).inputFiles():
        data = open(f.replace("file://", ""), "rb").read()
        with open(f"{dst_dir}/{name}.parquet", "wb") as out:
            out.write(data)


def test_streaming_balances_restart(spark, tmp_path):
    ledger = scan_transactions(spark, SMALL)
    staged = _split(ledger, str(tmp_path / "staged"), 6, seed=3)
    random.Random(5).shuffle(staged)
    watched = tmp_path / "in"
    watched.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i, p in enumerate(staged[:3]):
        _move(spark, p, str(watched), f"f{i}")
    stream.start_streaming_balances(spark, str(watched), out, ck, max_files_per_trigger=2).awaitTermination()
    partial = _as_dict(stream.current_balances(spark, out))
    for i, p in enumerate(staged[3:], start=3):
        _move(spark, p, str(watched), f"f{i}")
    # Restart from the same checkpoint: only the new files are read.
    stream.start_streaming_balances(spark, str(watched), out, ck, max_files_per_trigger=1).awaitTermination()
    final = _as_dict(stream.current_balances(spark, out))
    expected = _as_dict(stream.balances_of(ledger))
    assert final == expected
    assert partial != final
    batches = spark.read.parquet(out).select("batch_id").distinct().count()
    assert batches >= 4


def test_live_balances_restart_and_redelivery(spark, tmp_path):
    ledger = scan_transactions(spark, SMALL)
    feed = scan_feed(spark, SMALL)
    staged = _split(feed, str(tmp_path / "staged"), 4, seed=1, ordered_by="received_at")
    watched = tmp_path / "feed"
    watched.mkdir()
    run = str(tmp_path / "run")
    for i, p in enumerate(staged[:2]):
        _move(spark, p, str(watched), f"f{i}")
    stream.start_live_balances(spark, SMALL, str(watched), run, file_glob="f*.parquet").awaitTermination()
    for i, p in enumerate(staged[2:], start=2):
        _move(spark, p, str(watched), f"f{i}")
    stream.start_live_balances(spark, SMALL, str(watched), run, file_glob="f*.parquet").awaitTermination()
    final = _as_dict(stream.live_balance_view(spark, run))
    expected = _as_dict(stream.balances_of(merge_feed(ledger, feed)))
    assert final == expected
    # Redelivering a file already applied changes nothing.
    _move(spark, staged[0], str(watched), "f_again")
    stream.start_live_balances(spark, SMALL, str(watched), run, file_glob="f*.parquet").awaitTermination()
    assert _as_dict(stream.live_balance_view(spark, run)) == expected


def test_live_balances_any_file_order(spark, tmp_path):
    ledger = scan_transactions(spark, SMALL)
    feed = scan_feed(spark, SMALL)
    staged = _split(feed, str(tmp_path / "staged"), 3, seed=2, ordered_by="received_at")
    watched = tmp_path / "feed"
    watched.mkdir()
    run = str(tmp_path / "run")
    # Newest deliveries first, one file per micro-batch.
    for i, p in enumerate(reversed(staged)):
        _move(spark, p, str(watched), f"f{i}")
        stream.start_live_balances(spark, SMALL, str(watched), run, file_glob="f*.parquet").awaitTermination()
    expected = _as_dict(stream.balances_of(merge_feed(ledger, feed)))
    assert _as_dict(stream.live_balance_view(spark, run)) == expected


def test_live_balances_compaction(spark, tmp_path):
    ledger = scan_transactions(spark, SMALL)
    feed = scan_feed(spark, SMALL)
    staged = _split(feed, str(tmp_path / "staged"), 5, seed=4, ordered_by="received_at")
    watched = tmp_path / "feed"
    watched.mkdir()
    run = str(tmp_path / "run")
    expected = _as_dict(stream.balances_of(merge_feed(ledger, feed)))

    def deliver(paths, start):
        for i, p in enumerate(paths, start=start):
            _move(spark, p, str(watched), f"f{i}")
        stream.start_live_balances(
            spark, SMALL, str(watched), run, file_glob="f*.parquet", max_files_per_trigger=1
        ).awaitTermination()

    assert stream.compact_live_balances(spark, run) is None
    deliver(staged[:3], 0)
    # Three one-file batches (0, 1, 2); while the stream may still be writing, the newest stays out.
    assert stream.compact_live_balances(spark, run) == 1
    assert stream.compact_live_balances(spark, run) == 1
    deliver(staged[3:], 3)
    assert _as_dict(stream.live_balance_view(spark, run)) == expected
    assert stream.compact_live_balances(spark, run, stream_stopped=True) == 4
    assert _as_dict(stream.live_balance_view(spark, run)) == expected
    # The view after compaction reads only batches newer than the snapshot.
    plan = stream.live_balance_view(spark, run)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(batch_id,4)" in plan


def test_live_balances_read_does_not_shuffle_the_ledger(spark, tmp_path):
    run, feed = str(tmp_path / "run"), str(tmp_path / "feed")
    scan_feed(spark, SMALL).write.parquet(feed)
    setting = spark.conf.get(stream.STATE_STORE, None)
    stream.start_live_balances(spark, SMALL, feed, run).awaitTermination()
    assert spark.conf.get(stream.STATE_STORE, None) == setting
    plan = stream.live_balance_view(spark, run)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [txn_id" in plan
    assert "SortMergeJoin" not in plan


def test_live_balances_drop_customers_without_transactions(spark, tmp_path):
    # Made-up rows: customer 1's only transaction turns out to be customer 2's.
    day, now = dt.date(2020, 1, 5), dt.datetime(2020, 1, 6)
    ledger = spark.createDataFrame([(1, 1, day, "deposit", 100), (2, 3, day, "deposit", None)], LEDGER_SCHEMA)
    run, feed = str(tmp_path / "run"), str(tmp_path / "feed")
    spark.createDataFrame([(1, 2, day, "deposit", 70, now)], FEED_SCHEMA).write.parquet(feed)
    stream.start_live_balances(spark, ledger, feed, run).awaitTermination()
    assert _as_dict(stream.live_balance_view(spark, run)) == {2: (70, 70), 3: (0, 0)}
    stream.compact_live_balances(spark, run, stream_stopped=True)
    assert _as_dict(stream.live_balance_view(spark, run)) == {2: (70, 70), 3: (0, 0)}


def test_streaming_balances_compaction(spark, tmp_path):
    ledger = scan_transactions(spark, SMALL)
    staged = _split(ledger, str(tmp_path / "staged"), 5, seed=6)
    watched = tmp_path / "in"
    watched.mkdir()
    out, ck, snaps = str(tmp_path / "out"), str(tmp_path / "ck"), str(tmp_path / "snaps")

    def deliver(paths, start):
        for i, p in enumerate(paths, start=start):
            _move(spark, p, str(watched), f"f{i}")
        stream.start_streaming_balances(
            spark, str(watched), out, ck, max_files_per_trigger=1
        ).awaitTermination()

    assert stream.compact_streaming_balances(spark, out, snaps) is None
    deliver(staged[:3], 0)
    # An attempt that died before finishing: its folder has no _SUCCESS marker and is ignored.
    stream.current_balances(spark, out).limit(1).write.parquet(f"{snaps}/upto=2-interrupted")
    (tmp_path / "snaps" / "upto=2-interrupted" / "_SUCCESS").unlink()
    partial = _as_dict(stream.current_balances(spark, out))
    assert stream.compact_streaming_balances(spark, out, snaps) == 1
    assert stream.compact_streaming_balances(spark, out, snaps, stream_stopped=True) == 2
    assert _as_dict(stream.current_balances(spark, out, snaps)) == partial
    deliver(staged[3:], 3)
    expected = _as_dict(stream.balances_of(ledger))
    assert _as_dict(stream.current_balances(spark, out, snaps)) == expected
    assert stream.compact_streaming_balances(spark, out, snaps, stream_stopped=True) == 4
    assert _as_dict(stream.current_balances(spark, out, snaps)) == expected


def test_tables_stored_as_folders(spark, tmp_path):
    """Streams read a table of several files as they read a single file."""
    folder = str(tmp_path / "ingested")
    ingest_transactions(spark, SMALL, target=folder)
    ingest_feed(spark, SMALL, target=folder)
    assert _as_dict(stream.streaming_balances_job(spark, folder)) == _as_dict(stream.streaming_balances_job(spark, SMALL))
    assert _as_dict(stream.live_balances_job(spark, folder)) == _as_dict(stream.live_balances_job(spark, SMALL))


def test_incomplete_ledger_copy_is_written_anew(spark, tmp_path):
    run, feed = str(tmp_path / "run"), str(tmp_path / "feed")
    scan_feed(spark, SMALL).write.parquet(feed)
    half = stream.ledger_versions(scan_transactions(spark, SMALL)).where("txn_id % 2 = 0")
    half.write.parquet(f"{run}/snapshots/upto=-1-interrupted")
    (tmp_path / "run" / "snapshots" / "upto=-1-interrupted" / "_SUCCESS").unlink()
    stream.start_live_balances(spark, SMALL, feed, run).awaitTermination()
    expected = stream.balances_of(merge_feed(scan_transactions(spark, SMALL), scan_feed(spark, SMALL)))
    assert _as_dict(stream.live_balance_view(spark, run)) == _as_dict(expected)
