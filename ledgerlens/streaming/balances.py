"""Balances kept current by Structured Streaming.

``streaming_balances``: ledger files stream in (any order, any batch boundaries); a keyed sum
with one state row per customer emits, in update mode, the customers each micro-batch changed.
Addition is order-free, so late rows need no watermark. Every emitted batch is appended with its
batch id, and the current balances are each customer's row from the latest batch.

``live_balances``: the ledger is read once into a version lookup (one row per transaction id);
the delivery feed streams in. A keyed aggregate holds, per delivered transaction id, its newest
version (owner and signed amount) in Spark's state store, and each micro-batch appends the ids it
touched. Current balances start from stored totals per customer and exchange each delivered id's
old version for its newest one (so a correction that moves a transaction to another customer
leaves the first customer's balance too, and a redelivery changes nothing).
``compact_live_balances`` folds
the batches emitted so far into a snapshot, so the view of a long-running stream reads the
snapshot and only the batches emitted after it; ``compact_streaming_balances`` does the same for
the balance stream.

Both restart from their checkpoints without loss or double counting: the state store and the
source offsets are checkpointed, and a batch re-run after a failure appends identical rows under
the same batch id, which the readers treat as one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import normalized_type, signed_amount
from ledgerlens.operators.ledger import prepare
from ledgerlens.sources.schemas import FEED_SCHEMA, LEDGER_SCHEMA
from ledgerlens.sources.tables import Source, new_location, scan_feed, scan_transactions, watched_table

#: Batch id that the ledger itself stands for among the snapshots of live balances.
BEFORE_FIRST_BATCH = -1
#: Up to so many newly delivered ids are broadcast to look up the versions they replace.
BROADCAST_IDS = 1_000_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _balance_columns(balance) -> list:
    return [
        "customer_id",
        balance.cast("bigint").alias("balance"),
        F.greatest(balance, F.lit(0)).cast("bigint").alias("capacity"),
    ]


def balances_of(txns: DataFrame) -> DataFrame:
    """Per customer: ``balance`` (strict signs, NULL amounts skipped, 0 if none) and
    ``capacity`` (balance floored at 0). Works on a batch or a streaming DataFrame."""
    sums = prepare(txns).groupBy("customer_id").agg(F.sum("signed").alias("s"))
    return sums.select(*_balance_columns(F.coalesce(F.col("s"), F.lit(0))))


def start_streaming_balances(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the balance stream over the Parquet files of ``input_dir``.

    Each micro-batch appends the customers it changed, tagged with ``batch_id``, to
    ``output_dir``; read the current balances with :func:`current_balances`.
    """
    reader = spark.readStream.schema(LEDGER_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changed = balances_of(reader.parquet(input_dir))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(output_dir)

    writer = (
        changed.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_balances(
    spark: SparkSession, output_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Each customer's balance from the latest batch that changed it.

    A batch re-run after a failure appends the same rows again under the same batch id, so any
    copy is the right one. With ``snapshot_dir``, the newest complete snapshot written by
    :func:`compact_streaming_balances` stands in for the batches it covers, and only later
    batches are read.
    """
    upto = _latest_snapshot(spark, snapshot_dir) if snapshot_dir else None
    latest = _latest_per_customer(spark, output_dir, snapshot_dir, after=upto)
    return latest.select("customer_id", "balance", "capacity")


def compact_streaming_balances(
    spark: SparkSession, output_dir: str, snapshot_dir: str, stream_stopped: bool = False
) -> int | None:
    """Fold every complete emitted batch into a snapshot of one row per customer.

    The snapshot goes to a new folder ``<snapshot_dir>/upto=<batch id>-<unique id>``, in use once
    its ``_SUCCESS`` marker exists, so an attempt that died midway neither blocks a retry nor is
    read; nothing is deleted. Returns the last batch id the newest snapshot covers.
    """
    done = _latest_snapshot(spark, snapshot_dir)
    upto = _last_complete_batch(spark, output_dir, stream_stopped)
    if upto is None or (done is not None and upto <= done):
        return done
    latest = _latest_per_customer(spark, output_dir, snapshot_dir, after=done, upto=upto)
    latest.write.mode("errorifexists").parquet(_new_snapshot(snapshot_dir, upto))
    return upto


def _latest_per_customer(
    spark: SparkSession,
    output_dir: str,
    snapshot_dir: str | None,
    after: int | None = None,
    upto: int | None = None,
) -> DataFrame:
    """Per customer, the row of the latest batch: the snapshot through ``after`` (if any) and
    the emitted batches in ``(after, upto]``. Columns: customer_id, balance, capacity, batch_id."""
    emitted = spark.read.parquet(output_dir)
    if after is not None:
        emitted = emitted.where(F.col("batch_id") > after).unionByName(
            spark.read.parquet(_snapshot_path(spark, snapshot_dir, after))
        )
    if upto is not None:
        emitted = emitted.where(F.col("batch_id") <= upto)
    latest = emitted.groupBy("customer_id").agg(
        F.max_by(F.struct("balance", "capacity", "batch_id"), "batch_id").alias("b")
    )
    return latest.select("customer_id", "b.balance", "b.capacity", "b.batch_id")


def streaming_balances_job(spark: SparkSession, source: str) -> DataFrame:
    """Run the balance stream over a source folder's ledger to completion and return the
    current balances. Output and checkpoint go to a new folder under the shared folder."""
    run = new_location(spark, "streams")
    scan_transactions(spark, source)  # rejects files of another schema before the stream starts
    query = start_streaming_balances(
        spark,
        watched_table(source, "customer_transactions"),
        f"{run}/balances",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return current_balances(spark, f"{run}/balances")


# live balances --------------------------------------------------------------------------------


def ledger_versions(ledger: DataFrame) -> DataFrame:
    """One row per ledger ``txn_id`` (copies collapse) with its owner and signed amount."""
    return prepare(ledger).dropDuplicates(["txn_id"]).select("txn_id", "customer_id", "signed")


def latest_versions(feed_stream: DataFrame) -> DataFrame:
    """Per transaction id, the newest delivered version: owner and signed amount.

    A keyed streaming aggregate whose state (one row per delivered id, in Spark's state store)
    holds ``max_by`` over ``received_at``; copies and redeliveries collapse into it, and a late
    delivery older than the one already held changes nothing.
    """
    feed = feed_stream.select(
        "txn_id",
        "customer_id",
        normalized_type().alias("txn_type"),
        "txn_amount",
        "received_at",
    ).withColumn("signed", signed_amount("strict"))
    return feed.groupBy("txn_id").agg(
        F.max_by(F.struct("customer_id", "signed"), "received_at").alias("v"),
        F.max("received_at").alias("received_at"),
    ).select("txn_id", "v.customer_id", "v.signed", "received_at")


def start_live_balances(
    spark: SparkSession,
    ledger: Source,
    feed_dir: str,
    run_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying the feed under ``feed_dir``; output and checkpoint live in ``run_dir``.

    On the first start the ledger's version lookup (one row per id) is written to ``run_dir`` as
    the snapshot before the first batch, so every later read of the balances sees the same
    ledger. A restart reuses it if it is complete and writes it anew otherwise. Each micro-batch
    appends the ids whose newest version it touched, tagged with ``batch_id``. The state, one row
    per delivered id, is kept in RocksDB, so it may outgrow the executors' memory.
    """
    if _latest_snapshot(spark, f"{run_dir}/snapshots") is None:
        versions = ledger_versions(scan_transactions(spark, ledger))
        _write_live_snapshot(spark, run_dir, versions, BEFORE_FIRST_BATCH)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    versions_path = f"{run_dir}/feed_versions"

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(versions_path)

    writer = (
        latest_versions(reader.parquet(feed_dir))
        .writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", f"{run_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    with _state_on_disk(spark):
        return writer.start()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's setting is restored."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def live_balance_view(spark: SparkSession, run_dir: str) -> DataFrame:
    """Current balances of the merged ledger: every id's newest feed version replaces its ledger
    row (also moving it to another customer); one row per customer owning a transaction.

    The newest version of an id is the one from its latest batch, since the streaming state only
    ever moves forward; a re-run batch repeats identical rows under the same batch id. The view
    starts from the customer totals of the newest complete snapshot. For each id delivered since,
    the version in the snapshot is taken off its owner and the new one added to its owner, so
    the ledger's versions are looked up but neither sorted nor summed again.
    """
    upto = _latest_snapshot(spark, f"{run_dir}/snapshots")
    totals = spark.read.parquet(_snapshot_path(spark, f"{run_dir}/snapshots", upto))
    emitted = _emitted_versions(spark, run_dir, after=upto)
    if emitted is not None:
        delivered = _newest_versions(emitted)
        ids = delivered.select("txn_id")
        if emitted.count() <= BROADCAST_IDS:
            ids = F.broadcast(ids)
        replaced = _snapshot_versions(spark, run_dir, upto).join(ids, "txn_id", "left_semi")
        totals = totals.unionByName(_customer_totals(delivered)).unionByName(
            _customer_totals(replaced, sign=-1)
        )
    current = totals.groupBy("customer_id").agg(F.sum("total").alias("s"), F.sum("txns").alias("n"))
    return current.where(F.col("n") > 0).select(*_balance_columns(F.col("s")))


def _customer_totals(versions: DataFrame, sign: int = 1) -> DataFrame:
    """Per customer, the sum and number of transaction versions, both times ``sign``."""
    return versions.groupBy("customer_id").agg(
        (F.coalesce(F.sum("signed"), F.lit(0)) * sign).alias("total"),
        (F.count(F.lit(1)) * sign).alias("txns"),
    )


def _write_live_snapshot(spark: SparkSession, run_dir: str, versions: DataFrame, upto: int) -> None:
    """Write one version per transaction id, then the customer totals that complete the snapshot."""
    totals_path = _new_snapshot(f"{run_dir}/snapshots", upto)
    versions_path = _versions_path(run_dir, totals_path)
    versions.write.mode("errorifexists").parquet(versions_path)
    totals = _customer_totals(spark.read.parquet(versions_path))
    totals.write.mode("errorifexists").parquet(totals_path)


def _versions_path(run_dir: str, totals_path: str) -> str:
    return f"{run_dir}/versions/{totals_path.rsplit('/', 1)[-1]}"


def _snapshot_versions(spark: SparkSession, run_dir: str, upto: int) -> DataFrame:
    """The transaction versions of the complete snapshot through batch ``upto``."""
    return spark.read.parquet(
        _versions_path(run_dir, _snapshot_path(spark, f"{run_dir}/snapshots", upto))
    )


def compact_live_balances(
    spark: SparkSession, run_dir: str, stream_stopped: bool = False
) -> int | None:
    """Fold every complete emitted batch into a new snapshot of one row per transaction id.

    The emitted versions of a long-running stream only grow; after compaction the view reads the
    snapshot and the batches emitted since, and a filter on ``batch_id`` lets the Parquet scan
    skip the older batch files by their statistics. Batches are written one at a time, so every
    batch below the newest one visible is complete; the newest counts too when
    ``stream_stopped``. The snapshot goes to a new folder ``snapshots/upto=<batch id>-<unique id>``
    and is in use once its ``_SUCCESS`` marker exists; nothing is deleted. Returns the last batch id the newest
    snapshot covers (None when no batch has been emitted).
    """
    done = _latest_snapshot(spark, f"{run_dir}/snapshots")
    upto = _last_complete_batch(spark, f"{run_dir}/feed_versions", stream_stopped)
    if upto is None or upto <= done:
        return None if done in (None, BEFORE_FIRST_BATCH) else done
    newest = _newest_versions(_emitted_versions(spark, run_dir, after=done, upto=upto))
    kept = _snapshot_versions(spark, run_dir, done).join(newest, "txn_id", "left_anti")
    _write_live_snapshot(spark, run_dir, kept.unionByName(newest), upto)
    return upto


def _new_snapshot(snapshots: str, upto: int) -> str:
    return f"{snapshots}/upto={upto}-{uuid.uuid4().hex}"


def _complete_snapshots(spark: SparkSession, snapshots: str) -> dict[int, str]:
    """Complete snapshot folders under ``snapshots`` by the last batch id they cover."""
    out: dict[int, str] = {}
    for name in sorted(_children(spark, snapshots)):
        if name.startswith("upto=") and _exists(spark, f"{snapshots}/{name}/_SUCCESS"):
            out.setdefault(int(name[len("upto="):].rsplit("-", 1)[0]), f"{snapshots}/{name}")
    return out


def _latest_snapshot(spark: SparkSession, snapshots: str) -> int | None:
    """The last batch id covered by the newest complete snapshot under ``snapshots``."""
    complete = _complete_snapshots(spark, snapshots)
    return max(complete) if complete else None


def _snapshot_path(spark: SparkSession, snapshots: str, upto: int) -> str:
    """A complete snapshot covering batches through ``upto`` (attempts for one batch agree)."""
    return _complete_snapshots(spark, snapshots)[upto]


def _last_complete_batch(
    spark: SparkSession, emitted_dir: str, stream_stopped: bool
) -> int | None:
    """The newest emitted batch known to be complete, None if there is none yet.

    ``foreachBatch`` writes one batch at a time, so every batch below the newest one visible is
    complete; the newest counts too once the stream has stopped.
    """
    if not _exists(spark, emitted_dir):
        return None
    newest = spark.read.parquet(emitted_dir).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    upto = newest if stream_stopped else newest - 1
    return upto if upto >= 0 else None


def _emitted_versions(
    spark: SparkSession, run_dir: str, after: int, upto: int | None = None
) -> DataFrame | None:
    """What the batches in ``(after, upto]`` emitted, None if there was no batch yet."""
    versions_path = f"{run_dir}/feed_versions"
    if not _exists(spark, versions_path):
        return None
    emitted = spark.read.parquet(versions_path).where(F.col("batch_id") > after)
    return emitted if upto is None else emitted.where(F.col("batch_id") <= upto)


def _newest_versions(emitted: DataFrame) -> DataFrame:
    """Each id's version from its latest batch."""
    newest = emitted.groupBy("txn_id").agg(
        F.max_by(F.struct("customer_id", "signed"), "batch_id").alias("v")
    )
    return newest.select("txn_id", "v.customer_id", "v.signed")


def live_balances_job(spark: SparkSession, source: str) -> DataFrame:
    """Apply a source folder's whole feed to its ledger as a stream and return the balances."""
    run = new_location(spark, "streams")
    scan_feed(spark, source)  # rejects files of another schema before the stream starts
    query = start_live_balances(spark, source, watched_table(source, "txn_feed"), run)
    query.awaitTermination()
    return live_balance_view(spark, run)


def _fs_path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_path(spark, path)
    return fs.exists(hadoop_path)


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (none if it does not exist)."""
    fs, hadoop_path = _fs_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
