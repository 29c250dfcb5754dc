"""Validated scans of the tables and the shared-storage helpers that write them.

A *source* is either a folder holding ``<table>.parquet`` entries, or a ready DataFrame (for
example a catalog table or a test fixture). Either way it passes the same schema check.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import (
    FEED_SCHEMA,
    LEDGER_SCHEMA,
    NODES_SCHEMA,
    REGIONS_SCHEMA,
    SchemaMismatch,
    StructType,
    check_schema,
)

Source = str | DataFrame


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, source: Source, name: str, schema: StructType, recheck: bool = False
) -> DataFrame:
    """Read table ``name`` from ``source`` under its declared schema, rejecting any mismatch.

    For a folder the schema of every file is checked first (footers only, not the data), once a
    session unless ``recheck`` is set, as it is for ingest. The table is then scanned with the
    declared schema, so later filters and projections still reach the Parquet reader as pushed
    filters and a pruned read schema.
    """
    if isinstance(source, DataFrame):
        check_schema(source.schema, schema, name)
        return source.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    path = table_path(source, name)
    known = (spark.sparkContext.applicationId, path, schema.simpleString())
    if recheck or known not in _CHECKED:
        check_files(spark, path, schema)
        _CHECKED.add(known)
    return spark.read.schema(schema).parquet(path)


#: Tables whose files were checked in this process, by application, path and schema.
_CHECKED: set[tuple[str, str, str]] = set()
#: Footers that the driver reads at a time where ``pyarrow`` cannot open them.
FOOTER_THREADS = 32


def check_files(spark: SparkSession, path: str, schema: StructType) -> None:
    """Reject a table if the columns or types of any of its files differ from ``schema``.

    Spark merges the types of all footers and fails where two files disagree. It fills a column
    that only some files lack with NULLs, so the column names of each file are compared too.
    """
    table = spark.read.parquet(path)
    check_schema(table.schema, schema, path)
    files = table.inputFiles()
    if len(files) < 2:
        return
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path).schema
    except Exception as error:
        if "MERGE" not in str(error).upper():
            raise
        raise SchemaMismatch(f"{path} has files whose column types differ: {error}") from error
    check_schema(merged, schema, path)
    declared = {f.name.lower() for f in schema.fields}
    for names in file_columns(spark, files):
        if missing := sorted(declared - {n.lower() for n in names}):
            raise SchemaMismatch(f"{path} has files that lack the columns {missing}")


def file_columns(spark: SparkSession, files: list[str]) -> set[tuple[str, ...]]:
    """The distinct lists of column names in the files' footers.

    Executors read those that ``pyarrow`` can open. The others are read through Spark's own file
    systems, with its settings and credentials; a footer that these cannot read is an error.
    """

    def names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, other = set(), []
            for file in batch.column(0).to_pylist():
                try:
                    store, path = fs.FileSystem.from_uri(file)
                    found.add(tuple(pq.read_schema(path, filesystem=store).names))
                except (pa.ArrowInvalid, OSError):
                    other.append(file)
            rows = [{"names": names} for names in found] + [{"file": file} for file in other]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"names": pa.list_(pa.string()), "file": pa.string()}))

    listed = spark.createDataFrame([(f,) for f in files], "file string")
    spread = listed.repartition(min(len(files), spark.sparkContext.defaultParallelism))
    rows = spread.mapInArrow(names, "names array<string>, file string").distinct().collect()
    found = {tuple(r.names) for r in rows if r.names is not None}
    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        return found.union(pool.map(partial(_footer_columns, spark), [r.file for r in rows if r.file is not None]))


def _footer_columns(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names of a Parquet file in any store that Spark can open."""
    jvm, settings = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(place, settings)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        return tuple(f.getName() for f in reader.getFooter().getFileMetaData().getSchema().getFields())
    finally:
        reader.close()


def watched_table(folder: str, name: str) -> str:
    """A path that a stream can watch for table ``name``, stored as one file or as a folder.

    A stream does not accept the path of a single file, but a pattern that matches only it.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def scan_regions(spark: SparkSession, source: Source, recheck: bool = False) -> DataFrame:
    """All region rows."""
    return read_table(spark, source, "regions", REGIONS_SCHEMA, recheck)


def scan_nodes(spark: SparkSession, source: Source, recheck: bool = False) -> DataFrame:
    """All allocation rows of ``customer_nodes``."""
    return read_table(spark, source, "customer_nodes", NODES_SCHEMA, recheck)


def scan_transactions(spark: SparkSession, source: Source, recheck: bool = False) -> DataFrame:
    """All ledger rows of ``customer_transactions`` (types as stored)."""
    return read_table(spark, source, "customer_transactions", LEDGER_SCHEMA, recheck)


def scan_feed(spark: SparkSession, source: Source, recheck: bool = False) -> DataFrame:
    """All delivery rows of ``txn_feed`` (types as stored)."""
    return read_table(spark, source, "txn_feed", FEED_SCHEMA, recheck)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    That is the folder the cluster names in ``spark.checkpoint.dir``, which every executor and a
    restarted job can read.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return d.rstrip("/")


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/ledgerlens/{kind}/{uuid.uuid4().hex}"


def write_table(
    spark: SparkSession, df: DataFrame, name: str, folder: str | None = None
) -> DataFrame:
    """Write ``df`` as table ``name`` (``<folder>/<name>.parquet``) and return it read back.

    Without ``folder`` the table goes to a new folder under :func:`shared_dir`. An existing
    table is never overwritten or deleted: the write fails instead, so no earlier output is
    lost. Reading the written files back also cuts the lineage for whoever uses the result.
    """
    location = table_path(folder or new_location(spark, "tables"), name)
    df.write.mode("errorifexists").parquet(location)
    return spark.read.schema(df.schema).parquet(location)
