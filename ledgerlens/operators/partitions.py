"""Partitions for windows over large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over all of the session's shuffle partitions, for a window by them.

    Adaptive execution merges the partitions of other exchanges into about one a core, so that
    what a task sorts and keeps in memory grows with the table. A given number is kept.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
