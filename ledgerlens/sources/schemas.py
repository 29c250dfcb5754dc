"""Declared schemas of the four tables.

Tables are always read under these schemas. A file whose columns or types differ is rejected
rather than coerced, so a silently retyped amount or date can never reach an analysis.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REGIONS_SCHEMA = StructType(
    [
        StructField("region_id", IntegerType()),
        StructField("region_name", StringType()),
    ]
)

NODES_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("region_id", IntegerType()),
        StructField("node_id", IntegerType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
    ]
)

LEDGER_SCHEMA = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("txn_date", DateType()),
        StructField("txn_type", StringType()),
        StructField("txn_amount", LongType()),
    ]
)

FEED_SCHEMA = StructType(LEDGER_SCHEMA.fields + [StructField("received_at", TimestampType())])


class SchemaMismatch(ValueError):
    """Raised when a table's columns or column types differ from the declared schema."""


def _shape(schema: StructType) -> dict[str, DataType]:
    return {f.name.lower(): f.dataType for f in schema.fields}


def check_schema(actual: StructType, expected: StructType, what: str) -> None:
    """Reject ``actual`` unless it has exactly the declared columns with the declared types."""
    got, want = _shape(actual), _shape(expected)
    missing = sorted(set(want) - set(got))
    extra = sorted(set(got) - set(want))
    retyped = sorted(
        f"{n}: {got[n].simpleString()} (declared {want[n].simpleString()})"
        for n in set(got) & set(want)
        if got[n] != want[n]
    )
    if missing or extra or retyped:
        parts = []
        if missing:
            parts.append(f"missing {missing}")
        if extra:
            parts.append(f"unexpected {extra}")
        if retyped:
            parts.append(f"wrong types {retyped}")
        raise SchemaMismatch(f"{what} does not match its declared schema: " + "; ".join(parts))
