"""Helpers shared by the text operators: reading, running numpy code in tasks, hashing tokens.

Operators look at a slice of texts at a time as one array of characters. Tokens are runs in
that array, and prefix sums give the 64-bit hash of any run without a Python object per token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from ledgerlens.sources.tables import table_path, write_table

#: Rows handed to Python code at a time, so long texts do not pile up in a worker's memory.
ROWS = 128
#: Characters below this have their own entry in the tables of classes and lower cases.
CODES = 0x20000
OTHER, LETTER, DIGIT, STOP = range(4)
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def number_rows(docs: DataFrame) -> DataFrame:
    """A written table ``key, row``: a number of its own for each row, and the row as a struct.

    It tells rows apart that repeat a ``doc_id`` or have none.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row"))
    return write_table(docs.sparkSession, rows, "numbered_rows")


def map_rows(df: DataFrame, schema: str, start: Callable[[], Callable[[dict], dict]], rows: int = ROWS) -> DataFrame:
    """Apply Python code to slices of ``df`` of so many rows.

    ``start`` runs once per task and returns the function that turns a slice (lists by column
    name) into output columns (lists or arrays by column name, of any common length).
    """
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                out = work(batch.slice(at, rows).to_pydict())
                cols = [out[f.name] for f in arrow]
                cols = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(cols, arrow)]
                yield pa.RecordBatch.from_arrays(cols, schema=arrow)

    return df.mapInArrow(run, schema)


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and lower case of each character; those from ``CODES`` on count as letters."""
    chars = list(map(chr, range(CODES)))
    classes = np.array([LETTER if c.isalpha() else DIGIT if c.isdecimal() else OTHER for c in chars], np.uint8)
    classes[[ord(c) for c in ".!?:\n"]] = STOP
    classes[-1] = LETTER
    lower = np.array([ord(low) if len(low := c.lower()) == 1 else ord(c) for c in chars], np.uint32)
    return classes, lower


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2^64."""
    both = np.empty((2, size), np.uint64)
    both[:, 0] = 1
    both[0, 1:], both[1, 1:] = _BASE, _INVERSE
    return tuple(np.multiply.accumulate(both, axis=1))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """64-bit hashes of any part of an array of characters or bytes."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(12, int(len(codes)).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hash of each part ``start:end``; equal parts have equal hashes wherever they are."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


class Slice:
    """Texts as one array of characters, each text followed by a line end; null is empty."""

    def __init__(self, texts: Sequence[str | None]):
        texts = [t or "" for t in texts]
        self.codes = np.frombuffer("".join([f"{t}\n" for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
        classes, lower = _tables()
        known = np.minimum(self.codes, CODES - 1)
        self.classes = classes[known]
        self.lower = np.where(self.codes < CODES, lower[known], self.codes)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each longest run where ``inside`` holds and its value stays the same."""
        edge = np.flatnonzero(np.diff(inside, prepend=0, append=0))
        start, end = edge[:-1], edge[1:]
        keep = inside[start] != 0
        return start[keep], end[keep]

    def text_of(self, start: np.ndarray) -> np.ndarray:
        """Number of the text that each position lies in."""
        return np.searchsorted(self.ends, start, side="right")


def words(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash in lower case and text number of each run of letters and digits, and its start."""
    start, end = part.runs(((part.classes == LETTER) | (part.classes == DIGIT)).view(np.uint8))
    return Hashes(part.lower).of(start, end), part.text_of(start), start


def windows(tokens: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive tokens of one text, and the number of its first token."""
    at = np.flatnonzero(text[width - 1 :] == text[: len(text) - width + 1]) if len(text) >= width else np.empty(0, np.int64)
    return Hashes(tokens).of(at, at + width), at


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted number among sorted ``keys``, -1 if it is not there."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each ``start``, one after the other."""
    ends = np.cumsum(count)
    return np.repeat(start - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)
