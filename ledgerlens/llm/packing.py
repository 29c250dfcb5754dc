"""Pack tokenised documents into training sequences of one length, with next to no padding.

Each partition is read once and holds a fixed number of open windows. A document goes where it
leaves the least room; when none has room for it, the fullest is filled up with its first tokens
and given out. What a partition has left over is joined end to end, and what is then left over
of all partitions, less than one window each, is joined once more.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string
from tokenizers import Tokenizer

from ledgerlens.llm.bpe import BytePairEncoder, load_encoder
from ledgerlens.llm.texts import map_rows, read_documents
from ledgerlens.sources.tables import write_table

#: Tokens of a sequence; a power of two.
LENGTH = 2048
#: Windows that a partition keeps open.
OPEN_WINDOWS = 64
#: Token that ends each document.
END = 1
#: Sequences made from the leftovers of all partitions are numbered from here.
LAST_SEQUENCES = 1 << 62
_COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


class LibraryEncoder(BytePairEncoder):
    """Encodes new pieces with the ``tokenizers`` library: the same ids in a third of the time."""

    def __init__(self, path: str):
        super().__init__(path)
        self.library = Tokenizer.from_file(path)

    def encode_piece(self, piece: str) -> list[int]:
        if ord(piece[0]) in self.special:
            return super().encode_piece(piece)
        # The model takes each byte as the letter that stands for it in the vocabulary.
        letters = piece if piece.isascii() and piece.isprintable() else "".join(self.letters[b] for b in piece.encode())
        return [token.id for token in self.library.model.tokenize(letters)]


class Packer:
    """Windows of one partition; ``give`` takes each full one as a list of pieces.

    A piece is ``(document, start, ids, tokens of the document)``.
    """

    def __init__(self, length: int, windows: int, give: Callable[[list[tuple]], None]):
        self.length, self.windows, self.give = length, windows, give
        self.rooms: list[tuple[int, int]] = []
        self.open: dict[int, list[tuple]] = {}
        self.numbers = count()

    def add(self, document: object, ids: np.ndarray) -> None:
        """Place all ids of a document."""
        total = len(ids)
        whole = total - total % self.length
        for start in range(0, whole, self.length):
            self.give([(document, start, ids[start : start + self.length], total)])
        start = whole
        while start < total:
            at = bisect_left(self.rooms, (total - start,))
            if at < len(self.rooms):
                room, window = self.rooms.pop(at)
            elif len(self.rooms) < self.windows:
                room, window = self.length, next(self.numbers)
                self.open[window] = []
            else:
                room, window = self.rooms.pop(0)
            # Copied, as a view would keep the ids of all documents read with this one.
            piece = ids[start : start + room].copy()
            self.open[window].append((document, start, piece, total))
            start += len(piece)
            if room > len(piece):
                insort(self.rooms, (room - len(piece), window))
            else:
                self.give(self.open.pop(window))

    def finish(self) -> list[tuple]:
        """Join the open windows, fullest first; returns the pieces that fill no sequence."""
        rest, room = [], self.length
        for _, window in self.rooms:
            for document, start, ids, total in self.open[window]:
                while len(ids) >= room:
                    self.give([*rest, (document, start, ids[:room], total)])
                    ids, start, rest, room = ids[room:], start + room, [], self.length
                if len(ids):
                    rest.append((document, start, ids, total))
                    room -= len(ids)
        return rest


def _rows(pieces: list[tuple], sequence: int | None, keep_ids: bool, at: int = 0) -> Iterator[tuple]:
    for document, start, ids, total in pieces:
        yield document, start, len(ids), crc32(ids.astype("<u4")), total, sequence, at, ids if keep_ids else None
        at += len(ids)


def _cut_last(offset: int, length: int, total: int, size: int) -> list[tuple[int, int, int]]:
    """Cuts of the piece at ``offset`` of all leftovers: ``(sequence, offset in it, length)``.

    Sequences have ``size`` tokens; those after the last full one have the powers of two that add
    up to the rest, so they need no padding either.
    """
    whole = total - total % size
    cuts, end = [], offset + length
    while offset < end:
        number, first, room = offset // size, offset - offset % size, size
        if offset >= whole:
            first, room = whole, 1 << (total - whole).bit_length() - 1
            while first + room <= offset:
                first, number = first + room, number + 1
                room = 1 << (total - first).bit_length() - 1
        part = min(end, first + room) - offset
        cuts.append((number, offset - first, part))
        offset += part
    return cuts


def pack(docs: DataFrame, encoder: BytePairEncoder, length: int = LENGTH, windows: int = OPEN_WINDOWS, with_ids: bool = True) -> DataFrame:
    """Every token of ``docs`` in sequences of ``length`` tokens: one row per piece of a document.

    Rows are ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids``. A piece
    has ``length`` of the document's ``doc_tokens`` ids from ``start`` on, the end mark included,
    and stands at ``offset`` of its sequence; ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit numbers. All sequences are full, but for at most one of each smaller
    power of two. ``with_ids=False`` leaves ``ids`` out. Null and empty texts are an end mark
    alone; rows that repeat a ``doc_id`` or have none are packed like others.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(encoder)
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_COLUMNS}"
    arrow = to_arrow_schema(_parse_datatype_string(f"{columns}, partition int"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, done = TaskContext.get().partitionId(), []
        sequences = count(partition << 33)
        packer = Packer(length, windows, lambda pieces: done.extend(_rows(pieces, next(sequences), with_ids)))

        def result() -> pa.RecordBatch:
            values = [*zip(*done)] or [()] * (len(arrow) - 1)
            values.append([partition] * len(done))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, arrow)], schema=arrow)

        for batch in batches:
            documents = iter(batch["doc_id"].to_pylist())
            for ids, counts in shared.value.encode_all(batch["text"]):
                for part in np.split(ids, np.cumsum(counts)[:-1]):
                    packer.add(next(documents), np.append(part, np.int32(END)))
                yield result()
        done.extend(_rows(packer.finish(), None, True))
        yield result()

    packed = write_table(spark, docs.select("doc_id", "text").mapInArrow(run, _parse_datatype_string(f"{columns}, partition int")), "packed")
    out = [c for c in packed.columns if c != "partition" and (with_ids or c != "ids")]
    left = packed.where(F.col("sequence_id").isNull())
    # One row per partition, so that one task can add them up.
    sizes = left.groupBy("partition").agg(F.sum("length").alias("size"))
    before = F.sum("size").over(Window.orderBy("partition")) - F.col("size")
    places = sizes.select("partition", before.alias("before"), F.sum("size").over(Window.partitionBy()).alias("total"))
    left = left.join(places, "partition").withColumn("offset", F.col("before") + F.col("offset"))

    names = packed.columns[:-1]

    def start() -> Callable[[dict], dict]:
        def work(rows: dict) -> dict:
            done = []
            for document, first, ids, tokens, offset, total in zip(*(rows[c] for c in ("doc_id", "start", "ids", "doc_tokens", "offset", "total"))):
                ids, used = np.array(ids, np.int32), 0
                for number, place, size in _cut_last(offset, len(ids), total, length):
                    piece = document, first + used, ids[used : used + size], tokens
                    done += _rows([piece], LAST_SEQUENCES + number, True, place)
                    used += size
            return {name: [row[k] for row in done] for k, name in enumerate(names)}

        return work

    last = map_rows(left, columns, start)
    return packed.where(F.col("sequence_id").isNotNull()).select(out).unionByName(last.select(out))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every piece of every document in sequences of 2,048 tokens."""
    return pack(read_documents(spark, folder), load_encoder(kind=LibraryEncoder), with_ids=False)
