"""Find long byte strings that occur more than once in a corpus, with suffix arrays.

Every string of the wanted width is looked up under the smallest hash of the short strings in
it. Equal strings have equal smallest hashes, so neighbouring positions with the same one
form a stretch of text, and only stretches under one hash have to be compared. Equal stretches
are compared once. Different ones are sorted together by a suffix array over tokens of
a few words, and common prefixes in its order show which strings repeat.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.suffix_array import suffix_array
from ledgerlens.llm.texts import Hashes, map_rows, read_documents
from ledgerlens.sources.tables import write_table

WIDTH = 200
#: Length of the short strings whose hashes are compared.
SHORT = 32
#: Text that one suffix array sorts, about.
SORTED_BYTES = 1 << 18
#: A hash with more text than this is not sorted in one task; its strings are counted instead.
HEAVY_BYTES = 8 << 20
#: A token starts at each word that begins with a to f, a digit or a byte outside ASCII. The two bytes
#: around a start decide it, so equal strings are cut alike, and there are fewer suffixes than words.
TOKEN = re.compile(rb"(?s).+?(?:(?<=[^A-Za-z0-9\x80-\xff])(?=[a-fA-F0-9\x80-\xff])|\Z)")


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


def _stretches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, key, same, start, size, folded`` for each stretch under one smallest hash.

    ``same`` is a hash of the stretch. ``folded`` ones may hold a string twice themselves.
    """
    inside = width - SHORT + 1

    def start():
        def work(rows: dict) -> dict:
            out = [(np.empty(0, np.int64),) * 5]
            ids = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                data = np.frombuffer((text or "").encode(), np.uint8)
                if len(data) < width:
                    continue
                hashes = Hashes(data)
                short = hashes.of(slice(0, len(data) - SHORT + 1), slice(SHORT, None))
                least = _smallest(short, inside)
                first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                count = np.diff(np.append(first, len(least)))
                size = count + width - 1
                # A stretch can hold a string twice if its short string occurs again close by.
                low = np.flatnonzero(short <= least.max())
                low = low[np.argsort(short[low], kind="stable")]
                again = (short[low[1:]] == short[low[:-1]]) & (np.diff(low) < inside)
                folded = np.isin(least[first], short[low[1:][again]])
                ids += [doc_id] * len(first)
                out.append((least[first].view(np.int64), hashes.of(first, first + size).view(np.int64), first, size, folded))
            key, same, first, size, folded = map(np.concatenate, zip(*out))
            return {"doc_id": ids, "key": key, "same": same, "start": first, "size": size, "folded": folded.astype(bool)}

        return work

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), f"doc_id {kind}, key bigint, same bigint, start bigint, size bigint, folded boolean", start)


def _common(hashes: Hashes, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common prefix at positions ``a`` and ``b``, ``most`` at the most."""
    length = np.zeros(len(a), np.int64)
    step = 1 << int(most.max(initial=1)).bit_length()
    while step:
        longer = length + step
        fits = np.flatnonzero(longer <= most)
        equal = hashes.of(a[fits], a[fits] + longer[fits]) == hashes.of(b[fits], b[fits] + longer[fits])
        length[fits[equal]] = longer[fits[equal]]
        step >>= 1
    return length


def _sorted_repeats(parts: list[bytes], tokens: list[list[bytes]], width: int) -> np.ndarray:
    """Whether the string at each byte of the joined parts repeats, if a token starts inside it.

    Suffixes at token starts are sorted. A string belongs to the next token start after its own
    start: it repeats if the bytes before that token are equal for two suffixes that have
    enough bytes in common.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    rank = {t: k for k, t in enumerate(sorted({t for part in tokens for t in part}), 2)}
    symbols = [s for part in tokens for s in [*map(rank.__getitem__, part), 1]]
    symbols[-1] = 0
    sizes = np.array([s for part in tokens for s in [*map(len, part), 0]], np.int64)
    start = np.cumsum(sizes) - sizes
    before = np.concatenate([[0], sizes[:-1]])
    end = np.repeat(np.cumsum([len(p) for p in parts]), [len(t) + 1 for t in tokens])
    order = np.array(suffix_array(symbols))
    order = order[sizes[order] > 0]
    start, before, room = start[order], before[order], (end - start)[order]
    hashes = Hashes(data)
    common = np.zeros(len(order), np.int64)
    common[1:] = _common(hashes, start[:-1], start[1:], np.minimum(np.minimum(room[:-1], room[1:]), width))
    repeats = np.zeros(len(data), bool)
    for back in range(1, min(int(before.max(initial=0)), width - 1) + 1):
        group = np.cumsum(common < width - back)
        mine = np.flatnonzero((before >= back) & (room >= width - back))
        left = hashes.of(start[mine] - back, start[mine]) + group[mine].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        _, which, count = np.unique(left, return_inverse=True, return_counts=True)
        repeats[start[mine[count[which] > 1]] - back] = True
    return repeats


def repeated_strings(parts: list[bytes], width: int = WIDTH) -> list[np.ndarray]:
    """For each part, the starts of its strings of ``width`` bytes that occur twice in all parts."""
    tokens = [TOKEN.findall(p) for p in parts]
    bounds = np.cumsum([0] + [len(p) for p in parts])
    repeats = _sorted_repeats(parts, tokens, width)
    # Strings within one long token have no token start inside; there, every byte is a token.
    long = [k for k, part in enumerate(tokens) if max(map(len, part), default=0) >= width]
    if long:
        more = _sorted_repeats([parts[k] for k in long], [[bytes([b]) for b in parts[k]] for k in long], width)
        for k, found in zip(long, np.split(more, np.cumsum([len(parts[k]) for k in long])[:-1])):
            repeats[bounds[k] : bounds[k + 1]] |= found
    return [np.flatnonzero(repeats[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _covered(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """The longest runs of bytes that strings at sorted ``starts`` cover."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.diff(starts) > width)
    return list(zip(starts[np.append(0, new + 1)].tolist(), (starts[np.append(new, len(starts) - 1)] + width).tolist()))


def _compare(width: int):
    def compare(table: pa.Table) -> pa.Table:
        rows = []
        found = repeated_strings(table["data"].to_pylist(), width)
        for same, size, starts in zip(table["same"].to_pylist(), table["size"].to_pylist(), found):
            rows += [(same, size, a, b) for a, b in _covered(starts, width)]
        columns = zip(*rows) if rows else [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["same", "size", "from", "to"])

    return compare


def _cut(needed: DataFrame, docs: DataFrame) -> DataFrame:
    """The bytes of stretches: ``key, same, size, heavy, data``."""

    def start():
        def work(rows: dict) -> dict:
            out = {"key": [], "same": [], "size": [], "heavy": [], "data": []}
            for text, stretches in zip(rows["text"], rows["stretches"]):
                data = text.encode()
                for s in stretches:
                    for c in ("key", "same", "size", "heavy"):
                        out[c].append(s[c])
                    out["data"].append(data[s["start"] : s["start"] + s["size"]])
            return out

        return work

    by_doc = needed.groupBy("doc_id").agg(F.collect_list(F.struct("key", "same", "start", "size", "heavy")).alias("stretches"))
    texts = docs.select("doc_id", "text").join(by_doc, "doc_id").select("text", "stretches")
    return map_rows(texts, "key bigint, same bigint, size bigint, heavy boolean, data binary", start)


def _counted(heavy: DataFrame, width: int) -> DataFrame:
    """Repeated strings of stretches that are too many to sort in one task, by their hashes."""

    def start():
        def work(rows: dict) -> dict:
            out = [(np.empty(0, np.int64),) * 4]
            for same, size, data in zip(rows["same"], rows["size"], rows["data"]):
                at = np.arange(size - width + 1)
                string = Hashes(np.frombuffer(data, np.uint8)).of(at, at + width).view(np.int64)
                out.append((string, np.full(len(at), same), np.full(len(at), size), at))
            return dict(zip(("string", "same", "size", "from"), map(np.concatenate, zip(*out))))

        return work

    strings = map_rows(heavy.select("same", "size", "data"), "string bigint, same bigint, size bigint, from bigint", start)
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return strings.join(twice, "string").select("same", "size", "from", (F.col("from") + width).alias("to"))


def _merged(spans: str) -> Column:
    """The column's spans sorted, with those joined that overlap or touch."""

    @F.arrow_udf("array<struct<start:bigint,end:bigint>>")
    def merge(batch: pa.Array) -> pa.Array:
        out = []
        for row in batch.to_pylist():
            merged: list[dict] = []
            for span in sorted(row, key=lambda s: s["start"]):
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            out.append(merged)
        return pa.array(out, batch.type)

    return merge(F.col(spans))


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Rows ``doc_id, spans`` for the documents with bytes that a repeated string covers.

    A string of ``width`` bytes repeats if it starts anywhere else too, in the same text or
    another; no string reaches beyond its text. ``spans`` are ranges of bytes in UTF-8, sorted
    and apart. Null and shorter texts have none. Rows that repeat a ``doc_id`` count as texts
    of their own and share one result.
    """
    spark = docs.sparkSession
    stretches = write_table(spark, _stretches(docs, width), "stretches")
    shared = stretches.groupBy("key").agg(F.count("*").alias("n"), F.max("folded").alias("any_folded"))
    stretches = write_table(spark, stretches.join(shared.where("n > 1 OR any_folded").select("key"), "key"), "shared_stretches")
    first = F.min(F.struct("doc_id", "start")).alias("first")
    kinds = stretches.groupBy("key", "same", "size").agg(F.count("*").alias("copies"), first, F.max("folded").alias("folded"))
    kinds = write_table(spark, kinds, "kinds")
    rivals = kinds.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"), F.max("folded").alias("any_folded"))
    rivals = rivals.where("n > 1 OR any_folded").select("key", "bytes", (F.col("bytes") > HEAVY_BYTES).alias("heavy"))
    needed = kinds.join(rivals, "key").select("key", "same", "size", "heavy", "first.doc_id", "first.start")
    total = needed.where("NOT heavy").agg(F.sum("size")).first()[0] or 0
    pieces = write_table(spark, _cut(needed, docs), "pieces")

    light = pieces.where("NOT heavy").withColumn("part", F.pmod(F.xxhash64("key"), F.lit(total // SORTED_BYTES + 1)))
    found = light.groupBy("part").applyInArrow(_compare(width), "same bigint, size bigint, from bigint, to bigint")
    whole = kinds.where("copies > 1").select("same", "size", F.lit(0).cast("long").alias("from"), F.col("size").alias("to"))
    found = found.union(_counted(pieces.where("heavy"), width)).union(whole)
    span = F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))
    spans = stretches.join(found, ["same", "size"]).groupBy("doc_id").agg(F.collect_set(span).alias("spans"))
    return spans.select("doc_id", _merged("spans").alias("spans"))


def kept_bytes(text: Column, spans: Column) -> Column:
    """The UTF-8 bytes of ``text`` outside ``spans``, as binary."""
    data = F.encode(text, "UTF-8")
    size = F.octet_length(data).cast("long")
    ends = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    gaps = F.zip_with(ends, F.concat(spans["start"], F.array(size)), lambda a, b: F.struct(a.alias("at"), (b - a).alias("n")))

    def cut(whole: Column) -> Column:
        # Joined as hexadecimal text: appending bytes part by part would copy all before them.
        return F.unhex(F.array_join(F.transform(gaps, lambda g: F.hex(F.substring(whole, g["at"].cast("int") + 1, g["n"].cast("int")))), ""))

    return F.when(F.size(spans) == 0, data).otherwise(F.get(F.transform(F.array(data), cut), F.lit(0)))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated strings."""
    docs = read_documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    rows = docs.join(repeated_spans(docs), "doc_id", "left").withColumn("spans", F.coalesce("spans", none))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rows.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(kept_bytes(F.col("text"), F.col("spans")), 256).alias("kept_sha256"),
    )
