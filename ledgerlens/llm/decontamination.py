"""Find documents that contain benchmark items, also with other numbers, names or units.

Texts are cut into tokens. Numbers, units after a number, and capitalised words become typed
placeholders, so "Anna buys 3 kg" and "Otto buys 12 kg" share one template. The first word of a
sentence may be a name or not, so each text is read both ways. Windows of five template tokens
are hashed and joined. A match counts if it follows the item in order and its slots agree: each
value of the item stands for one value in the document everywhere.

Before the join, documents drop the windows that no item has, by a bitmap of fixed size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlens.llm.texts import DIGIT, OTHER, STOP, Hashes, Slice, map_rows, number_rows, read_documents, windows
from ledgerlens.sources.tables import write_table

WINDOW = 5
#: Items of so few tokens have one window, which has to be there unchanged.
SHORT = (3, 4)
#: Share of an item's windows that a document has to contain.
COVERAGE = 0.8
#: Ordinary words that make a match with changed slots certain. With fewer, all of the item has to
#: match, and at least half of its distinct tokens must be ordinary words.
LITERALS = 8
#: A match may shift by about so many tokens where words were added or left out.
DRIFT = 8
BITMAP_BITS = 1 << 24
#: Units of measure, singular, plural and short forms.
UNITS = frozenset(
    "mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ton tons "
    "ounce ounces oz pound pounds lb lbs ml cl l liter liters litre litres gallon gallons second seconds minute "
    "minutes min hour hours h day days week weeks month months year years cent cents dollar dollars euro euros "
    "percent degree degrees meter meters metre metres kilometer kilometers kilometre kilometres mph kmh".split()
)
_WORD, _NUMBER, _NAME, _UNIT = range(4)


def _unit_hashes() -> np.ndarray:
    part = Slice(sorted(UNITS))
    return Hashes(part.lower).of(np.concatenate([[0], part.ends[:-1]]), part.ends - 1)


def templates(part: Slice, units: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Values of every token of a slice of texts in both readings, and its text number.

    Values are hashes of the tokens in lower case whose last two bits give the kind of slot, or
    0 for ordinary words. Capitalised first words of sentences are ordinary words in the first
    reading and names in the second.
    """
    codes, classes = part.codes, part.classes.copy()
    inner = ((codes[1:-1] == ord(".")) | (codes[1:-1] == ord(","))) & (classes[:-2] == DIGIT) & (classes[2:] == DIGIT)
    classes[1:-1][inner] = DIGIT
    stops = np.concatenate([[0], np.cumsum(classes == STOP)])
    capitals = np.concatenate([[0], np.cumsum(part.lower != codes)])
    classes[classes == STOP] = OTHER
    start, end = part.runs(classes)
    hashes = Hashes(part.lower).of(start, end)
    number = classes[start] == DIGIT
    after_number = np.concatenate([[False], number[:-1]])
    first = np.concatenate([[True], stops[start[1:]] > stops[end[:-1]]])[: len(start)]
    title = (part.lower[start] != codes[start]) & (capitals[end] - capitals[start] == 1) & (end - start > 1)
    unit = after_number[: len(start)] & ~number & np.isin(hashes, units)
    readings = []
    for names in (title & ~first, title):
        kind = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(names, _NAME, _WORD))).astype(np.uint64)
        readings.append((hashes & ~np.uint64(3)) | kind)
    return readings, part.text_of(start)


def _windows(df: DataFrame, key: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """Rows ``key, reading, pos, n, hash, tokens`` for each window, or for those that the bitmap has."""
    kind, key_type = df.schema[key].dataType.simpleString(), to_arrow_type(df.schema[key].dataType)
    shared = df.sparkSession.sparkContext.broadcast(bitmap)

    def start():
        units, bits = _unit_hashes(), shared.value

        def work(rows: dict) -> dict:
            readings, text = templates(Slice(rows["text"]), units)
            parts = [found(rows[key], k, values, text, WINDOW) for k, values in enumerate(readings)]
            parts += [found(rows[key], -width, readings[0], text, width) for width in SHORT]
            return {c: pa.concat_arrays([p[c] for p in parts]) for c in parts[0]}

        def found(keys: list, reading: int, values: np.ndarray, text: np.ndarray, width: int) -> dict:
            slot = values & np.uint64(3)
            hashes, at = windows(np.where((slot == _WORD) | (width < WINDOW), values, slot), text, width)
            of = text[at]
            first = np.searchsorted(of, of)
            count = np.searchsorted(of, of, side="right") - first
            if bits is not None:
                bit = hashes & np.uint64(BITMAP_BITS - 1)
                keep = np.flatnonzero((bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1))
            else:
                keep = np.flatnonzero((width == WINDOW) | (count == 1))
            tokens = values[at[keep][:, None] + np.arange(width)].view(np.int64).ravel()
            return {
                key: pa.array([keys[i] for i in of[keep]], key_type),
                "reading": pa.array(np.full(len(keep), reading, np.int32)),
                "pos": pa.array(keep - first[keep]),
                "n": pa.array(count[keep]),
                "hash": pa.array(hashes[keep].view(np.int64)),
                "tokens": pa.ListArray.from_arrays(np.arange(len(keep) + 1, dtype=np.int32) * width, tokens),
            }

        return work

    return map_rows(df.select(key, "text"), f"{key} {kind}, reading int, pos bigint, n bigint, hash bigint, tokens array<bigint>", start)


def _bitmap(items: DataFrame) -> np.ndarray:
    """The items' window hashes as a bitmap; at most ``BITMAP_BITS / 64`` numbers reach the driver."""
    bit = F.expr(f"(hash & {BITMAP_BITS - 1})")
    cells = items.select(F.shiftright(bit, 6).alias("cell"), F.expr(f"shiftleft(1L, CAST({BITMAP_BITS - 1} & hash & 63 AS INT))").alias("bits"))
    found = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(BITMAP_BITS // 64, np.uint64)
    out[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs ``doc_id, item_id, coverage, copied`` of documents and the items they contain.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are
    ignored. ``coverage`` is the share of the item's windows found in order; ``copied`` is true
    if that share is reached with unchanged numbers, names and units. Items of three or four words
    are found unchanged only. Those of one or two, which stand in ordinary texts by chance, and
    null or empty texts match nothing. Repeated rows give one pair.
    """
    spark = docs.sparkSession
    items = write_table(spark, _windows(benchmark.dropDuplicates(["item_id", "text"]), "item_id"), "benchmark_windows")
    theirs = items.select("item_id", "reading", F.col("pos").alias("item_pos"), "n", "hash", F.col("tokens").alias("item_tokens"))
    ours = _windows(docs, "doc_id", _bitmap(items)).drop("n")
    # Each pair of windows lies in two overlapping bands of the shift between both texts.
    shift = F.col("pos") - F.col("item_pos")
    pairs = ours.join(theirs, ["hash", "reading"]).withColumn(
        "band", F.explode(F.array(F.floor(shift / DRIFT) * 2, F.floor((shift + DRIFT // 2) / DRIFT) * 2 + 1))
    )
    same = F.col("tokens") == F.col("item_tokens")
    bands = pairs.groupBy("doc_id", "item_id", "n", "band", "reading").agg(
        F.count_distinct("item_pos").alias("found"),
        F.count_distinct(F.when(same, F.col("item_pos"))).alias("same"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_tokens", "tokens")))).alias("slots"),
    )
    item = F.array_distinct("slots.item_tokens")
    consistent = F.size("slots") == F.size(item)
    literals = F.size(F.filter(item, lambda t: t.bitwiseAND(3) == 0))
    certain = (literals >= LITERALS) | ((F.col("found") == F.col("n")) & (2 * literals >= F.size(item)))
    copied = F.col("same") >= COVERAGE * F.col("n")
    changed = (F.col("found") >= COVERAGE * F.col("n")) & consistent & certain
    return (
        bands.where(copied | changed)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.col("found") / F.col("n")).alias("coverage"), F.max(copied).alias("copied"))
    )


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    rows = number_rows(docs)
    found = find_benchmark_items(rows.select(F.col("key").alias("doc_id"), "row.text"), benchmark)
    return rows.join(found.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains an item of the ``benchmark`` table, with the item."""
    return find_benchmark_items(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
