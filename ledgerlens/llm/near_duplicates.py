"""Link documents whose sets of five-word runs are similar, by MinHash bands.

Texts with equal sets are one class from the start. MinHash values of each class are put into
bands, and classes that share a band are candidates. The number of bands and their length follow
from the wanted recall. Candidates that hang together are then compared on their full sets, in
blocks of bounded size: a large group is dealt out as pairs of blocks over many tasks, each
of which returns counts and not pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.texts import Slice, map_rows, mix, number_rows, read_documents, windows, words
from ledgerlens.sources.tables import write_table

WORDS = 5
SIMILARITY = 0.8
#: Share of the pairs right at the wanted similarity that must become candidates.
RECALL = 0.999
#: Most MinHash values per text; more allow longer bands, which have fewer false candidates.
HASHES = 256
#: Most runs of words, and most texts, in a block that is compared at once.
BLOCK_RUNS, BLOCK_TEXTS = 200_000, 1_000


def choose_bands(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """Number of bands and values per band: the longest bands that reach ``recall``."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def word_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct run of words; a shorter text is one run."""
    token, text, _ = words(Slice(texts))
    hashes, at = windows(token, text, WORDS)
    count = np.bincount(text, minlength=len(texts))
    for n in range(1, WORDS):
        if len(short := np.flatnonzero(count == n)):
            more, first = windows(token, text, n)
            mine = np.isin(text[first], short)
            hashes, at = np.concatenate([hashes, more[mine]]), np.concatenate([at, first[mine]])
    of = text[at]
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    return of[new], hashes[new]


def _sketches(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``doc_id, runs, set_a, set_b, bands``: size, 128-bit hash and band keys of each set."""
    bands, rows = choose_bands(similarity, recall, HASHES)
    factors = np.random.default_rng(7).integers(1, 1 << 32, (2, bands * rows), np.uint64).astype(np.uint32) | np.uint32(1)

    def start():
        def work(part: dict) -> dict:
            of, hashes = word_sets(part["text"])
            texts, first, runs = np.unique(of, return_index=True, return_counts=True)
            out = {"runs": np.zeros(len(part["text"]), np.int64), "set_a": np.zeros(len(part["text"]), np.int64)}
            out["set_b"], keys = out["set_a"].copy(), np.zeros((len(texts), bands), np.uint64)
            if len(texts):
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for k in range(bands * rows):
                    least = np.minimum.reduceat(short * factors[0, k] + factors[1, k], first)
                    keys[:, k // rows] = mix(keys[:, k // rows] ^ (least.astype(np.uint64) + np.uint64(k + 1 << 32)))
                out["runs"][texts] = runs
                out["set_a"][texts] = np.add.reduceat(mix(hashes), first).view(np.int64)
                out["set_b"][texts] = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), first).view(np.int64)
            ends = np.concatenate([[0], np.cumsum((out["runs"] > 0) * bands)]).astype(np.int32)
            return out | {"doc_id": part["doc_id"], "bands": pa.ListArray.from_arrays(ends, keys.view(np.int64).ravel())}

        return work

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs bigint, set_a bigint, set_b bigint, bands array<bigint>"
    return map_rows(docs.select("doc_id", "text"), schema, start)


def similar_texts(texts: list[str | None], similarity: float) -> np.ndarray:
    """Matrix that says which texts are similar; every text has at least one run of words."""
    n = len(texts)
    of, hashes = word_sets(texts)
    _, run, in_texts = np.unique(hashes, return_inverse=True, return_counts=True)
    # Runs that many texts share are multiplied as a dense matrix, the others pair by pair.
    common = in_texts > max(8, n // 50)
    column = np.cumsum(common) - 1
    dense = np.zeros((n, int(common.sum())), np.float32)
    mine = common[run]
    dense[of[mine], column[run[mine]]] = 1
    shared = dense @ dense.T
    order = np.argsort(run[~mine], kind="stable")
    rest, rest_run = of[~mine][order], run[~mine][order]
    for gap in range(1, int(in_texts[~common].max(initial=1))):
        same = rest_run[gap:] == rest_run[:-gap]
        a, b = rest[:-gap][same], rest[gap:][same]
        np.add.at(shared, (a, b), 1)
        np.add.at(shared, (b, a), 1)
    size = np.bincount(of, minlength=n)
    similar = shared >= similarity * (size[:, None] + size - shared) - 1e-3
    np.fill_diagonal(similar, False)
    return similar


def _compare(similarity: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links of each text to those of the other block, or within the one block."""
        _, once = np.unique(table["doc_id"].to_numpy(), return_index=True)
        table = table.take(once)
        first, second, block = (table[c].to_numpy() for c in ("first", "second", "block"))
        similar = similar_texts(table["text"].to_pylist(), similarity)
        if first[0] != second[0]:
            similar &= block[:, None] != block
        ids, copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
        root = ids.copy()
        while True:
            least = np.minimum(root, np.where(similar, root, np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        return pa.table({"doc_id": ids, "root": root, "links": similar @ copies})

    return compare


def link_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row ``doc_id, class_id, n_links`` per document of ``docs`` (``doc_id, text``).

    ``n_links`` counts the other documents whose set of five-word runs has at least the given
    Jaccard similarity, copies included. ``class_id`` is the smallest ``doc_id`` that can be
    reached over such links, the document's own if it has none. Case and punctuation don't
    count. Texts that are null or have no word are linked to nothing. ``doc_id`` is an integer;
    of rows that repeat one, a single row is used, and rows where it is null are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    sketches = write_table(spark, _sketches(docs, similarity, recall).dropDuplicates(["doc_id"]), "sketches")
    classes = sketches.where("runs > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("runs").alias("runs"), F.first("bands").alias("bands")
    )
    classes = write_table(spark, classes, "classes")

    bands = classes.select("first_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("first_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(bands.join(shared, "band").select(F.col("first_id").alias("a"), "b"))
    members = groups.join(classes.drop("bands"), groups["id"] == classes["first_id"])
    sizes = members.groupBy("component").agg(F.sum("runs").alias("all_runs"), F.count("*").alias("all_texts"))
    blocks = F.greatest(F.ceil(F.col("all_runs") / BLOCK_RUNS), F.ceil(F.col("all_texts") / BLOCK_TEXTS))
    members = members.join(sizes.select("component", blocks.alias("blocks")), "component").select(
        "component", "copies", "blocks", F.col("id").alias("doc_id"), F.pmod(F.xxhash64("id"), "blocks").alias("block")
    )
    # A block meets each block of its group once, and itself.
    dealt = (
        members.join(docs, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("component", "doc_id", "text", "copies", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )
    compared = dealt.groupBy("component", "first", "second").applyInArrow(_compare(similarity), "doc_id long, root long, links long")
    compared = write_table(spark, compared, "compared")
    reached = connected_components(compared.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links")).join(reached.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    found = classes.select("set_a", "set_b", "first_id", "copies").join(links.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    return sketches.select("doc_id", "set_a", "set_b", "runs").join(found, ["set_a", "set_b"], "left").select(
        "doc_id",
        F.when(F.col("runs") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.when(F.col("runs") > 0, F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).alias("n_links"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class, with all its columns: the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are compared like any others. Of a class, a row without
    ``doc_id`` stays only if no row has one. All rows without words stay.
    """
    rows = number_rows(docs)
    classes = link_near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text")).withColumnRenamed("doc_id", "key")
    ranked = rows.select("key", F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "key").alias("rank")).join(classes, "key")
    kept = ranked.groupBy("class_id").agg(F.min("rank")["key"].alias("key"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return link_near_duplicates(read_documents(spark, folder))
