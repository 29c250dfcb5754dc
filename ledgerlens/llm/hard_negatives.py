"""Mine hard negatives: rows of another label that score a little below an anchor's positives.

Candidates are ordered along a Hilbert curve and written as a Parquet table of blocks, each
with the least and greatest value per dimension. From these, interval arithmetic bounds the
scores that an anchor can have in a block; blocks whose bounds miss all of its windows are not
read. The bounds never exclude a result, so results equal those of comparing all pairs.

Blocks are dealt into tiles of bounded size. A task loads one tile and lets the anchors stream
past, so neither all candidates nor all anchors have to fit into memory anywhere.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from ledgerlens.llm.texts import map_rows, ranges
from ledgerlens.sources.tables import write_table

#: Bits of the curve per dimension.
CURVE_BITS = 4
#: Rows of a block, and at most so many in a tile.
BLOCK_ROWS, TILE_ROWS = 256, 1 << 17
#: Anchors compared with a block at a time.
ANCHORS = 256
_NONE = -np.iinfo(np.int64).max
_POINTS = "curve binary, id long, label long, vector binary"
_BLOCKS = "ids binary, labels binary, vectors binary, low binary, high binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on a Hilbert curve of each row of ``cells`` (numbers of so many bits), as bytes.

    The curve's inverse transform undoes the turns of each level, from coarse to fine, and a Gray
    code then orders the cells of one level so that neighbours differ in one dimension.
    """
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            turned = (axis >> level) & 1 == 1
            flip = np.where(turned, below, 0)
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= flip | swap
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turns = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turns ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turns
    planes = [(x >> level) & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)


def _points(vectors: DataFrame, scale: int) -> tuple[DataFrame, str, int]:
    """Rows that take part, as whole numbers in bytes with their place on the curve.

    Also returns the smallest number type that holds all values, and the number of rows.
    """
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & usable)
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))
    low, high, dims, n = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector")), F.count("*")).first()
    low, high, dims = low or 0, high or 0, max(dims or 0, 1)
    kind = next(t for t in ("<i2", "<i4", "<i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    step = max(1, (high - low + 1) >> CURVE_BITS)

    def start() -> Callable[[dict], dict]:
        def work(batch: dict) -> dict:
            values = np.zeros((len(batch["id"]), dims), kind)
            for row, vector in zip(values, batch["vector"]):
                row[: len(vector)] = vector
            cells = np.minimum((values.astype(float) - low) // step, (1 << CURVE_BITS) - 1).astype(np.int64)
            keys = hilbert_keys(cells, CURVE_BITS)
            return {"curve": [k.tobytes() for k in keys], "id": batch["id"], "label": batch["label"], "vector": [v.tobytes() for v in values]}

        return work

    return write_table(vectors.sparkSession, map_rows(rows, _POINTS, start, 4096), "points"), kind, n


def _blocks(points: DataFrame, kind: str) -> DataFrame:
    """The points as a table of blocks with their bounds, neighbours on the curve together."""

    def start() -> Callable[[dict], dict]:
        def work(rows: dict) -> dict:
            vectors = np.frombuffer(b"".join(rows["vector"]), kind).reshape(len(rows["id"]), -1)
            ids, labels = np.array(rows["id"], np.int64), np.array(rows["label"], np.int64)
            parts = {"ids": ids, "labels": labels, "vectors": vectors, "low": vectors.min(0), "high": vectors.max(0)}
            return {name: [part.tobytes()] for name, part in parts.items()}

        return work

    ordered = points.repartitionByRange("curve", "id").sortWithinPartitions("curve", "id")
    return write_table(points.sparkSession, map_rows(ordered, _BLOCKS, start, BLOCK_ROWS), "candidate_blocks")


class Tile:
    """Blocks of candidates in memory, searched for many anchors at a time."""

    def __init__(self, rows: list[dict], kind: str):
        self.ids, self.labels = ([np.frombuffer(r[c], np.int64) for r in rows] for c in ("ids", "labels"))
        self.vectors = [np.frombuffer(r["vectors"], kind).reshape(len(ids), -1) for r, ids in zip(rows, self.ids)]
        self.low, self.high = (np.array([np.frombuffer(r[c], kind) for r in rows]).astype(float) for c in ("low", "high"))

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, first: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``first`` best candidates in each window ``low..high`` of each anchor.

        Candidates have the anchor's label if ``same``, else another one. Both results have the shape
        anchors x windows x ``first``; missing ones score the least number there is.
        """
        found = np.full((*low.shape, first), _NONE), np.zeros((*low.shape, first), np.int64)
        up, down = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
        most, least = up @ self.high.T + down @ self.low.T, up @ self.low.T + down @ self.high.T
        # Sums of very large values are rounded; bounds are widened by more than that.
        slack = 1e-12 * (np.abs(vectors).astype(float) @ np.maximum(np.abs(self.low), np.abs(self.high)).T)
        most, least = most + slack, least - slack
        # Whole numbers below 2^53 are exact as floats, and much faster to multiply.
        exact = slack.max(initial=0) * 1e12 < 2**53
        anchors = vectors.astype(float if exact else np.int64)
        for k in np.argsort(-most.max(0)):
            floor = np.maximum(low, found[0][..., -1])
            if not ((most[:, k, None] >= floor) & (least[:, k, None] <= high) & (floor <= high)).any():
                continue
            scores = (anchors @ self.vectors[k].T.astype(anchors.dtype)).astype(np.int64)
            fits = (labels[:, None] == self.labels[k]) == same
            fits &= ids[:, None] != self.ids[k]
            for w in range(low.shape[1]):
                row, column = np.nonzero(fits & (scores >= floor[:, w, None]) & (scores <= high[:, w, None]))
                if len(row):
                    self._merge(found, w, row, scores[row, column], self.ids[k][column])
        return found

    @staticmethod
    def _merge(found: tuple[np.ndarray, np.ndarray], window: int, row: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        changed = np.unique(row)
        first = found[0].shape[2]
        row = np.concatenate([row, np.repeat(changed, first)])
        scores = np.concatenate([scores, found[0][changed, window].ravel()])
        ids = np.concatenate([ids, found[1][changed, window].ravel()])
        order = np.lexsort([ids, -scores, row])
        best = order[ranges(np.searchsorted(row[order], changed), np.full(len(changed), first))].reshape(-1, first)
        found[0][changed, window], found[1][changed, window] = scores[best], ids[best]


def _search(blocks: DataFrame, tiles: int, anchors: DataFrame, kind: str, first: int, window: tuple[int, int] | None) -> DataFrame:
    """Rows ``anchor_id, window, rank, score, id``: the best candidates of each anchor's windows.

    ``anchors`` has the points' columns and ``scores``. Without ``window`` there is one window of all
    rows of the same label; else one for each of ``scores``, of rows of other labels that score
    between these two percentages of it.
    """
    dealt = blocks.select(F.pmod(F.monotonically_increasing_id(), F.lit(tiles)).alias("tile"), F.lit(None).cast("binary").alias("curve"), "*")
    visits = anchors.select("*", F.explode(F.expr(f"sequence(0L, {tiles - 1}L)")).alias("tile"))
    both = dealt.unionByName(visits, allowMissingColumns=True)
    both = both.repartition(tiles, "tile").sortWithinPartitions("tile", F.asc_nulls_first("curve"))
    schema = "anchor_id long, window int, score long, id long"
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, tile = None, [], None
        for batch in batches:
            inside = batch["tile"].to_numpy()
            is_anchor = batch["curve"].is_valid().to_numpy(zero_copy_only=False)
            edges = [0, *np.flatnonzero((np.diff(inside) != 0) | np.diff(is_anchor)) + 1, len(inside)]
            for at, end in zip(edges, edges[1:]):
                if at == end:
                    continue
                if inside[at] != number:
                    number, rows, tile = inside[at], [], None
                if not is_anchor[at]:
                    rows += batch.slice(at, end - at).select(["ids", "labels", "vectors", "low", "high"]).to_pylist()
                    continue
                if rows:
                    tile, rows = Tile(rows, kind), []
                for k in range(at, end, ANCHORS) if tile else ():
                    yield compare(tile, batch.slice(k, min(ANCHORS, end - k)).to_pydict())

    def compare(tile: Tile, part: dict) -> pa.RecordBatch:
        ids, labels = np.array(part["id"], np.int64), np.array(part["label"], np.int64)
        vectors = np.frombuffer(b"".join(part["vector"]), kind).reshape(len(ids), -1)
        if window is None:
            low, high = np.full((len(ids), 1), _NONE + 1), np.full((len(ids), 1), -_NONE)
        else:
            low, high = np.ones((2, len(ids), max(map(len, part["scores"]))), np.int64)
            high -= 1  # no row fits a window that is not filled in
            for i, scores in enumerate(part["scores"]):
                low[i, : len(scores)] = [-(-s * window[0] // 100) for s in scores]
                high[i, : len(scores)] = [s * window[1] // 100 for s in scores]
        scores, found = tile.search(ids, labels, vectors, low, high, first, window is None)
        anchor, place, rank = np.nonzero(scores != _NONE)
        columns = ids[anchor], place, scores[anchor, place, rank], found[anchor, place, rank]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return both.mapInArrow(run, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)


def mine_hard_negatives(
    vectors: DataFrame, anchor_every: int, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives within a window of scores.

    ``vectors`` has ``id`` and ``label`` (whole numbers) and ``vector`` (an array of numbers); anchors
    are the rows whose id is divisible by ``anchor_every``. Values are multiplied by ``scale`` and
    rounded down; a score is the inner product of two such vectors. Positives are other rows of the
    anchor's label. Negatives have another label and between ``window[0]`` and ``window[1]`` percent
    of the positive's score. Higher scores come first, then smaller ids.

    Rows are ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Rows with
    a null label or vector, or a value that is null or not finite, take no part. Of vectors of
    different length, the shorter ones end in zeros. Rows that repeat an id are all candidates, but
    one anchor: that with the smallest label.
    """
    points, kind, n = _points(vectors, scale)
    # A tile for each task while tiles are small, more of them beyond that.
    tiles = max(min(3 * vectors.sparkSession.sparkContext.defaultParallelism, n // BLOCK_ROWS), -(-n // TILE_ROWS), 1)
    blocks = _blocks(points, kind)
    anchors = points.where(F.col("id") % anchor_every == 0).groupBy("id").agg(F.min(F.struct("label", "curve", "vector")).alias("row")).select("id", "row.*")
    close = write_table(vectors.sparkSession, _search(blocks, tiles, anchors, kind, positives, None), "positives")
    ranked = F.array_sort(F.collect_list(F.struct("rank", "score")))["score"]
    windows = close.groupBy(F.col("anchor_id").alias("id")).agg(ranked.alias("scores"))
    found = _search(blocks, tiles, anchors.join(windows, "id"), kind, negatives, window)
    of = close.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(of, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
