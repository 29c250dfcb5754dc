"""A Merkle manifest of a table: one digest for all rows, and a short proof for each of them.

Rows become leaves, in order within their group. The children of each parent are spread into
one column per slot by conditional aggregates; all slots together give the parent's digest,
all but a row's own slot give its siblings. Groups have a tree each, whose roots are the
leaves of a last tree. A received row is checked by folding its leaf with the siblings on
record: only an unchanged row leads to the manifest's root.

Trees are built a few levels at a time from blocks of neighbouring nodes, so no task holds a
group, however large, and the number of shuffles grows with the depth divided by ``LEVELS``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import write_table

#: Columns of a document that its leaf covers.
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node.
FANOUT = 2
#: Levels built at a time, from blocks of ``FANOUT ** LEVELS`` nodes.
LEVELS = 8


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values as text: each with its length in bytes before it, null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with ``at``, their place among those of one ``tree``, and ``total``, their number.

    Rows are sorted over all partitions, so a tree may be larger than a task.
    """
    spread = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = write_table(leaves.sparkSession, spread.withColumn("place", F.monotonically_increasing_id()), "ordered_leaves")
    placed = placed.withColumn("piece", F.shiftright("place", 33))
    # One row for each piece of a tree in a partition.
    pieces = placed.groupBy("tree", "piece").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("piece")) - F.col("n")
    pieces = pieces.select("tree", "piece", (before - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("total"))
    return placed.join(pieces, ["tree", "piece"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "piece", "shift")


def _level(nodes: DataFrame, level: int, fanout: int) -> DataFrame:
    """Replace each row's ``node`` at ``level`` of its block by its parent; add siblings to ``path``."""
    width = fanout**level
    slot = F.expr(f"at div {width} % {fanout}")
    family = Window.partitionBy("tree", "block", F.expr(f"at div {width * fanout}"))
    slots = [f"slot_{k}" for k in range(fanout)]
    spread = nodes.withColumns({name: F.coalesce(F.max(F.when(slot == k, F.col("node"))).over(family), F.lit("")) for k, name in enumerate(slots)})

    before = F.concat(*(F.when(slot > k, F.col(name)).otherwise("") for k, name in enumerate(slots)))
    after = F.concat(*(F.when(slot < k, F.col(name)).otherwise("") for k, name in enumerate(slots)))
    unfinished = F.col("total") > width
    return spread.withColumns(
        {
            "path": F.when(unfinished, F.array_append("path", F.struct(before.alias("before"), after.alias("after")))).otherwise(F.col("path")),
            "node": F.when(unfinished, F.sha2(F.concat(*slots), 256)).otherwise(F.col("node")),
        }
    ).drop(*slots)


def _trees(nodes: DataFrame, fanout: int) -> DataFrame:
    """Build the tree above each row's ``node``: adds its ``path`` of siblings and ``top``, the tree's root."""
    size = fanout**LEVELS
    built = nodes.withColumns({"block": F.expr(f"at div {size}"), "path": F.array().cast("array<struct<before:string,after:string>>")})
    built = built.repartition("tree", "block")
    for level in range(LEVELS):
        built = _level(built, level, fanout)
    built = write_table(nodes.sparkSession, built, "tree_levels")
    if (built.agg(F.max("total")).first()[0] or 0) <= size:
        return built.withColumnRenamed("node", "top").drop("block", "at", "total")
    blocks = built.where(F.col("at") % size == 0).select("tree", "node", F.col("block").alias("at"), F.expr(f"(total + {size - 1}) div {size}").alias("total"), "block")
    above = _trees(blocks.withColumnRenamed("block", "child"), fanout)
    above = above.select("tree", F.col("child").alias("block"), F.col("path").alias("rest"), "top")
    joined = built.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "rest"))
    return joined.drop("block", "at", "total", "node", "rest")


def prove_rows(leaves: DataFrame, group: str, *order: str, fanout: int = FANOUT) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and the ``path`` of siblings from ``leaf`` to ``root``.

    ``leaves`` has a digest ``leaf`` in each row. Those of one ``group``, compared as text, are in
    ascending ``order``, nulls first; ties are broken by the digest, so equal rows are leaves of
    their own and the result never depends on how rows are stored. Groups ascend bytewise,
    null first. No rows give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    row = leaves.select(F.struct(*leaves.columns).alias("row"), *(F.col(c).alias(f"by_{k}") for k, c in enumerate(order)), "leaf", tree.alias("tree"))
    by = [f"by_{k}" for k in range(len(order))]
    # Written first, as sorting reads its input twice.
    row = write_table(leaves.sparkSession, row, "leaves")
    inner = _trees(_numbered(row, *by, "leaf").select("tree", "at", "total", "row", F.col("leaf").alias("node")), fanout)
    inner = inner.select("tree", "row", "path", F.col("top").alias("subroot"))
    subroots = inner.groupBy("tree").agg(F.first("subroot").alias("node")).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node")
    outer = _trees(_numbered(subroots, "of"), fanout).select(F.col("of").alias("tree"), F.col("path").alias("rest"), F.col("top").alias("root"))
    return inner.join(outer, "tree").select("row.*", "subroot", "root", F.concat("path", "rest").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def verify_received(pairs: DataFrame) -> DataFrame:
    """Check received documents against the manifest of the recorded ones.

    ``pairs`` has the structs ``recorded`` and ``received`` with the columns of ``DOCUMENT``. Each
    row gives ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: its place in
    the manifest, the digest of its siblings from leaf to root, and whether what was received
    leads to the root. Trees are by ``lang``, leaves by ``doc_id``.
    """
    leaves = pairs.select(
        "recorded.doc_id",
        "recorded.lang",
        *(leaf_digest(*(F.col(f"{side}.{c}") for c in DOCUMENT)).alias(name) for side, name in (("recorded", "leaf"), ("received", "received_leaf"))),
    )
    proven = prove_rows(leaves, "lang", "doc_id").withColumn("folded_root", fold(F.col("received_leaf"), F.col("path")))
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
