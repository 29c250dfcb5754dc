"""Merkle manifests equal ones built row by row, and find changed rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes, fanout=2):
    """The root over ``nodes``, and each one's list of ``(before, after)`` siblings."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, members = [], []
        for at in range(0, len(nodes), fanout):
            children = nodes[at : at + fanout]
            for k, group in enumerate(groups[at : at + fanout]):
                for i in group:
                    paths[i].append(("".join(children[:k]), "".join(children[k + 1 :])))
            parents.append(h(*children))
            members.append(sum(groups[at : at + fanout], []))
        nodes, groups = parents, members
    return nodes[0], paths


def expected(rows, fanout=2):
    """Rows ``doc_id, leaf, subroot, root, path`` by a plain loop."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    parts = []
    for lang in langs:
        mine = sorted((r[0], leaf(r)) for r in rows if r[2] == lang)
        parts.append((mine, *tree([digest for _, digest in mine], fanout)))
    root, above = tree([subroot for _, subroot, _ in parts], fanout)
    return sorted(
        (doc_id, digest, subroot, root, own + rest)
        for (mine, subroot, paths), rest in zip(parts, above)
        for (doc_id, digest), own in zip(mine, paths)
    )


def rows(n, langs):
    pick = random.Random(n)
    return [(i, pick.choice([None, "web", "é"]), pick.choice(langs), pick.choice([None, 7]), pick.choice([None, "", "Grüße", f"text {i}"])) for i in range(n)]


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"
MANY = ["en", "de", None, "", "z", "é", "\U0001f600"]


@pytest.mark.parametrize(("data", "fanout"), [(rows(77, MANY), 2), (rows(40, ["en"]), 2), (rows(1, ["en"]), 2), (rows(60, MANY), 3), (rows(9, MANY) * 2, 2)])
def test_manifest_equals_a_plain_loop(spark, monkeypatch, data, fanout):
    monkeypatch.setattr(manifest, "LEVELS", 3)
    docs = spark.createDataFrame(data, SCHEMA).repartition(4)
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest(*map(F.col, manifest.DOCUMENT)).alias("leaf"))
    found = manifest.prove_rows(leaves, "lang", "doc_id", fanout=fanout)
    found = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in found) == expected(data, fanout)
    assert all(r.folded == r.root for r in found)


def test_changed_rows_are_found(spark):
    data = rows(300, MANY)
    docs = spark.createDataFrame(data, SCHEMA)
    changed = F.when(F.col("doc_id") % 10 == 3, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    pairs = docs.select(F.struct(*docs.columns).alias("recorded"), F.struct("doc_id", "source", "lang", "n_chars", changed.alias("text")).alias("received"))
    found = {r.doc_id: r for r in manifest.verify_received(pairs).collect()}
    for doc_id, digest, subroot, root, path in expected(data):
        r = found[doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (digest, subroot, root, h(*(a + b for a, b in path)))
        assert r.verified == (r.folded_root == root) == (doc_id % 10 != 3 or data[doc_id][4] is None)
    assert manifest.verify_received(pairs.limit(0)).count() == 0
