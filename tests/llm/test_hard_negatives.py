"""Hard negatives equal those found by comparing all pairs."""

import math
import random
from itertools import product

import numpy as np
import pytest

from ledgerlens.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, rank string, score string"


def brute_force(rows, every, window=(50, 95)):
    rows = [(i, c, [math.floor(256 * float(np.float32(x))) for x in v]) for i, c, v in rows if c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in {r[0]: r for r in rows}.values():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, c) for i, c, v in rows if i != anchor)
        for s, positive, _ in [x for x in scores if x[2] == label][:5]:
            fits = [x for x in scores if x[2] != label and window[0] * -s <= 100 * -x[0] <= window[1] * -s]
            out += [(anchor, positive, k, i, -s, -t) for k, (t, i, _) in enumerate(fits[:3], 1)]
    return sorted(out)


def clustered(n, size, seed):
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    return [(i, i % 5, [c + pick.gauss(0, 0.3) for c in centres[i % 4]]) for i in range(n)]


ODD = [(1000, None, [1.0, 1.0]), (1001, 1, None), (1002, 1, [None, 1.0]), (1003, 1, [math.nan]), (1004, 2, [math.inf]), (1005, 2, []), (1010, 2, [3.0]), (1015, 1, [1e6, -1e6, 1e6])]
EQUAL = [(i, i % 3, [1.0, 0.5]) for i in range(90)]


@pytest.mark.parametrize("rows", [clustered(300, 3, 1), clustered(200, 9, 2) + ODD, EQUAL[:30] + clustered(60, 2, 3)[30:], clustered(40, 2, 4) * 2, [(0, 1, [1.0])], [(5, 1, [1e7, 2.0]), (6, 1, [3e6, 4.0]), (7, 2, [2e6, 1.0])]])
def test_negatives_equal_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(vectors, 5)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5)


def test_no_vectors_have_no_negatives(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), 5).count() == 0


@pytest.mark.parametrize(("dims", "bits"), [(2, 3), (3, 2), (4, 2), (1, 4)])
def test_curve_visits_every_cell_by_single_steps(dims, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dims)))
    keys = hard_negatives.hilbert_keys(cells, bits)
    order = sorted(range(len(cells)), key=lambda i: keys[i].tobytes())
    assert len({k.tobytes() for k in keys}) == len(cells)
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_blocks_out_of_reach_are_not_read(monkeypatch):
    far, near = (np.full((4, 2), v, np.int16) for v in (-9, 9))
    block = lambda v: {"ids": np.arange(4).tobytes(), "labels": np.zeros(4, int).tobytes(), "vectors": v.tobytes(), "low": v.min(0).tobytes(), "high": v.max(0).tobytes()}
    tile = hard_negatives.Tile([block(far), block(near)], "<i2")
    tile.vectors[0] = None  # reading it would fail
    one = np.array([[1]])
    scores, ids = tile.search(np.array([7]), np.array([1]), np.array([[1, 1]]), one, one * 100, 2, False)
    assert scores.tolist() == [[[18, 18]]] and ids.tolist() == [[[0, 1]]]
