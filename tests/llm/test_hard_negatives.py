"""Hard negatives against brute force over Python integers. All vectors are made up."""

import math

import numpy as np
import pytest

from emberlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, anchor int"


def expected(rows, keep=100, positives=5, negatives=10):
    good = {}
    for i, x, label in rows:
        if i is not None and label is not None and x is not None and all(v is not None and math.isfinite(v) for v in x):
            good[i] = (label, [math.floor(256 * v) for v in x])
    out = set()
    for a, (label, x) in good.items():
        if a % keep:
            continue
        scored = sorted((-sum(u * v for u, v in zip(x, y)), i, other) for i, (other, y) in good.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            able = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(able[:negatives], 1)}
    return out


def found(df, **more):
    rows = hard_negatives.mine_hard_negatives(df, **more).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("cells,anchors", [(1 << 22, 4096), (700, 2)])
def test_matches_brute_force(spark, monkeypatch, cells, anchors):
    monkeypatch.setattr(hard_negatives, "SLICE_CELLS", cells)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
    rng = np.random.default_rng(8)
    rows = [(i, [float(np.float32(v)) for v in rng.normal(size=9) / 3], int(rng.integers(0, 3))) for i in range(240)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(40)]
    rows += [(400, None, 1), (500, [1.0, None], 1), (600, [float("nan")], 1), (700, [1.0], None), (None, [1.0], 1), (800, [], 2), (900, [0.5], 0)]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    assert found(df.union(df.limit(5)), anchors="vec_id % 20 = 0") == expected(rows, 20)
    assert found(df.limit(0)) == set()


def test_every_slice_meets_every_block_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 2)
    monkeypatch.setattr(hard_negatives, "SLICE_CELLS", 200)
    rng = np.random.default_rng(10)
    rows = [(i, [float(np.float32(v)) for v in rng.normal(size=9) / 3], int(rng.integers(0, 3))) for i in range(200)]
    df = spark.createDataFrame([(*r, "", 1) for r in rows], SCHEMA)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        assert found(df, anchors="vec_id % 20 = 0") == expected(rows, 20)
    finally:
        spark.conf.set(merging, before)


@pytest.mark.parametrize("width,size", [(1, 2**30), (64, 300), (65, 5000), (200, 2**26)])
def test_residue_products_are_exact(width, size):
    rng = np.random.default_rng(9)
    a, b = (rng.integers(-size, size, (n, width)) for n in (7, 30))
    exact = a.astype(object) @ b.T.astype(object)
    bound = max(max((v.astype(object) ** 2).sum(axis=1)) for v in (a, b))
    assert (hard_negatives.residue_system(b, int(bound))(a) == exact).all()
    worst = np.full((1, width), -size)
    assert hard_negatives.residue_system(worst, width * size**2)(-worst)[0, 0] == -width * size**2


def test_oversized_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.5, 0.0], 1), (3, [1e30, 0.0], 1)]
    df = spark.createDataFrame([(*r, "", 1) for r in rows], SCHEMA)
    assert found(df) == {(0, 1, 1, 2, 65536, 32768)}
