"""Shapley values against the sum over all feature subsets, and the laws of a whole run."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest

from emberlake.operators import shapley


def grow(rng, depth, rows):
    if depth == 0 or rows < 2 or rng.random() < 0.15:
        return {"value": float(rng.normal()), "rows": rows}
    left = int(rng.integers(1, rows))
    node = {"value": 0.0, "rows": rows, "feature": int(rng.integers(0, 5)), "left": grow(rng, depth - 1, left),
            "right": grow(rng, depth - 1, rows - left)}
    kind = {"threshold": float(rng.normal())} if node["feature"] < 4 else {"left_categories": [0.0, 2.0]}
    return node | kind


def expected_value(node, x, known):
    if "feature" not in node:
        return node["value"]
    sides = [expected_value(node[s], x, known) for s in ("left", "right")]
    if node["feature"] in known:
        v = x[node["feature"]]
        return sides[0] if (v <= node["threshold"] if "threshold" in node else v in node["left_categories"]) else sides[1]
    return sum(s * node[k]["rows"] for s, k in zip(sides, ("left", "right"))) / node["rows"]


def test_values_match_all_subsets():
    rng = np.random.default_rng(6)
    trees = [(0.5, grow(rng, 4, 200)) for _ in range(6)]
    x = np.column_stack([rng.normal(size=(8, 4)), rng.integers(0, 3, 8)])
    base, values = shapley.shapley_values(x, [leaf for w, t in trees for leaf in shapley.leaves(t, w)])

    def worth(row, known):
        return sum(w * expected_value(t, row, known) for w, t in trees)

    assert base == pytest.approx(worth(x[0], ()))
    for row, found in zip(x, values):
        for f in range(5):
            rest = [g for g in range(5) if g != f]
            exact = sum(factorial(n) * factorial(4 - n) / factorial(5) * (worth(row, (*s, f)) - worth(row, s))
                        for n in range(5) for s in combinations(rest, n))
            assert found[f] == pytest.approx(exact, abs=1e-12)
