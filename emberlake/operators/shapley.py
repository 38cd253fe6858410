"""Shapley values of tree ensembles, computed on the executors.

A feature that is absent from a coalition follows both branches of a split, in proportion
to the train rows in each. An ensemble is a sum over its leaves, and a leaf's share depends
only on the few features on its path. So the values are summed leaf by leaf: for each
feature of a path, a polynomial collects the coalitions of the path's other features by size.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberlake.session import ship_library


@dataclass
class Leaf:
    """A leaf's value in the margin, and for each feature on its path the conditions that
    lead there and the share of train rows that meet them."""

    value: float
    tests: dict[int, list] = field(default_factory=dict)
    shares: dict[int, float] = field(default_factory=dict)


def leaves(node: dict, weight: float, tests: dict | None = None, shares: dict | None = None) -> list[Leaf]:
    """All leaves of a tree as :func:`emberlake.operators.models.tree_structures` gives it."""
    tests, shares = tests or {}, shares or {}
    if "feature" not in node:
        return [Leaf(weight * node["value"], tests, shares)]
    out, f = [], node["feature"]
    for side in ("left", "right"):
        share = node[side]["rows"] / node["rows"]
        test = (node.get("threshold"), node.get("left_categories"), side == "left")
        out += leaves(node[side], weight, tests | {f: [*tests.get(f, []), test]}, shares | {f: shares.get(f, 1.0) * share})
    return out


def _follows(values: np.ndarray, tests: list) -> np.ndarray:
    """Whether a feature's values take the path's branch at each of its splits."""
    out = np.ones(len(values), bool)
    for threshold, categories, left in tests:
        goes_left = values <= threshold if categories is None else np.isin(values, categories)
        out &= goes_left == left
    return out


def shapley_values(x: np.ndarray, ensemble: list[Leaf]) -> tuple[float, np.ndarray]:
    """The expected margin, and each feature's Shapley value for every row of ``x``."""
    base, out = 0.0, np.zeros(x.shape)
    for leaf in ensemble:
        features = list(leaf.tests)
        n = len(features)
        base += leaf.value * np.prod([leaf.shares[f] for f in features])
        follows = {f: _follows(x[:, f], leaf.tests[f]).astype(float) for f in features}
        for f in features:
            sizes = np.zeros((n, len(x)))
            sizes[0] = 1.0
            for other in features:
                if other != f:
                    with_other = np.roll(sizes, 1, axis=0) * follows[other]
                    with_other[0] = 0.0
                    sizes = sizes * leaf.shares[other] + with_other
            chance = np.array([factorial(k) * factorial(n - k - 1) / factorial(n) for k in range(n)])
            out[:, f] += leaf.value * (follows[f] - leaf.shares[f]) * (chance @ sizes)
    return base, out


def explain_rows(df: DataFrame, trees: list[tuple[float, dict]], names: list[str], features: str = "feature_values") -> DataFrame:
    """Add to each row ``base_value`` and, by falling absolute contribution, ``features`` (all
    names) and ``contributions``. ``trees`` are weighted trees; the column ``features`` holds
    the model's inputs as an array of doubles and is replaced."""
    ship_library(df.sparkSession)
    ensemble = [leaf for weight, tree in trees for leaf in leaves(tree, weight)]
    keep = [c for c in df.columns if c != features]
    labels = np.array(names, dtype=object)

    def run(batches):
        for batch in batches:
            x = np.array(batch.column(features).to_pylist(), float).reshape(len(batch), len(names))
            base, values = shapley_values(x, ensemble)
            order = np.argsort(-np.abs(values), axis=1, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(np.full(len(batch), base)),
                 pa.array([labels[o].tolist() for o in order], pa.list_(pa.string())),
                 pa.array(list(np.take_along_axis(values, order, axis=1)), pa.list_(pa.float64()))],
                [*keep, "base_value", "features", "contributions"])

    types = dict(df.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in keep)
    return df.mapInArrow(run, f"{schema}, base_value double, features array<string>, contributions array<double>")
