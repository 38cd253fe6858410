"""Quality scores: ridge regression on random Fourier features, then isotonic calibration.

Each text is reduced to a few statistics. Random cosines of them approximate a Gaussian
kernel. Every partition sums its part of the normal equations, so the fit needs one small
matrix, however many labelled rows there are. A second fold of labels calibrates the
scores with a monotone step curve.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.frames import binary_rows, map_arrow, remainder_of, slices, text_bytes
from emberlake.llm.words import joined_bytes, word_hashes
from emberlake.session import materialize

STATISTICS = 18
_CLASSES = [range(97, 123), range(65, 91), range(48, 58), range(128, 256), b".,;:'\"?-()", b"!", b"|", b"#$%&*",
            b"=<>{}[]\\/_+@^~`", b"\n", b" \t"]
_CLASS_OF = np.full(256, len(_CLASSES), np.intp)
for _i, _c in enumerate(_CLASSES):
    _CLASS_OF[list(_c)] = _i


def _statistics(batches):
    for whole in batches:
        for batch in slices(whole, "text"):
            data, offsets = joined_bytes(batch.column("text"))
            words, firsts = word_hashes(batch.column("text"))
            out = np.zeros((len(batch), STATISTICS))
            for i in range(len(batch)):
                text, found = data[offsets[i]: offsets[i + 1]], words[firsts[i]: firsts[i + 1]]
                n, m = max(len(text), 1), max(len(found), 1)
                counts = np.bincount(text, minlength=256)
                shares = np.bincount(_CLASS_OF, weights=counts, minlength=len(_CLASSES) + 1) / n
                kinds, repeats = np.unique(found, return_counts=True)
                out[i, :12] = np.sqrt(shares)
                out[i, 12:] = (np.log1p(len(text)), np.log1p(len(found)), np.log1p(len(text) / m), len(kinds) / m,
                               repeats.max(initial=0) / m, shares[5] / max(shares[9] + 1 / n, 1 / n) / n)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), binary_rows(out)],
                                               ["doc_id", "text_hash", "statistics"])


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), STATISTICS)


class _Features:
    """Standardised statistics through fixed random cosines, with a constant."""

    def __init__(self, mean, scale, count: int, width: float):
        rng = np.random.default_rng(5)
        self.mean, self.scale = mean, scale
        self.turns = rng.normal(size=(STATISTICS, count)) / width
        self.phases = rng.uniform(0, 2 * np.pi, count)

    def __call__(self, statistics):
        scaled = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.turns + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, np.ones((len(waves), 1))], axis=1)


def _sums(features):
    """One row per partition: the upper-left block X'X and the column X'y, as bytes."""
    def run(batches):
        total = 0.0
        for batch in batches:
            x, y = _matrix(batch.column("statistics")), np.asarray(batch.column("label")).astype(float)
            x = features(x) if features else np.concatenate([x, x**2, np.ones((len(x), 1))], axis=1)
            total = total + (x.T @ np.concatenate([x, y[:, None]], axis=1) if features else x.sum(axis=0)[None])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])
    return run


def _add(batches):
    total = None
    for batch in batches:
        for part in batch.column("part").to_pylist():
            part = np.frombuffer(part)
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])


def _total(labelled: DataFrame, features=None):
    """Sum of all partitions: added in eight tasks first, so the driver gets eight at most."""
    parts = map_arrow(labelled, _sums(features), "part binary")
    sums = [np.frombuffer(r.part) for r in map_arrow(parts.repartition(8), _add, "part binary").collect()]
    return sum(sums) if sums else None


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted least-squares non-decreasing fit: centre and value of each pooled block."""
    blocks: list[list[float]] = []
    for s, y, w in zip(scores, labels, weights):
        blocks.append([s * w, y * w, w])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[0] / b[2] for b in blocks]), np.array([b[1] / b[2] for b in blocks])


def _scores(features, weights, curve):
    def run(batches):
        for batch in batches:
            raw = features(_matrix(batch.column("statistics"))) @ weights if len(batch) else np.zeros(0)
            if curve is not None:
                centres, values = curve
                # A slight slope keeps the order of the raw scores within a pooled block.
                raw = 0.995 * np.interp(raw, centres, values) + 0.005 / (1 + np.exp(-4 * (raw - 0.5)))
            named = [c for c in batch.schema.names if c != "statistics"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in named), pa.array(raw)], [*named, "score"])
    return run


def quality_scores(documents: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3,
                   cosines: int = 384, width: float = 6.0, ridge: float = 1e-3) -> DataFrame:
    """Score every document between 0 (poor) and 1 (good), learning from ``labels.quality``.

    Rows whose ``crc32(doc_id) mod folds`` is 0 are held out of all learning; the last
    remainder calibrates, the others fit. Only the text decides a score.

    Returns ``(doc_id, held_out, score, predicted, text_hash)``, one row per input row;
    ``predicted`` is 1 from ``threshold`` on, and ``text_hash`` (xxhash64 of the text) tells
    rows with one id apart.

    Defined cases: null and empty texts are scored like any other text; null labels are
    left out; a document labelled more than once counts once per label; without usable
    labels every score is 0.5. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes("text").alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    statistics = materialize(map_arrow(docs, _statistics, "doc_id long, text_hash long, statistics binary"), "quality_statistics")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))
    known = known.where(F.col("label").isNotNull() & (remainder_of("doc_id", folds) != 0))
    labelled = materialize(statistics.join(known, "doc_id").withColumn("fold", remainder_of("doc_id", folds)), "quality_labelled")
    fit = labelled.where(F.col("fold") != folds - 1)

    moments = _total(fit)
    if moments is None:
        scored = statistics.select("doc_id", "text_hash", F.lit(0.5).alias("score"))
    else:
        n = moments[-1]
        mean = moments[:STATISTICS] / n
        scale = np.sqrt(np.maximum(moments[STATISTICS:-1] / n - mean**2, 1e-8))
        features = _Features(mean, scale, cosines, width)
        system = _total(fit, features).reshape(cosines + 1, cosines + 2)
        penalty = np.eye(cosines + 1) * ridge * n / cosines
        penalty[-1, -1] = 1e-9
        weights = np.linalg.solve(system[:, :-1] + penalty, system[:, -1])
        held = map_arrow(labelled.where(F.col("fold") == folds - 1).select("statistics", "label"),
                         _scores(features, weights, None), "label double, score double")
        steps = F.round(F.least(F.greatest("score", F.lit(-1.0)), F.lit(2.0)), 3)
        bins = held.groupBy(steps.alias("s")).agg(F.avg("label").alias("y"), F.count("*").alias("w")).orderBy("s").collect()
        curve = isotonic(*(np.array(x, float) for x in zip(*bins))) if bins else None
        scored = map_arrow(statistics, _scores(features, weights, curve), "doc_id long, text_hash long, score double")
        scored = scored.withColumn("score", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)))
    return scored.select("doc_id", (remainder_of("doc_id", folds) == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "text_hash")
