"""Hard negatives for contrastive training, with exact integer scores.

Vectors are rounded to integers, so scores have no rounding error and ties are real ties.
Exact integer products are slow as integers, so they are taken in a residue number system:
every vector is reduced modulo a few small primes, the residues are multiplied as float32
matrices, where each sum stays below 2^24 and is therefore exact, and the Chinese remainder
theorem gives back the full signed score.

Anchors meet all rows in blocks: a task holds one slice of the rows and one block of the
anchors, and sends on its best rows only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.frames import binary_rows, map_arrow
from emberlake.session import materialize, ship_library

INNER = 64
PRIMES = [p for p in range(1023, 500, -2) if all(p % d for d in range(3, 32, 2))]
MOST = 2**62
SLICE_CELLS = 1 << 22
BLOCK_ANCHORS = 4096
TILE_ANCHORS = 64


def primes_for(bound: int) -> list[int]:
    """Primes whose product exceeds the number of scores from ``-bound`` to ``bound``."""
    product, out = 1, []
    while product <= 2 * bound:
        out.append(PRIMES[len(out)])
        product *= out[-1]
    return out


def _residues(vectors: np.ndarray, p: int) -> np.ndarray:
    """Residues nearest to zero, as float32."""
    found = vectors % p
    return np.where(found > p // 2, found - p, found).astype(np.float32)


def residue_system(rows: np.ndarray, bound: int):
    """A function that gives exact products of integer vectors with ``rows``, each at most
    ``bound`` in size. Vectors are cut into ``INNER`` components, so that float32 sums are
    exact."""
    primes = primes_for(bound)
    cuts = range(0, rows.shape[1], INNER)
    parts = [[_residues(rows[:, at: at + INNER], p).T for at in cuts] for p in primes]

    def products(vectors: np.ndarray) -> np.ndarray:
        total, weight = np.zeros((len(vectors), len(rows)), np.int64), 1
        for p, own in zip(primes, parts):
            found = np.full(total.shape, bound % p, np.int64)
            for at, part in zip(cuts, own):
                found += (_residues(vectors[:, at: at + INNER], p) @ part).astype(np.int64)
            # The next digit of the score in the mixed radix of the primes so far.
            digit = (found - total) % p * pow(weight, -1, p) % p
            total += digit * weight
            weight *= p
        return total - bound

    return products


def _packed(scale: int, length: int):
    """Rows with their vector as int32 components ``floor(scale * x)`` in one binary value."""

    def run(batches):
        for batch in batches:
            vectors = np.zeros((len(batch), length))
            column = batch.column("vector").cast(pa.large_list(pa.float64()))
            sizes = np.asarray(column.value_lengths())
            row = np.repeat(np.arange(len(batch)), sizes)
            vectors[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.asarray(column.flatten())
            packed = binary_rows(np.floor(scale * vectors).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), batch.column("anchor"), packed],
                                             ["id", "label", "anchor", "vector"])

    return run


def _vectors(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), -1).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, able: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores among ``able`` rows, ties by smaller id."""
    at = np.flatnonzero(able)
    if len(at) > k:
        least = np.partition(scores[at], len(at) - k)[len(at) - k]
        at = at[scores[at] >= least]
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _search(bound: int, pick, names: list[str]):
    """Score one block of anchors against one slice of rows and keep what ``pick`` takes."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [np.zeros((0, len(names)), np.int64)]
        if len(anchors) and len(rows):
            ids, labels = (np.asarray(rows.column(c).combine_chunks()) for c in ("id", "label"))
            products = residue_system(_vectors(rows), bound)
            for at in range(0, len(anchors), TILE_ANCHORS):
                some = anchors.slice(at, TILE_ANCHORS)
                for anchor, scores in zip(some.drop_columns("vector").to_pylist(), products(_vectors(some))):
                    out += pick(anchor, scores, ids, labels == anchor["label"])
        found = np.concatenate(out)
        return pa.table([pa.array(found[:, i]) for i in range(len(names))], names)

    return run


def _positives(k: int):
    def pick(anchor, scores, ids, same):
        at = _best(scores, ids, same & (ids != anchor["id"]), k)
        yield np.stack([np.full(len(at), anchor["id"]), ids[at], scores[at]], axis=1)

    return pick


def _negatives(k: int, low: int, high: int):
    def pick(anchor, scores, ids, same):
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            able = ~same & (scores >= -(-low * score // 100)) & (scores <= high * score // 100)
            at = _best(scores, ids, able, k)
            yield np.stack([np.full(len(at), x) for x in (anchor["id"], positive["positive_id"], score)] + [ids[at], scores[at]], axis=1)

    return pick


def _first(found: DataFrame, keys: list[str], what: str, k: int) -> DataFrame:
    """The best ``k`` of what all slices sent, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{what}_score"), f"{what}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: str = "vec_id % 100 = 0", positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256, id_column: str = "vec_id",
                        vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For every anchor and each of its best rows of the same label, the best rows of other
    labels whose score lies between ``low`` and ``high`` percent of the positive's.

    A score is the inner product of the vectors ``floor(scale * x)``; higher ones come first,
    ties by smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. The window is applied to all
    rows, not to a short list. ``anchors`` is a condition on the columns of ``vectors``.

    Defined cases: rows with a null id or label, a null vector, or a null or non-finite
    component take no part, nor do vectors whose squared length exceeds what a long can hold
    as a score. Shorter vectors count as filled up with zeros. Rows that share an id count
    as one (that with the smallest label, then vector). Anchors without positives, or
    positives without negatives in their window, give no rows, and so does an empty table.
    Other columns of the input are ignored.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    x = F.transform(F.col(vector_column).cast("array<double>"), lambda v: F.floor(F.lit(scale) * v).cast("double"))
    length = F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v)
    bad = F.exists(F.col(vector_column).cast("array<double>"), lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(F.expr(anchors), F.lit(False)).alias("anchor"),
                          bad.alias("bad"), length.alias("length"))
    rows = rows.where("id is not null and label is not null and vector is not null and not bad").where(F.col("length") < MOST)
    size = rows.agg(F.count("id"), F.max("length"), F.max(F.size("vector"))).first()
    count, longest, width = size[0], int(size[1] or 0), max(1, size[2] or 0)
    bound = min(MOST, longest + longest // 2**40 + 1)
    packed = map_arrow(rows.select("id", "label", "anchor", "vector"), _packed(scale, width), "id long, label long, anchor boolean, vector binary")
    one = packed.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    one = materialize(one, "negative_vectors")
    chosen = one.where("anchor").select(*(F.col(c).alias(c) for c in ("id", "label", "vector")))
    slices = max(spark.sparkContext.defaultParallelism, -(-count * width // SLICE_CELLS))
    blocks = -(-chosen.count() // BLOCK_ANCHORS) or 1

    def dealt(df: DataFrame, own: str, number: int, other: str, copies: int) -> DataFrame:
        # Both sides need the same key types: Spark hashes an int and a long to different partitions.
        place = F.pmod(F.xxhash64("id"), F.lit(number)).cast("int").alias(own)
        return df.select("*", place, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)).groupBy("slice", "block")

    def search(asked: DataFrame, pick, names: list[str], name: str) -> DataFrame:
        sides = dealt(asked, "block", blocks, "slice", slices), dealt(one.drop("anchor"), "slice", slices, "block", blocks)
        found = sides[0].cogroup(sides[1]).applyInArrow(_search(bound, pick, names), ", ".join(f"{c} long" for c in names))
        return materialize(found, name)

    near = search(chosen, _positives(positives), ["id", "positive_id", "positive_score"], "positives")
    best = _first(near, ["id"], "positive", positives).groupBy("id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = search(chosen.join(best, "id"), _negatives(negatives, low, high), names, "negatives")
    return _first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
