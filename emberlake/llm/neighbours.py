"""Nearest vectors by cross-polytope hashing.

A few rounds of sign flips and fast Hadamard transforms rotate each unit vector; the
signed axis nearest to the result is its bucket. Every table has its own rotation. A query
looks into the buckets of its nearest axes in each table, and the vectors found there are
ranked by exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.session import materialize, ship_library

SPLIT_ROWS = 20_000


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation: for each row of ``signs``, flip signs, then a Hadamard transform."""
    size = signs.shape[1]
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors
    for flips in signs:
        x *= flips
        half = 1
        while half < size:
            x = x.reshape(len(x), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), size)
            half *= 2
        x /= np.sqrt(size)
    return x


def nearest_axes(vectors: np.ndarray, signs: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each rotated vector, nearest first."""
    x = rotate(vectors, signs)
    both = np.concatenate([x, -x], axis=1)
    if count == 1:
        return both.argmax(axis=1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def _cosines(query: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Row sums, not a matrix product: equal vectors then get equal scores."""
    dots = (others * query).sum(axis=1)
    return dots / (np.sqrt((others * others).sum(axis=1)) * np.sqrt((query * query).sum()))


def _nearest(asked, asked_ids, base, ids, k: int):
    """For each query its k best rows of ``base``: arrays of query id, row id and cosine."""
    length = np.sqrt((base * base).sum(axis=1))
    out = []
    for at in range(0, len(asked), 256):
        rough = asked[at: at + 256] @ base.T / length
        rough[asked_ids[at: at + 256, None] == ids] = -np.inf
        kth = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        for query, row, vector, least in zip(asked_ids[at: at + 256], rough, asked[at: at + 256], kth):
            near = np.flatnonzero((row >= least - 1e-9) & (row > -np.inf))
            score = _cosines(vector, base[near])
            first = np.lexsort((ids[near], -score))[:k]
            out.append((np.full(len(first), query), ids[near][first], score[first]))
    return out


def _best(k: int):
    """Search every bucket of a group; each holds queries and members of one place."""

    def run(key, queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(members):
            places = members.groupby("place").indices
            for place, rows in queries.groupby("place").indices.items():
                if place in places:
                    sides = (queries.iloc[rows], members.iloc[places[place]])
                    (asked, asked_ids), (base, ids) = ((np.stack(x.vector.to_numpy()).astype(float), x.vec_id.to_numpy()) for x in sides)
                    out += _nearest(asked, asked_ids, base, ids, k)
        query, found, score = (np.concatenate(x) for x in zip(*out))
        return pd.DataFrame({"query_id": query, "vec_id": found, "score": score})

    return run


def nearest_neighbours(vectors: DataFrame, queries: str = "vec_id % 50 = 0", k: int = 5, tables: int = 8, probes: int = 8,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors by cosine of every row that meets the ``queries`` condition.

    All rows are indexed in ``tables`` tables; a query looks into ``probes`` buckets of each.
    Queries that find fewer than ``k`` are compared with all rows, in blocks.

    Returns ``(query_id, rank, vec_id, score)``; ties go to the smaller id.

    Defined cases: vectors that are null, empty, zero, or hold a null or non-finite
    component take no part; rows with a null id neither; of different vectors under one id
    the smallest (in array order) stands; vectors of another length than the first kind
    are compared only with their own kind. Of equal vectors only the k + 1 smallest ids can
    be an answer, so a vector that very many rows share costs no more than a few.
    """
    ship_library(vectors.sparkSession)
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    clean = (vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector")).where("vec_id is not null")
             .where(F.coalesce(finite, F.lit(False))).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    clean = materialize(clean.withColumn("size", F.size("vector")), "neighbour_vectors")
    groups = max(vectors.sparkSession.sparkContext.defaultParallelism, clean.count() * tables // SPLIT_ROWS)
    order = Window.partitionBy("vector").orderBy("vec_id")
    members = clean.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n").coalesce(groups)
    asked = clean.where(queries)

    def axes(count: int):
        def run(batches):
            for pdf in batches:
                for size, part in pdf.groupby("size"):
                    x = np.stack(part.vector.to_numpy()).astype(float)
                    width = 1 << max(1, int(size - 1).bit_length())
                    for table in range(tables):
                        signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
                        found = nearest_axes(x, signs, min(count, 2 * width))
                        rows = part.loc[part.index.repeat(found.shape[1])]
                        yield rows.assign(bucket=table * 2 * width + found.reshape(-1))
        return run

    schema = "vec_id long, vector array<double>, size int, bucket long"
    index = members.mapInPandas(axes(1), schema)
    searches = asked.mapInPandas(axes(probes), schema)
    parts = index.groupBy("size", "bucket").agg(F.ceil(F.count("*") / SPLIT_ROWS).cast("int").alias("parts"))
    found = _search(searches, index, parts, ["size", "bucket"], k, groups)
    found = materialize(found.distinct(), "neighbour_found")
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    few = asked.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti")
    if not few.isEmpty():
        every = members.groupBy("size").agg(F.ceil(F.count("*") / SPLIT_ROWS).cast("int").alias("parts"))
        found = found.union(_search(few, members, every, ["size"], k, groups)).distinct()
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(queries: DataFrame, members: DataFrame, parts: DataFrame, keys: list[str], k: int, groups: int) -> DataFrame:
    """Best members for each query that shares its keys.

    Large buckets are dealt over parts, and small ones share a group, as every group costs
    a fixed time."""
    dealt = members.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    asked = queries.join(parts, keys).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def grouped(rows: DataFrame):
        place = F.xxhash64(*keys, "part")
        columns = F.pmod(place, F.lit(groups)).alias("group"), place.alias("place"), F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector")
        return rows.select(*columns).groupBy("group")  # new names, as both sides may stem from one table

    return grouped(asked).cogroup(grouped(dealt)).applyInPandas(_best(k), "query_id long, vec_id long, score double")
