"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.session import materialize, ship_library

LINKS_IN_MEMORY = 2_000_000


def text_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a text column; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def remainder_of(key: str | Column, modulus: int) -> Column:
    """crc32 of the key written as text, modulo ``modulus``; a null key counts as ''."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``mapInArrow`` with this package's code sent along."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``column`` holds about ``most_bytes`` in each piece (one text
    at least), which bounds the memory of the array code that follows."""
    sizes = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset: sizes.offset + len(sizes) + 1]
    i = 0
    while i < len(batch):
        j = max(i + 1, int(np.searchsorted(at, at[i] + most_bytes, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def binary_rows(values: np.ndarray) -> pa.Array:
    """Each row of a two-dimensional array as one binary value."""
    values = np.ascontiguousarray(values)
    width = values.shape[1] * values.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(values), [None, pa.py_buffer(values.tobytes())]).cast(pa.binary())


def roots(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links but the smallest of its component, and that smallest node."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[: len(u)], ends[len(u):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == root[b]).all():
            break
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
    child = root != np.arange(len(nodes))
    return nodes[child], nodes[root[child]]


def _forest(batches):
    """Replace the links of a task by links from each node to the smallest one it reaches.

    Works in blocks. The last node of a block is carried into the next, so over links
    sorted by ``u`` all links of one ``u`` are seen together."""
    held, count = [], 0
    for batch in batches:
        held.append((np.asarray(batch.column("u")), np.asarray(batch.column("v"))))
        count += len(batch)
        if count >= LINKS_IN_MEMORY:
            last = held[-1][0][-1]
            u, v = roots(*(np.concatenate(x) for x in zip(*held)))
            carried = u == last
            yield pa.RecordBatch.from_arrays([pa.array(u[~carried]), pa.array(v[~carried])], ["u", "v"])
            held, count = [(u[carried], v[carried])], 0
    if held:
        u, v = roots(*(np.concatenate(x) for x in zip(*held)))
        yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])


def minimum_links(edges: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)`` as rows ``(node, component)``.

    Each step shortens every link to the smallest neighbour of its lower end, then merges
    the links of each task and of each upper end. The steps end when every node is linked to
    its component only; their number grows with the logarithm of the longest chain. A node with very many links
    sends on one link a task. Every step is written to the shared folder. The component is
    the smallest node in it. Nodes without a link do not appear.

    When fewer than ``LINKS_IN_MEMORY`` links are left after a step (32 MB), one task
    finishes them, as further steps would cost more than they spread.
    """

    schema = "u long, v long"

    def merged(links: DataFrame) -> DataFrame:
        dealt = links.repartition("u").sortWithinPartitions("u", "v")
        return materialize(map_arrow(dealt, _forest, schema), "links")

    links = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = materialize(map_arrow(links, _forest, schema), "links")
    while links.count() >= LINKS_IN_MEMORY:
        links = merged(links)
        if _all_stars(links):
            break
        lower = links.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("next"))
        links = merged(links.join(lower, "v", "left").select("u", F.coalesce("next", "v").alias("v")))
    else:
        links = materialize(map_arrow(links.coalesce(1), _forest, schema), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one lower end at most, and no lower end has one itself."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("v", F.lit(0), F.lit(1)))
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where(F.col("up") + F.col("down") > 1).where("up > 0").isEmpty()
