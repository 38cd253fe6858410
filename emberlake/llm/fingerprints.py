"""Near-duplicate texts by SimHash and multi-index hashing.

Every text gets a fingerprint of 64 bits. To find those that differ in a few bits only, a
fingerprint is cut into segments. Close fingerprints must nearly agree in one segment, so
each is filed under its segment and the small Hamming ball around it; full distances are
then compared inside the buckets. A bucket that holds very many different fingerprints is
taken apart by balls around whole fingerprints: two fingerprints are at most ``2 r`` bits
apart exactly when their balls of radius ``r`` meet, and no point lies in more balls than a
ball has points. So the work grows with the number of fingerprints, not with its square.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.frames import map_arrow, minimum_links, roots, slices, text_bytes
from emberlake.session import materialize

BITS = 64
PIECE_BYTES = 1 << 20
SPACE = re.compile(rb"[ \t-\r]")


def _pieces(text: bytes):
    """The text in pieces of about a megabyte that end between words."""
    at = 0
    while at < len(text):
        gap = SPACE.search(text, at + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def _votes(words: list[bytes], k: int) -> tuple[np.ndarray, int]:
    """How many hashes of runs of ``k`` words have each bit, and the number of hashes."""
    joined = b" ".join(words)
    starts = [0, *itertools.accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a: b - 1], 42) for a, b in zip(starts, starts[k:])], dtype=">u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return votes, len(hashes)


def fingerprint(text: bytes, k: int = 4) -> int:
    """SimHash of a text's runs of ``k`` words as a signed number; 0 without words."""
    votes, count, carried = np.zeros(BITS, np.int64), 0, []
    for piece in _pieces(text):
        words = carried + piece.lower().split()
        if len(words) >= k:
            more, n = _votes(words, k)
            votes, count = votes + more, count + n
            words = words[len(words) - k + 1:]
        carried = words
    if not count and carried:
        votes, count = _votes(carried, len(carried))
    return int(np.packbits(2 * votes > count).view(">i8")[0])


def _fingerprints(k: int):
    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                found = [fingerprint(t.as_py(), k) for t in batch.column("text")]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "node"])

    return run


def _bucket_rows(bits: int, segments: int):
    """File each fingerprint under every segment, with up to ``radius`` of its zeros set.

    Two segments that differ in ``radius`` bits or fewer meet where both have all ones of
    either. By the pigeonhole principle the first ``bits % segments + 1`` segments need a
    radius of ``bits // segments`` and the others one less."""
    edges = np.linspace(0, BITS, segments + 1).astype(int)
    radii = [bits // segments - (i > bits % segments) for i in range(segments)]

    def run(batches):
        for batch in batches:
            nodes = np.asarray(batch.column("node"))
            for i, radius in enumerate(radii):
                width = edges[i + 1] - edges[i]
                part = (nodes.view(np.uint64) >> np.uint64(edges[i])) & np.uint64((1 << int(width)) - 1)
                for ones in range(radius + 1):
                    for places in itertools.combinations(range(width), ones):
                        mask = np.uint64(sum(1 << p for p in places))
                        free = (part & mask) == 0
                        keys = (part[free] | mask) * np.uint64(segments) + np.uint64(i)
                        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(nodes[free])], ["bucket", "node"])

    return run


def _near_pairs(buckets: np.ndarray, nodes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one bucket that differ in ``bits`` bits at most; rows are sorted by bucket."""
    first = np.searchsorted(buckets, buckets)
    place = np.arange(len(buckets)) - first
    left, right = [], []
    for back in range(1, int(place.max(initial=0)) + 1):
        at = np.flatnonzero(place >= back)
        near = np.bitwise_count((nodes[at] ^ nodes[at - back]).view(np.uint64)) <= bits
        left.append(nodes[at - back][near])
        right.append(nodes[at][near])
    return (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))


def _links(buckets: np.ndarray, nodes: np.ndarray, bits: int, crowd: int) -> pa.RecordBatch:
    """Links that join the near fingerprints of each bucket, and ``(node, null)`` for the
    members of crowded buckets."""
    _, which, sizes = np.unique(buckets, return_inverse=True, return_counts=True)
    crowded = sizes[which] > crowd
    child, root = roots(*_near_pairs(buckets[~crowded], nodes[~crowded], bits))
    many = np.unique(nodes[crowded])
    ends = pa.concat_arrays([pa.array(child), pa.nulls(len(many), pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([root, many])), ends], ["a", "b"])


def _compare(bits: int, crowd: int):
    """Over rows sorted by bucket. Of an unfinished bucket at most ``crowd + 1`` rows wait for
    the next batch; a bucket with that many is known to be crowded."""

    def run(batches):
        held = [np.zeros(0, np.int64)] * 2
        for batch in batches:
            rows = [np.append(old, np.asarray(batch.column(c))) for old, c in zip(held, ("bucket", "node"))]
            if not len(rows[0]):
                continue
            last = np.searchsorted(rows[0], rows[0][-1])
            held = [x[last: last + crowd + 1] for x in rows]
            surplus = [x[last:] for x in rows] if len(rows[0]) - last > crowd else [x[:0] for x in rows]
            yield _links(*(np.append(x[:last], more) for x, more in zip(rows, surplus)), bits, crowd)
        yield _links(*held, bits, crowd)

    return run


def _balls(radius: int):
    """Every point within ``radius`` bits of each fingerprint."""
    masks = [sum(1 << p for p in places) for n in range(radius + 1) for places in itertools.combinations(range(BITS), n)]
    masks = np.array(masks, np.uint64).view(np.int64)

    def run(batches):
        for batch in batches:
            nodes = np.asarray(batch.column("node"))
            for at in range(0, len(nodes), 100):
                some = nodes[at: at + 100]
                points = (some[:, None] ^ masks).reshape(-1)
                yield pa.RecordBatch.from_arrays([pa.array(points), pa.array(np.repeat(some, len(masks)))], ["point", "node"])

    return run


def _meeting(batches):
    """Link the fingerprints whose balls share a point; rows are sorted by point."""
    last = [np.zeros(0, np.int64)] * 2
    for batch in batches:
        points, nodes = (np.append(old, np.asarray(batch.column(c))) for old, c in zip(last, ("point", "node")))
        same = points[1:] == points[:-1]
        child, root = roots(nodes[:-1][same], nodes[1:][same])
        last = [points[-1:], nodes[-1:]]
        yield pa.RecordBatch.from_arrays([pa.array(root), pa.array(child)], ["a", "b"])


def near_fingerprints(fingerprints: DataFrame, bits: int = 4, segments: int = 3, crowd: int = 1000) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of column ``node`` (distinct longs)
    which differ in ``bits`` bits at most, as chains of such steps."""
    if bits % 2 or bits < 2:
        raise ValueError("bits must be an even number above 0")
    filed = map_arrow(fingerprints.select("node"), _bucket_rows(bits, segments), "bucket long, node long")
    dealt = filed.repartition("bucket").sortWithinPartitions("bucket", "node")
    found = materialize(map_arrow(dealt, _compare(bits, crowd), "a long, b long"), "fingerprint_links")
    crowded = found.where("b is null").select(F.col("a").alias("node")).distinct()
    points = map_arrow(crowded, _balls(bits // 2), "point long, node long")
    meeting = map_arrow(points.repartition("point").sortWithinPartitions("point", "node"), _meeting, "a long, b long")
    return found.where("b is not null").union(meeting)


def near_texts(documents: DataFrame, words: int = 4, bits: int = 4, segments: int = 3, crowd: int = 1000,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts whose fingerprints differ in ``bits`` of 64 bits at most.

    A fingerprint bit is 1 where more than half of the hashes of all runs of ``words`` words
    (repeats included, A-Z in lower case) have it. Returns the id as long, ``fingerprint``
    (long) and ``component_id``, the smallest id reachable over such links. No link is
    missed. ``segments`` and ``crowd``, the size from which a bucket is taken apart, change
    the cost only: more segments file fewer rows and compare more pairs.

    Defined cases: null and empty texts have fingerprint 0 and are linked like any other;
    texts with fewer words count as one run; repeated rows share a group; a null id takes
    part but never names a group, so a group without any id has a null ``component_id``. An
    empty table gives an empty result. Other columns of the input are ignored.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("text"))
    docs = materialize(map_arrow(docs, _fingerprints(words), "id long, node long"), "fingerprints")
    distinct = materialize(docs.groupBy("node").agg(F.min("id").alias("first_id")), "distinct_fingerprints")
    groups = minimum_links(near_fingerprints(distinct, bits, segments, crowd))
    parts = distinct.join(groups, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
    names = parts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = parts.join(names, "component").select("node", "component_id")
    return docs.join(named, "node").select(F.col("id").alias(id_column), F.col("node").alias("fingerprint"), "component_id")
