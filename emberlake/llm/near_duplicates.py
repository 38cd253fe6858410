"""Near-duplicate documents by MinHash with tensored banding.

Plain banding needs one run of MinHashes for each table. Here two small collections of
``half_keys`` short keys are made, and every pair of one key from each collection names a
table. So ``2 * half_keys`` short keys give ``half_keys ** 2`` tables. Documents that meet
in a table are candidates unless their 64-bit sketches show that they are far apart; each
link is confirmed on the full shingle sets.

A group of n similar documents never produces n^2 pairs. In every table the members are
first compared with one of them only, inside each map task and then across tasks. Further
passes sort each table by sketch and compare neighbours that are still in different groups.
That joins most of a large group. What is left are tables whose members are in different
groups: there every member outside the largest group is compared with all others by a wide
sketch, and every likely pair is confirmed or rejected.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.frames import binary_rows, map_arrow, minimum_links, slices, text_bytes
from emberlake.llm.words import mix, shingle_hashes, word_hashes
from emberlake.session import materialize

ROWS_IN_MEMORY = 2_000_000
BROADCAST_IDS = 200_000
ROWS_PER_TASK = 20_000
NEIGHBOURS = 48
SKETCH_BITS = 64
WIDE_BITS = 2048
SMALL_TABLE = 64
BLOCK_ROWS = 16_384
FEW_LINKS = 1000
LIKELIEST = 4


def _minimum_hashes(found, flips, factors):
    """The least value of every hash function over a shingle set."""
    least = np.full(len(flips), np.uint32(2**32 - 1))
    short = found.astype(np.uint32)
    for at in range(0, len(short), 4096):
        part = (short[at: at + 4096] ^ flips[:, None]) * factors[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _profiles(words: int, half_keys: int, key_hashes: int):
    """Set size, set hash, sketch and short keys of every text.

    The sketch holds one bit of each of 64 further MinHashes."""
    rng = np.random.default_rng(11)
    count = 2 * half_keys * key_hashes
    factors = rng.integers(0, 2**31, count + SKETCH_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    flips = rng.integers(0, 2**32, count + SKETCH_BITS, dtype=np.uint32)

    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                hashes, firsts = word_hashes(batch.column("text"))
                sizes = np.zeros(len(batch), np.int64)
                sets = np.zeros(len(batch), np.int64)
                sketches = np.zeros(len(batch), np.int64)
                keys = np.zeros((len(batch), 2 * half_keys), np.uint64)
                for i in range(len(batch)):
                    found = shingle_hashes(hashes[firsts[i]: firsts[i + 1]], words)
                    if not len(found):
                        continue
                    sizes[i] = len(found)
                    sets[i] = mix(np.array([mix(found).sum() + np.uint64(len(found))]))[:1].view(np.int64)[0]
                    least = _minimum_hashes(found, flips, factors)
                    bits = (least[count:] * np.uint32(0x9E3779B1)) >> np.uint32(31)
                    sketches[i] = np.packbits(bits.astype(np.uint8)).view(np.int64)[0]
                    least = least[:count].reshape(2 * half_keys, key_hashes).astype(np.uint64)
                    key = least[:, 0]
                    for j in range(1, key_hashes):
                        key = mix(key * np.uint64(3) + least[:, j])
                    keys[i] = key
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(sizes), pa.array(sets), pa.array(sketches), binary_rows(keys)],
                    ["id", "n_shingles", "set_hash", "sketch", "half_keys"])

    return run


def _most_unlike(percent: int, bits: int = SKETCH_BITS, deviations: int = 6) -> int:
    """Differing sketch bits of a pair at the threshold: the mean and some deviations."""
    differ = (1 - percent / 100) / 2
    return int(np.ceil(bits * differ + deviations * np.sqrt(bits * differ * (1 - differ))))


def _stars(rows, unlike: int):
    """First row of each table, and the distinct links (smaller, larger, far) to it from the
    table's other rows, but for those in its component. ``far`` is 1 if the sketches differ
    too much for a near duplicate.

    ``rows`` are arrays of key, node, part and sketch, sorted by key."""
    keys, nodes, parts, sketches = rows
    first = np.append(True, keys[1:] != keys[:-1])
    hub = np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
    other = parts != parts[hub]
    far = np.bitwise_count((sketches ^ sketches[hub]).view(np.uint64))[other] > unlike
    ends = np.sort(np.stack([nodes[hub][other], nodes[other]], axis=1), axis=1)
    return first, np.unique(np.column_stack([ends, far.astype(np.int64)]), axis=0)


ROW = "key long, node long, part long, sketch long, hub long"


def _rows(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [x.split()[0] for x in ROW.split(", ")])


def _table_rows(batches, expand):
    """Arrays of key, node, part and sketch: each node once for every table it is in."""
    for whole in batches:
        for at in range(0, len(whole), 2000):
            batch = whole.slice(at, 2000)
            keys, row = expand(batch)
            yield [keys, *(np.asarray(batch.column(c))[row] for c in ("node", "part", "sketch"))]


def _local_stars(expand, unlike: int):
    """Star the rows of a map task; send on only the smallest node of each table."""

    def flush(held):
        rows = [np.concatenate(x) for x in zip(*held)]
        order = np.lexsort((rows[1], rows[0]))
        rows = [x[order] for x in rows]
        first, links = _stars(rows, unlike)
        hubs = [x[first] for x in rows]
        for at in range(0, len(hubs[0]), 200_000):
            some = [x[at: at + 200_000] for x in hubs]
            yield _rows(*some, pa.nulls(len(some[0]), pa.int64()))
        if len(links):
            nothing = np.zeros(len(links), np.int64)
            yield _rows(mix(links[:, 1].view(np.uint64).copy()).view(np.int64), links[:, 1], links[:, 2], nothing, links[:, 0])

    def run(batches):
        held, count = [], 0
        for rows in _table_rows(batches, expand):
            held.append(rows)
            count += len(rows[0])
            if count >= ROWS_IN_MEMORY:
                yield from flush(held)
                held, count = [], 0
        if count:
            yield from flush(held)

    return run


def _merge_stars(unlike: int):
    """Over rows sorted by (key, node): link each node to the first of its table."""

    def run(batches):
        last = None
        for batch in batches:
            done = np.asarray(batch.column("hub").is_valid())
            ready = batch.filter(pa.array(done))
            links = [np.stack([np.asarray(ready.column(c)) for c in ("hub", "node", "part")], axis=1)]
            rows = [np.asarray(batch.column(c))[~done] for c in ("key", "node", "part", "sketch")]
            if len(rows[0]):
                if last is not None:
                    rows = [np.append(a, b) for a, b in zip(last, rows)]
                first, found = _stars(rows, unlike)
                links.append(found)
                hub = np.flatnonzero(first)[-1]
                last = [x[hub: hub + 1] for x in rows]
            links = np.unique(np.concatenate(links), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, i]) for i in range(3)], ["a", "b", "far"])

    return run


def link_by_key(df: DataFrame, expand, tasks: int, unlike: int = SKETCH_BITS) -> DataFrame:
    """Links ``(a, b, far)``, a < b, from the smallest node of every table to its other nodes.

    ``df`` has ``node``, ``sketch`` and ``part`` (the component it is known to be in); nodes
    of one component are not linked, and ``far`` is 1 for more than ``unlike`` differing bits.
    ``expand`` turns a batch into table keys and the row of each. A table that holds a third
    of all rows still sends one row from each map task. At most ``tasks`` tasks run a step.
    """
    rows = map_arrow(df.coalesce(tasks), _local_stars(expand, unlike), ROW)
    dealt = rows.repartition("key").coalesce(tasks).sortWithinPartitions("key", "node")
    return map_arrow(dealt, _merge_stars(unlike), "a long, b long, far long").distinct().coalesce(tasks)


def _by_sketch(expand, seed: int):
    """Table rows with a place in their table: the sketch, its bits turned by the key."""

    def run(batches):
        for keys, nodes, parts, sketches in _table_rows(batches, expand):
            turn = mix(keys.view(np.uint64) + np.uint64(seed)) % np.uint64(63) + np.uint64(1)
            bits = sketches.view(np.uint64)
            place = ((bits << turn) | (bits >> (np.uint64(64) - turn))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, place, nodes, parts, sketches)],
                                             ["key", "place", "node", "part", "sketch"])

    return run


def _neighbours(unlike: int):
    """Over rows sorted by (key, place): link each node to the one most like it by sketch,
    among the nearest rows of its table that are in another component."""

    def run(batches):
        last = None
        for batch in batches:
            rows = [np.asarray(batch.column(c)) for c in ("key", "node", "part", "sketch")]
            if last is not None:
                rows = [np.append(a, b) for a, b in zip(last, rows)]
            keys, nodes, parts, sketches = rows
            best, mates = np.full(len(keys), unlike + 1), nodes.copy()
            for back in range(1, min(NEIGHBOURS, len(keys) - 1) + 1):
                apart = np.bitwise_count((sketches[back:] ^ sketches[:-back]).view(np.uint64)).astype(np.int64)
                apart[(keys[back:] != keys[:-back]) | (parts[back:] == parts[:-back])] = SKETCH_BITS + 1
                for own, other in ((slice(back, None), slice(None, -back)), (slice(None, -back), slice(back, None))):
                    better = apart < best[own]
                    best[own][better] = apart[better]
                    mates[own][better] = nodes[other][better]
            near = best <= unlike
            last = [x[-NEIGHBOURS:] for x in rows]
            yield pa.RecordBatch.from_arrays([pa.array(x[near]) for x in (nodes, mates, best)], ["node", "mate", "apart"])

    return run


def link_neighbours(df: DataFrame, expand, tasks: int, unlike: int, seed: int = 0) -> DataFrame:
    """One pair ``(a, b)`` for each node: it and the node most like it by sketch that shares a
    table with it but no component yet.

    Takes the same input as :func:`link_by_key`. Ranges of (key, place) are dealt over the
    tasks, so a table that holds a third of all rows is split. Each ``seed`` gives tables
    another order.
    """
    rows = map_arrow(df.coalesce(tasks), _by_sketch(expand, seed), "key long, place long, node long, part long, sketch long")
    dealt = rows.repartitionByRange("key", "place").coalesce(tasks).sortWithinPartitions("key", "place", "node")
    found = map_arrow(dealt, _neighbours(unlike), "node long, mate long, apart long")
    best = found.groupBy("node").agg(F.min(F.struct("apart", "mate")).alias("best"))
    return best.select(F.least("node", "best.mate").alias("a"), F.greatest("node", "best.mate").alias("b")).distinct().coalesce(tasks)


def _wide_profiles():
    """Set size, short keys and a sketch of 2,048 MinHash bits, enough to tell pairs near the
    threshold apart, as one row of numbers."""
    rng = np.random.default_rng(12)
    factors = rng.integers(0, 2**31, WIDE_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    flips = rng.integers(0, 2**32, WIDE_BITS, dtype=np.uint32)

    def run(batches):
        for batch in batches:
            out = []
            for found, keys in zip(batch.column("shingles"), batch.column("half_keys")):
                found = np.frombuffer(found.as_buffer(), np.uint64)
                bits = (_minimum_hashes(found, flips, factors) * np.uint32(0x9E3779B1)) >> np.uint32(31)
                out.append(np.uint64(len(found)).tobytes() + keys.as_py() + np.packbits(bits.astype(np.uint8)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(out, pa.binary())], ["node", "profile"])

    return run


def _key_rows(expand):
    """Every table row of the nodes, with the table's number and the component of the node."""

    def run(batches):
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                keys, row = expand(batch)
                number = np.arange(len(row)) - np.searchsorted(row, row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(number), *(batch.column(c).take(pa.array(row)) for c in ("node", "part"))],
                    ["key", "number", "node", "part"])

    return run


def open_tables(parts: DataFrame, expand) -> DataFrame:
    """Rows ``(key, piece, number, node, part)`` of the tables whose nodes are in several components.

    A table is cut into pieces of bounded size that together hold every pair of nodes in
    different components. The largest component is dealt over the pieces and the other rows
    go to all; only if those are many as well does every pair of blocks get a piece."""
    rows = map_arrow(parts, _key_rows(expand), "key long, number long, node long, part long")
    sizes = rows.groupBy("key", "part").count()
    tables = sizes.groupBy("key").agg(F.max(F.struct("count", "part")).alias("top"), F.sum("count").alias("rows")).where("rows > top.count")
    place = F.xxhash64("node")
    main = F.ceil(F.col("top.count") / BLOCK_ROWS)
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    own = F.pmod(place, blocks)
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.least(own, j) * blocks + F.greatest(own, j))
    pieces = (F.when(F.col("rows") - F.col("top.count") > BLOCK_ROWS, pairs)
              .when(F.col("part") == F.col("top.part"), F.array(F.pmod(place, main)))
              .otherwise(F.sequence(F.lit(0).cast("long"), main - 1)))
    return rows.join(tables, "key").select("key", F.explode(pieces).alias("piece"), "number", "node", "part")


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    words = WIDE_BITS // 64
    return np.bitwise_count(a[..., -words:] ^ b[..., -words:]).sum(axis=-1, dtype=np.int64)


def _counts_here(a: np.ndarray, b: np.ndarray, number: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sizes of two sets allow the similarity, and their first common table is
    this one, so that a pair is listed once however many tables it shares."""
    half = (a.shape[1] - 1 - WIDE_BITS // 64) // 2
    same = a[:, 1: 1 + 2 * half] == b[:, 1: 1 + 2 * half]
    first = same[:, :half].argmax(axis=1) * half + same[:, half:].argmax(axis=1)
    least, most = np.minimum(a[:, 0], b[:, 0]), np.maximum(a[:, 0], b[:, 0])
    return (first == number) & (100 * least >= percent * most)


def _small_tables(first, numbers, nodes, parts, profiles, percent: int):
    """All likely pairs inside tables of a few rows; ``first`` is where a row's table starts."""
    unlike = _most_unlike(percent, WIDE_BITS, 4)
    place = np.arange(len(nodes)) - first
    for back in range(1, int(place.max(initial=0)) + 1):
        at = np.flatnonzero(place >= back)
        at = at[parts[at] != parts[at - back]]
        at = at[_counts_here(profiles[at], profiles[at - back], numbers[at], percent)]
        apart = _apart(profiles[at], profiles[at - back])
        near = apart <= unlike
        yield nodes[at][near], nodes[at - back][near], apart[near]


def _large_table(numbers, nodes, parts, profiles, percent: int, most: int | None):
    """The likely partners of every row outside the largest component, or the first ``most``."""
    unlike = _most_unlike(percent, WIDE_BITS, 4)
    _, which, sizes = np.unique(parts, return_inverse=True, return_counts=True)
    order = np.lexsort((which, sizes[which]))
    nodes, parts, profiles = nodes[order], parts[order], profiles[order]
    outside = len(nodes) - sizes.max()
    for at in range(0, outside, 16):
        some = slice(at, min(at + 16, outside))
        apart = _apart(profiles[some, None], profiles[None, at:])
        apart[parts[some, None] == parts[None, at:]] = WIDE_BITS + 1
        for i, row in enumerate(apart, at):
            near = np.flatnonzero(row <= unlike)
            near = near[_counts_here(profiles[i: i + 1], profiles[at + near], numbers[:1], percent)]
            if most and len(near) > most:
                near = near[np.argsort(row[near], kind="stable")[:most]]
            yield np.full(len(near), nodes[i]), nodes[at + near], row[near]


def _likely_pairs(percent: int, most: int | None):
    """Over rows sorted by (key, piece): pairs of different components with like sketches."""

    def compare(keys, pieces, *columns):
        start = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (pieces[1:] != pieces[:-1])))
        sizes = np.diff(np.append(start, len(keys)))
        few = sizes <= SMALL_TABLE
        small = np.repeat(few, sizes)
        first = np.repeat(np.cumsum(np.where(few, sizes, 0)) - sizes, sizes)[small]
        yield from _small_tables(first, *(x[small] for x in columns), percent)
        for at, size in zip(start[~few], sizes[~few]):
            yield from _large_table(*(x[at: at + size] for x in columns), percent, most)

    def answer(rows):
        held, count = [], 0
        for found in compare(*rows):
            held.append(found)
            count += len(found[0])
            if count > 200_000:
                yield batch_of(held)
                held, count = [], 0
        if count:
            yield batch_of(held)

    def batch_of(held) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], ["node", "mate", "apart"])

    def run(batches):
        held = None
        for batch in batches:
            if not len(batch):
                continue
            rows = [np.asarray(batch.column(c)) for c in ("key", "piece", "number", "node", "part")]
            rows.append(np.frombuffer(b"".join(batch.column("profile").to_pylist()), np.uint64).reshape(len(batch), -1))
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            held = [x[cut:] for x in rows]
            if cut:
                yield from answer([x[:cut] for x in rows])
        if held is not None:
            yield from answer(held)

    return run


def likely_pairs(opened: DataFrame, profiles: DataFrame, percent: int, most: int | None) -> DataFrame:
    """Pairs ``(a, b)`` of different components in a shared table whose sketches allow a
    similarity of ``percent``: all of them, or the ``most`` likeliest of each node."""
    dealt = opened.join(profiles, "node").repartition("key", "piece").sortWithinPartitions("key", "piece", "node")
    found = map_arrow(dealt, _likely_pairs(percent, most), "node long, mate long, apart long")
    if most:
        place = F.row_number().over(Window.partitionBy("node").orderBy("apart", "mate"))
        found = found.withColumn("place", place).where(F.col("place") <= most)
    return found.select(F.least("node", "mate").alias("a"), F.greatest("node", "mate").alias("b")).distinct()


def _same_set(batch):
    return np.asarray(batch.column("set_hash")), np.arange(len(batch))


def _tables(half_keys: int):
    """Every pair of a short key from each collection."""

    def expand(batch):
        if not len(batch):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        short = np.frombuffer(b"".join(batch.column("half_keys").to_pylist()), np.uint64)
        short = short.reshape(len(batch), 2, half_keys)
        pair = np.arange(half_keys * half_keys, dtype=np.uint64).reshape(half_keys, half_keys)
        keys = mix(short[:, 0, :, None] * np.uint64(5) + short[:, 1, None, :] + mix(pair))
        return keys.reshape(-1).view(np.int64), np.repeat(np.arange(len(batch)), half_keys * half_keys)

    return expand


def _sets(words: int):
    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                hashes, firsts = word_hashes(batch.column("text"))
                found = [shingle_hashes(hashes[firsts[i]: firsts[i + 1]], words).tobytes() for i in range(len(batch))]
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["node", "shingles"])

    return run


def _confirm(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    keep.append(False)
                    continue
                shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirmed(candidates: DataFrame, sets: DataFrame, percent: int, tasks: int) -> DataFrame:
    """The candidates that are similar enough. Only the sets of their ends are moved, as
    long as the list of candidates is small enough to send to every task."""
    candidates = materialize(candidates.coalesce(tasks), "near_pairs")
    small = candidates.count() <= BROADCAST_IDS

    def side(end: str, name: str) -> DataFrame:
        ends = F.broadcast(candidates.select(F.col(end).alias("node")))
        needed = sets.join(ends, "node", "left_semi") if small else sets
        return needed.select(F.col("node").alias(end), F.col("shingles").alias(name))

    pairs = F.broadcast(candidates) if small else candidates
    both = side("b", "right").join(pairs, "b").join(side("a", "left"), "a")
    both = both.select("a", "b", "left", "right").coalesce(tasks)
    return materialize(map_arrow(both, _confirm(percent), "a long, b long"), "near_links")


def _ends(links: DataFrame) -> DataFrame:
    """Every node of some links, to be sent to all tasks if there are few."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return F.broadcast(ends) if links.count() <= BROADCAST_IDS else ends


def _still_apart(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Candidates whose ends are in different components so far."""
    own, other = (groups.select(F.col("node").alias(x), F.col("component").alias(f"in_{x}")) for x in "ab")
    return (candidates.join(own, "a", "left").join(other, "b", "left")
            .where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).select("a", "b"))


def _unnamed():
    """Node of a text without an id: above every real id, from its set hash."""
    return F.lit(2**62) + F.shiftrightunsigned("set_hash", 2)


def _shingle_sets(documents, id_column, text_column, words, ends, profiles) -> DataFrame:
    """Full shingle sets of the documents in ``ends``."""
    texts = documents.select(F.col(id_column).cast("long").alias("node"), text_bytes(text_column).alias("text"))
    named = texts.where("node is not null")
    if not profiles.where("id is null").isEmpty():
        loose = map_arrow(texts.where("node is null"), _with_hash(words), "text binary, set_hash long")
        named = named.union(loose.select(_unnamed().alias("node"), "text"))
    return map_arrow(named.join(ends, "node", "left_semi"), _sets(words), "node long, shingles binary").distinct()


def _join_open_tables(met, groups, sets, sets_of, half_keys: int, percent: int, tasks: int) -> DataFrame:
    """Components after every likely pair of a shared table has been confirmed or rejected.

    Rounds with the likeliest partners of each node join the groups that are still to be
    joined; once they find few links, a last round tests all likely pairs that are left."""
    tested, profiles, most = None, None, LIKELIEST
    while True:
        parts = met.join(groups, "node", "left").select("half_keys", "node", F.coalesce("component", "node").alias("part"))
        opened = materialize(open_tables(parts.coalesce(tasks), _tables(half_keys)), "near_open")
        if profiles is None:
            nodes = opened.select("node").distinct()
            new = materialize(nodes.join(sets, "node", "left_anti").coalesce(tasks), "near_new")
            sets = sets.union(sets_of(new))
            needed = sets.join(met.join(nodes, "node", "left_semi").select("node", "half_keys"), "node")
            profiles = materialize(map_arrow(needed, _wide_profiles(), "node long, profile binary").coalesce(tasks), "near_wide")
        pairs = likely_pairs(opened, profiles, percent, most)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = materialize(pairs.coalesce(tasks), "near_tested")
        tested = pairs if tested is None else tested.union(pairs)
        links = _confirmed(pairs, sets, percent, tasks)
        groups = minimum_links(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
        if not most:
            return groups
        most = LIKELIEST if links.count() >= FEW_LINKS else None


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, half_keys: int = 9,
                    key_hashes: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``(id, n_shingles, component_id, kept)``, one row per input row:
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the rows
    that carry it. A pair at the threshold meets in no table with probability
    ``2 * (1 - s^key_hashes)^half_keys`` at most (about 1 in 5,000 for the defaults and
    s = 0.8); more similar pairs are missed far less often.

    Defined cases: null and empty texts have no shingles and link with nothing; texts with
    fewer than ``words`` words count as one shingle; rows that share an id count as one
    document; a null id takes part but never names a group that has another id, and its
    group is named null otherwise. An empty table gives an empty result. Other columns of
    the input are ignored.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("text"))
    profiles = map_arrow(docs, _profiles(words, half_keys, key_hashes),
                         "id long, n_shingles long, set_hash long, sketch long, half_keys binary")
    profiles = materialize(profiles.withColumn("node", F.coalesce("id", _unnamed())), "near_profiles")
    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, profiles.count() // ROWS_PER_TASK)
    full = profiles.where("n_shingles > 0")
    unlike = _most_unlike(percent)

    apart = F.col("node").alias("part")
    copies = materialize(link_by_key(full.select("set_hash", "sketch", "node", apart), _same_set, tasks).select("a", "b"), "near_copies")
    heads = full.join(copies, F.col("node") == F.col("b"), "left_anti").select("half_keys", "sketch", "node", apart)
    shared = materialize(link_by_key(heads, _tables(half_keys), tasks, unlike), "near_shared")
    candidates = shared.where("far = 0").select("a", "b")
    # A document unlike the first of its tables can still be near another one there.
    met = materialize(heads.join(_ends(shared), "node", "left_semi").drop("part").coalesce(tasks), "near_met")

    def sets_of(ends: DataFrame) -> DataFrame:
        found = _shingle_sets(documents, id_column, text_column, words, ends, profiles)
        return materialize(found.coalesce(tasks), "near_sets")

    sets = sets_of(_ends(candidates))
    def merged(more: DataFrame) -> DataFrame:
        return minimum_links(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    nearest = candidates.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    groups = minimum_links(_confirmed(nearest, sets, percent, tasks))
    more = _confirmed(_still_apart(candidates, groups), sets, percent, tasks)
    found = groups.count() + more.count()
    groups = merged(more)
    for seed in itertools.count():
        if found < FEW_LINKS:
            break
        parts = met.join(groups, "node", "left").select("half_keys", "sketch", "node", F.coalesce("component", "node").alias("part"))
        parts = materialize(parts.coalesce(tasks), "near_parts")
        pairs = materialize(link_neighbours(parts, _tables(half_keys), tasks, unlike, seed), "near_neighbours")
        new = materialize(_ends(pairs).join(sets, "node", "left_anti").coalesce(tasks), "near_new")
        if count := new.count():
            sets = sets.union(sets_of(F.broadcast(new) if count <= BROADCAST_IDS else new))
        more = _confirmed(pairs, sets, percent, tasks)
        found = more.count()
        groups = merged(more)
    groups = _join_open_tables(met, groups, sets, sets_of, half_keys, percent, tasks)
    groups = minimum_links(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(copies))
    out = profiles.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    component = F.when(F.col("component") < 2**62, F.col("component"))
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"))


def _with_hash(words: int):
    make = _profiles(words, 1, 1)

    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                for found in make([batch]):
                    yield pa.RecordBatch.from_arrays([batch.column("text"), found.column("set_hash")], ["text", "set_hash"])

    return run


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each near-duplicate group left: that with the smallest
    ``doc_id``. Of repeated rows one stays; a row without an id is told apart by its text."""
    loose = F.lit(2**61) + F.shiftrightunsigned(F.xxhash64("text"), 4)
    keyed = documents.withColumn("__near_key", F.coalesce(F.col("doc_id").cast("long"), loose))
    groups = near_duplicates(keyed, words, percent, id_column="__near_key")
    gone = groups.where(~F.col("kept")).select("__near_key").distinct()
    return keyed.join(gone, "__near_key", "left_anti").dropDuplicates(["__near_key"]).select(*documents.columns)
