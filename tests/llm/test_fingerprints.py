"""SimHash groups against brute force. All texts are made up for the tests."""

import numpy as np
import pytest
import xxhash

from emberlake.llm import fingerprints


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    k = min(4, len(words))
    runs = [b" ".join(words[i: i + k]) for i in range(len(words) - k + 1)] if words else []
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values, most=4):
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= most and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def texts():
    rng = np.random.default_rng(3)
    out = [None, "", " \v ", "One", "one", "one two three", "ONE\ttwo  three four", "a b c d e"]
    for _ in range(15):
        base = [f"w{x}" for x in rng.integers(0, 900, 300)]
        for edits in (0, 0, 1, 2, 4):
            copy = list(base)
            for at in rng.integers(0, 300, edits):
                copy[at] = f"x{rng.integers(0, 10**6)}"
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("crowd", [1000, 1])
def test_groups_match_brute_force(spark, crowd):
    rows = texts()
    df = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(rows)], "doc_id long, text string, node int, id string")
    found = {r.doc_id: r for r in fingerprints.near_texts(df.repartition(3), crowd=crowd).collect()}
    values = [plain_fingerprint(t) for t in rows]
    assert [found[i].fingerprint % 2**64 for i in range(len(rows))] == values
    assert [found[i].component_id for i in range(len(rows))] == brute_groups(values)


@pytest.mark.parametrize("crowd,segments", [(1000, 3), (5, 3), (1000, 2), (1000, 5)])
def test_every_close_pair_is_linked(spark, crowd, segments):
    rng = np.random.default_rng(4)
    seeds = rng.integers(0, 2**63, 40)
    values = {int(s) for s in seeds}
    for s in seeds:
        for flips in (1, 3, 4, 4, 5, 5, 7):
            values.add(int(s) ^ sum(1 << int(b) for b in rng.choice(63, flips, replace=False)))
    values = sorted(values)
    df = spark.createDataFrame([(v,) for v in values], "node long")
    links = fingerprints.near_fingerprints(df.repartition(4), segments=segments, crowd=crowd).collect()
    group = {v: v for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        group[b] = a
    assert [top(v) for v in values] == [values[g] for g in brute_groups(values)]


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(f"w{x}" for x in np.random.default_rng(5).integers(0, 50, 2000)).encode()
    whole = fingerprints.fingerprint(text)
    monkeypatch.setattr(fingerprints, "PIECE_BYTES", 7)
    assert fingerprints.fingerprint(text) == whole
    assert fingerprints.fingerprint(b"three words  only") == fingerprints.fingerprint(b"Three words only")


def test_missing_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a"), (5, "a"), (3, "a"), (None, "b c d e f"), (3, "a")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in fingerprints.near_texts(df).collect()), key=str)
    assert found == sorted([(None, 3), (5, 3), (3, 3), (None, None), (3, 3)], key=str)
    assert fingerprints.near_texts(df.limit(0)).count() == 0
