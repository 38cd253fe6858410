"""Fill-in-the-middle examples against plain Python. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from emberlake.llm import fill_middle


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    x, y = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in fill_middle.MARKS) or h[2] % 100 >= 90:
        return (n, "plain", None, None, text)
    prefix, middle, suffix = text[:x], text[x:y], text[y:]
    if h[3] % 100 < 20:
        return (n, "spm", x, y - x, f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (n, "psm", x, y - x, f"<P>{prefix}<S>{suffix}<M>{middle}")


def odd_texts():
    rng = random.Random(5)
    kinds = ["ab c", "añ漢😀", "漢字", "<PSM> ", "\n\t\0"]
    texts = [None, "", " ", "<M>", "a<S>b", "<P", "<", ">", "same", "same", "é" * 9]
    texts += ["".join(rng.choices(rng.choice(kinds), k=rng.randrange(60))) for _ in range(300)]
    return texts + ["x" * 200_000, "漢x" * 90_000, "long 😀 text" * 20_000]


def test_examples_match_plain_python_and_restore(spark):
    rows = list(enumerate(odd_texts())) + [(None, "no id"), (7, "repeated id")]
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, form string, n int")
    out = fill_middle.fill_in_middle(df.repartition(3)).withColumn("old", fill_middle.restored("text", "form"))
    found = sorted(((r.doc_id, r.n, r.form, r.prefix_units, r.middle_units, r.text, r.old) for r in out.collect()), key=str)
    assert found == sorted(((i, *expected(i, t), t or "") for i, t in rows), key=str)
    assert {f[2] for f in found} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(df.limit(0)).count() == 0


def test_word_cuts_fall_between_words(spark):
    texts = ["  one two\n three ", " \t", None, "word", "漢字 is two  characters"] * 8
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = fill_middle.fill_in_middle(df, unit="word", percent=100, suffix_first=0)
    for r in out.withColumn("old", fill_middle.restored("text", "form")).collect():
        text = texts[r.doc_id] or ""
        assert (r.old, r.n) == (text, len(text.split()))
        if r.form == "psm":
            assert len(r.text[3:].split("<S>")[0].split()) == r.prefix_units
            assert len(r.text.split("<M>")[1].split()) == r.middle_units


@pytest.mark.parametrize("share,kind", [(1.0, fill_middle.Runs), (0.5, fill_middle.Bitmap), (0.01, fill_middle.Array), (0.0, fill_middle.Runs)])
def test_places_count_and_select(share, kind):
    flags = np.random.default_rng(2).random(200_000) < share
    places, at = fill_middle.Places(flags), np.flatnonzero(flags)
    assert {type(c) for c in places.containers[:-1]} == {kind}
    assert (places.select(np.arange(len(at) + 1)) == np.append(at, len(flags))).all()
    offsets = np.arange(0, len(flags) + 1, 7)
    assert (places.rank(offsets) == np.searchsorted(at, offsets)).all()


def test_marks_that_could_be_misread_are_refused(spark):
    df = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(df, marks=("<P>", "<P>", "<M>"))
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(df, marks=("aba", "b", "c"))
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(df, marks=("<P", "<P>", "<M>"))
