"""Fill-in-the-middle examples: cut a text at two places and move its middle to the end.

A cut is chosen as a number of characters (or words) but made at a byte. The places where a
text may be cut are therefore kept as a compressed set of byte offsets, in containers of
65,536 bytes: runs for plain ASCII, a bitmap for mixed scripts, an array where places are
few. Cumulative counts over the containers find the one that holds the k-th place, and a
search inside it gives the offset. One set serves a whole batch of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm.frames import map_arrow, slices, text_bytes
from emberlake.llm.words import joined_bytes, word_spans

CONTAINER = 1 << 16
MARKS = ("<P>", "<S>", "<M>")


class Runs:
    """Stretches of neighbouring places: their starts, and the places before each."""

    def __init__(self, places: np.ndarray):
        first = np.flatnonzero(np.diff(places, prepend=-2) > 1)
        self.starts = places[first].astype(np.uint16)
        self.before = np.append(first, len(places))
        self.ends = np.append(0, places[self.before[1:] - 1] + 1)

    def select(self, k: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, k, side="right") - 1
        return self.starts[run] + (k - self.before[run])

    def rank(self, at: np.ndarray) -> np.ndarray:
        runs = np.searchsorted(self.starts, at, side="left")
        return self.before[runs] - np.maximum(self.ends[runs] - at, 0)


class Array:
    """The places themselves."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.uint16)

    def select(self, k: np.ndarray) -> np.ndarray:
        return self.places[k]

    def rank(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.places, at, side="left")


class Bitmap:
    """One bit for each byte, with the number of places before each word of 64 bits."""

    def __init__(self, places: np.ndarray):
        bits = np.zeros(CONTAINER, bool)
        bits[places] = True
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def select(self, k: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, k, side="right") - 1
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return word * 64 + (np.cumsum(bits, axis=1) == (k - self.before[word] + 1)[:, None]).argmax(axis=1)

    def rank(self, at: np.ndarray) -> np.ndarray:
        lower = self.words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[at >> 6] + np.bitwise_count(lower)


def container(places: np.ndarray) -> Runs | Array | Bitmap:
    """The smallest container for sorted offsets below 65,536."""
    sizes = {Runs: 6 * int((np.diff(places, prepend=-2) > 1).sum()), Array: 2 * len(places), Bitmap: CONTAINER // 8}
    return min(sizes, key=sizes.get)(places)


class Places:
    """Sorted byte offsets that can be counted (``rank``) and looked up by number (``select``)."""

    def __init__(self, flags: np.ndarray):
        self.end = len(flags)
        cuts = range(0, len(flags), CONTAINER)
        found = [np.flatnonzero(flags[at: at + CONTAINER]) for at in cuts]
        self.containers = [container(x) for x in found]
        self.before = np.append(0, np.cumsum([len(x) for x in found], dtype=np.int64))

    def _each(self, which: np.ndarray, values: np.ndarray, method: str, out: np.ndarray) -> np.ndarray:
        for i in np.unique(which[which < len(self.containers)]):
            own = which == i
            out[own] += getattr(self.containers[i], method)(values[own])
        return out

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Places before each offset."""
        which = offsets // CONTAINER
        return self._each(which, offsets % CONTAINER, "rank", self.before[np.minimum(which, len(self.containers))].copy())

    def select(self, k: np.ndarray) -> np.ndarray:
        """Offset of each k-th place, from 0; the end of the bytes for the number of places."""
        which = np.searchsorted(self.before, k, side="right") - 1
        past = k >= self.before[-1]
        which[past] = len(self.containers)
        start = np.where(past, self.end, which * CONTAINER)
        return self._each(which, k - self.before[which], "select", start)


def _places(data: np.ndarray, offsets: np.ndarray, unit: str) -> Places:
    """Where the units of all texts start; a text's first word starts with the text."""
    if unit == "character":
        return Places((data & 0xC0) != 0x80)
    starts, _ = word_spans(data, offsets)
    first = np.searchsorted(starts, offsets)
    some = first[1:] > first[:-1]
    starts[first[:-1][some]] = offsets[:-1][some]
    flags = np.zeros(len(data), bool)
    flags[starts] = True
    return Places(flags)


def _cut(unit: str, marks: tuple[str, str, str], percent: int, suffix_first: int):
    before, after, middle = (m.encode() for m in marks)

    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                data, offsets = joined_bytes(batch.column("text"))
                places = _places(data, offsets, unit)
                first = places.rank(offsets)
                count = np.diff(first)
                draws = [np.asarray(batch.column(f"h{i}")) for i in range(1, 5)]
                cuts = np.sort([draws[0] % (count + 1), draws[1] % (count + 1)], axis=0)
                at = [np.where(c == count, offsets[1:], places.select(first[:-1] + c)) for c in cuts]
                at = [np.where(c == 0, offsets[:-1], x) for c, x in zip(cuts, at)]
                forms, texts = [], []
                for i, text in enumerate(batch.column("text")):
                    text = text.as_py()
                    x, y = (int(a[i] - offsets[i]) for a in at)
                    if not count[i] or draws[2][i] % 100 >= percent or any(m in text for m in (before, after, middle)):
                        forms.append("plain")
                        texts.append(text)
                    elif draws[3][i] % 100 < suffix_first:
                        forms.append("spm")
                        texts.append(b"".join((after, text[y:], before, text[:x], middle, text[x:y])))
                    else:
                        forms.append("psm")
                        texts.append(b"".join((before, text[:x], after, text[y:], middle, text[x:y])))
                plain = np.array(forms) == "plain"
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(count), pa.array(forms), pa.array(cuts[0], mask=plain),
                     pa.array(cuts[1] - cuts[0], mask=plain), pa.array(texts, pa.binary())],
                    ["id", "n", "form", "prefix", "middle", "text"])

    return run


def fill_in_middle(documents: DataFrame, unit: str = "character", percent: int = 90, suffix_first: int = 20, seed: int = 1,
                   marks: tuple[str, str, str] = MARKS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Turn texts into fill-in-the-middle examples.

    ``percent`` of the texts are cut at two random places, between characters (code points)
    or words as ``unit`` says. The marks stand before the prefix, suffix and middle: form
    ``psm`` reads prefix, suffix, middle, and ``spm``, which ``suffix_first`` percent of the
    cut texts take, reads suffix, prefix, middle. Draws depend on ``seed`` and the id only.

    Returns the id as long, ``n`` units, ``form``, ``prefix_units``, ``middle_units`` and the
    new ``text``. :func:`restored` gives the old text back.

    Defined cases: a null text counts as empty; texts that hold no unit or any of the marks
    stay ``plain`` and unchanged, with null units; a null id is drawn like an empty one;
    repeated rows give equal results; an empty table gives an empty result. Other columns
    of the input are ignored. Marks that could be misread beside some text are refused.
    """
    if unit not in ("character", "word"):
        raise ValueError(f"unit must be 'character' or 'word', not {unit!r}")
    pairs = [(m, other) for i, m in enumerate(marks) for j, other in enumerate(marks) if i != j]
    if not all(marks) or any(m.startswith(other) for m, other in pairs) or any(m[0] in other[1:] for m in marks for other in marks):
        raise ValueError("no mark may begin with another one or hold a first character of a mark further on")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    rows = documents.select(F.col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("text"), *draws)
    out = map_arrow(rows, _cut(unit, marks, percent, suffix_first),
                    "id long, n long, form string, prefix long, middle long, text binary")
    return out.select(F.col("id").alias(id_column), "n", "form", F.col("prefix").alias("prefix_units"),
                      F.col("middle").alias("middle_units"), F.col("text").cast("string").alias(text_column))


def restored(text: str | Column, form: str | Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of an example."""
    text, form = (F.col(x) if isinstance(x, str) else x for x in (text, form))
    before, after, middle = marks

    def part(mark: str, following: str) -> Column:
        return F.substring_index(F.substring_index(text, mark, -1), following, 1)

    last = F.substring_index(text, middle, -1)
    return (F.when(form == "psm", F.concat(part(before, after), last, part(after, middle)))
            .when(form == "spm", F.concat(part(before, middle), last, part(after, before))).otherwise(text))
