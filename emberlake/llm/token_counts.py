"""Token counts of whole texts, also of huge ones, with bounded memory.

A huge text is encoded in overlapping chunks. Two neighbouring chunks are spliced at a
place in their overlap where both have a token boundary and which is proven stable: a
single space between two ASCII letters. The split pattern of byte-level vocabularies
always starts a new piece there, whatever stands before, so both encodings agree with that
of the whole text. Without such a place the overlap is widened, up to the whole text.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.frames import map_arrow, slices, text_bytes

CHUNK_BYTES = 1 << 16
OVERLAP_BYTES = 1 << 10
_STABLE = re.compile(rb"(?<=[A-Za-z])(?= [A-Za-z])")
# Equal to the pattern of byte-level vocabularies, written without backtracking.
_PIECES = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s""")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes with a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

    def __init__(self, file: bytes):
        import tiktoken

        spec = json.loads(file)
        split = spec["pre_tokenizer"] or {}
        if (spec["model"]["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel"
                or split.get("add_prefix_space") or not split.get("use_regex", True)):
            raise ValueError("only byte-level BPE vocabularies without a normalizer or prefix space are supported")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in k): v for k, v in spec["model"]["vocab"].items() if k not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)

    def ends(self, data: bytes) -> np.ndarray:
        """End of every token, in bytes."""
        tokens = self.encoding.encode(data.decode("utf-8"), allowed_special="all")
        return np.cumsum([len(x) for x in self.encoding.decode_tokens_bytes(tokens)], dtype=np.int64)

    def count(self, data: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> int:
        if len(data) <= chunk + overlap:
            return len(self.encoding.encode(data.decode("utf-8"), allowed_special="all"))
        total, start, width = 0, 0, chunk
        ends = None
        while True:
            stop = _character_start(data, start + width)
            ends = self.ends(data[start:stop]) + start
            if stop == len(data):
                return total + len(ends)
            at, back = None, overlap
            while at is None and back < stop - start:
                at = self._splice(data, ends, _character_start(data, stop - back), stop, overlap)
                back *= 4
            if at is None:
                width *= 4
                continue
            total += int(np.searchsorted(ends, at, side="right"))
            start, width = at, chunk

    def _splice(self, data, ends, low, stop, overlap) -> int | None:
        """A stable boundary that the chunk and the one that follows from ``low`` share."""
        following = self.ends(data[low: _character_start(data, stop + overlap)]) + low
        for m in _STABLE.finditer(data, low + 1, stop - min(64, stop - low)):
            both = [x[min(np.searchsorted(x, m.start()), len(x) - 1)] == m.start() for x in (ends, following)]
            if all(both):
                return m.start()
        return None


def _character_start(data: bytes, at: int) -> int:
    at = min(at, len(data))
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def count_tokens(documents: DataFrame, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every text under a byte-level BPE vocabulary file (``tokenizers`` JSON).

    ``vocabulary`` is a file path on the driver and defaults to ``byte_bpe_50k.json`` in
    the folder that ``TOKENIZER_DIR`` names; its content travels with the tasks. Strings of
    special tokens inside a text count as those tokens, as the library reads them.

    Returns ``(doc_id, n_bytes, n_tokens, over_limit)``, one row per input row. Null and
    empty texts have no tokens. Other columns are ignored.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        file = f.read()

    def run(batches):
        encoder = Encoder(file)
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = [x.as_buffer().to_pybytes() for x in batch.column("text")]
                counts = pa.array([encoder.count(x) for x in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(x) for x in texts], pa.int64()), counts],
                                                 ["doc_id", "n_bytes", "n_tokens"])

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes("text").alias("text"))
    return map_arrow(docs, run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
