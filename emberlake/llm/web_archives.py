"""Web archives (WARC) with a shared Zstandard dictionary.

Each file begins with a skippable frame that holds a dictionary trained on its own first
records; every record follows as a frame of its own, so single records can be read. Pages
with equal content are stored once, and the others refer to that record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.frames import map_arrow, text_bytes
from emberlake.session import materialize, new_work_dir

SKIPPABLE = 0x184D2A5D
TRAINING_BYTES = 2 << 20
FILE_BYTES = 64 << 20
DEALS = 16


def payload_digest(data: bytes) -> str:
    """Base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id, url, payload: bytes, digest: str, original, date: str) -> bytes:
    """One WARC record; ``original`` is the page a revisit refers to, or None."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if original is None else b"")
    clean = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
             f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {clean}')}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {clean}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    lines += [] if page_id is None else [f"Page-ID: {page_id}"]
    lines += [] if original is None else [f"Page-Refers-To: {original}",
                                          "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of a record, with digest and size of its full payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name]) if name in fields else None
    return {"page_id": number("Page-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": size, "payload_digest": digest,
            "record_type": kind, "refers_to": number("Page-Refers-To"), "payload": payload}


def _write_file(store, path: str, records: list[bytes], more) -> None:
    """Dictionary frame, then ``records`` (which train it) and all of ``more``."""
    import zstandard

    try:
        trained = zstandard.train_dictionary(1 << 16, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:  # too few records to learn from
        trained = b""
    shared = zstandard.ZstdCompressionDict(trained, dict_type=zstandard.DICT_TYPE_FULLDICT) if trained else None
    pack = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
    with store.open_output_stream(path) as out:
        out.write(struct.pack("<II", SKIPPABLE, len(trained)) + trained)
        for some in (records, more):
            for x in some:
                out.write(pack.compress(x))


def read_file(source) -> "iter":
    """All records of one archive, read as a stream."""
    import zstandard

    _, size = struct.unpack("<II", source.read(8))
    trained = source.read(size)
    shared = zstandard.ZstdCompressionDict(trained, dict_type=zstandard.DICT_TYPE_FULLDICT) if trained else None
    opened, left = zstandard.ZstdDecompressor(dict_data=shared), b""
    frame, parts = opened.decompressobj(), []
    while left or (left := source.read(1 << 20)):
        parts.append(frame.decompress(left))
        left = frame.unused_data if frame.eof else b""
        if frame.eof:
            yield b"".join(parts)
            frame, parts = opened.decompressobj(), []
    if parts:
        raise ValueError("the archive ends inside a record")


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives below ``folder``; returns their paths.

    Of pages with equal content of ``least_bytes`` or more, the one with the largest
    ``page_id`` is stored and the others become revisits of it. ``folder`` is any URI that
    all executors reach. A task that is run again writes new files; only those of the
    attempt that succeeded are returned.

    Defined cases: null html is an empty payload; a null ``page_id`` is stored without one
    and is never referred to while another exists; repeated rows of the largest id are all
    responses; a null url is an empty one. Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        text_bytes("html").alias("payload")).withColumn("sha", F.sha1("payload"))
    groups = rows.groupBy("sha").agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
    # Content that very many pages share is dealt over several tasks.
    shared = groups.where("pages > 1").select("sha", "original", F.explode(F.array(*map(F.lit, range(DEALS)))).alias("deal"))
    dealt = rows.withColumn("deal", F.pmod(F.xxhash64("page_id", "url"), F.lit(DEALS)).cast("int"))
    revisit = (F.length("payload") >= least_bytes) & (F.coalesce("page_id", F.lit(-2**63)) != F.col("original"))
    ready = dealt.join(shared, ["sha", "deal"], "left").select(
        "page_id", "url", "payload", F.when(revisit, F.col("original")).alias("original"))

    def run(batches):
        store, base = pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(base, recursive=True)

        def records():
            for batch in batches:
                for page, url, payload, original in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "original"))):
                    payload = payload.as_py()
                    yield record(page.as_py(), url.as_py(), payload, payload_digest(payload), original.as_py(), date)

        stream, first = records(), next
        while True:
            head, size = [], 0
            while size < TRAINING_BYTES and (x := first(stream, None)) is not None:
                head.append(x)
                size += len(x)
            if not head:
                return

            def rest(size=size):
                while size < FILE_BYTES and (x := first(stream, None)) is not None:
                    size += len(x)
                    yield x

            name = f"{uuid.uuid4().hex}.warc.zst"
            _write_file(store, f"{base}/{name}", head, rest())
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

    return map_arrow(ready, run, "path string")


def read_archives(paths: DataFrame, payloads: bool = False) -> DataFrame:
    """Records of the archives named in ``paths``; checks each stored payload's digest."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * payloads
    types = dict(page_id=pa.int64(), url=pa.string(), payload_bytes=pa.int64(), payload_digest=pa.string(),
                 record_type=pa.string(), refers_to=pa.int64(), payload=pa.binary())
    schema = pa.schema([(n, types[n]) for n in names])

    def run(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
                held = []
                with store.open_input_stream(name) as source:
                    for x in read_file(source):
                        found = parse_record(x)
                        held.append({n: found[n] for n in names})
                        if len(held) == 500:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    ddl = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return map_arrow(paths, run, ddl + ", payload binary" * payloads)


def archive_pages(spark: SparkSession, pages: DataFrame, **settings) -> DataFrame:
    """Write pages to new archives in the shared work folder and read them back."""
    paths = materialize(write_archives(pages, new_work_dir(spark, "web_archives"), **settings), "web_archive_paths")
    return read_archives(paths.repartition(max(1, paths.count())))
