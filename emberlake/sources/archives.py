"""Zip archives as landed (one row per file, as a binary-file listing gives them).

Archives are opened on the executors with ``mapInPandas``: each archive is read from
its own row, so memory per task is bounded by the archive size, not by the table.
Unreadable archives are not dropped silently: every function returns a ``status``
column, and callers split accepted rows from rejects.
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.session import ship_library

OK = "ok"
UNREADABLE = "unreadable"
NO_MEMBER = "no_matching_member"
MALFORMED = "malformed_line"
ROWS_HELD = 10_000  # lines in a worker's memory, however many archives a batch has
# RuntimeError covers encrypted members and unknown compression.
DAMAGE = (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, KeyError, RuntimeError)

MANIFEST_SCHEMA = (
    "archive_path string, member_name string, member_size bigint, archive_modified timestamp_ntz, "
    "status string, error string"
)


def _manifest_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, mtime, content in zip(pdf["path"], pdf["modification_time"], pdf["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    infos = zf.infolist()
            except (zipfile.BadZipFile, OSError, ValueError, EOFError) as exc:
                out.append((path, None, None, mtime, UNREADABLE, str(exc)))
                continue
            for info in infos:
                out.append((path, info.filename, int(info.file_size), mtime, OK, None))
        yield pd.DataFrame(
            out, columns=["archive_path", "member_name", "member_size", "archive_modified", "status", "error"]
        )


def zip_manifest(listing: DataFrame) -> DataFrame:
    """One row per member of every archive, or one reject row per unreadable archive."""
    ship_library(listing.sparkSession)
    return listing.select("path", "modification_time", "content").mapInPandas(_manifest_batches, MANIFEST_SCHEMA)


def _is_text(decoded: str) -> bool:
    """Whether decoding met no byte outside UTF-8."""
    try:
        return decoded.isascii() or bool(decoded.encode())
    except UnicodeEncodeError:
        return False


def csv_lines(raw: bytes) -> Iterator[tuple[dict[str, str] | None, str]]:
    """The data lines of a CSV file with a header: ``(fields by header name, line)``.

    A line with more or fewer fields than the header, or with bytes that are not UTF-8, gives
    None instead of fields. It costs no other line: after an unclosed quote, reading goes on
    with the next line. Blank lines are skipped."""
    csv.field_size_limit(2**31 - 1)
    decoded = raw.decode("utf-8-sig", "surrogateescape")
    lines, all_text = list(io.StringIO(decoded, newline="")), _is_text(decoded)
    header, at = None, 0

    def text(first: int, end: int) -> str:
        return "".join(lines[first:end]).rstrip("\r\n").encode("utf-8", "surrogateescape").decode("utf-8", "replace")

    while at < len(lines):
        start = at
        reader = csv.reader((lines[i] for i in range(start, len(lines))), strict=True)
        while at < len(lines):
            try:
                fields = next(reader)
            except csv.Error:
                fields = None
            end = start + reader.line_num
            whole = fields is not None and (all_text or _is_text("".join(lines[at:end])))
            if header is None and fields:
                header = fields
            elif fields and whole and len(fields) == len(header):
                yield dict(zip(header, fields)), text(at, end)
            elif fields != []:
                yield None, text(at, at + 1)
                at += 1
                if at != end or fields is None:
                    break
            at = end


CSV_FIELDS = ["device_id", "metric", "value", "ts", "firmware"]
EXTRACT_SCHEMA = (
    "archive_path string, member_name string, device_id string, metric string, value string, ts string, "
    "firmware string, status string, error string"
)


def _extract_batches(member: str):
    cols = [c.split(" ")[0] for c in EXTRACT_SCHEMA.split(", ")]

    def reject(path: str, status: str, error: str | None) -> dict:
        row = dict.fromkeys(cols)
        row.update({"archive_path": path, "status": status, "error": error})
        return row

    def table(records: list[dict]) -> pd.DataFrame:
        return pd.DataFrame.from_records(records, columns=cols).astype(object)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            records: list[dict] = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as zf:
                        names = [i.filename for i in zf.infolist()]
                        hit = next((n for n in names if member in n), None)
                        raw = zf.read(hit) if hit is not None else None
                    if raw is None:
                        records.append(reject(path, NO_MEMBER, None))
                        continue
                except DAMAGE as exc:
                    records.append(reject(path, UNREADABLE, str(exc)))
                    continue
                if not raw.strip():
                    records.append(reject(path, UNREADABLE, "the member is empty"))
                for fields, line in csv_lines(raw):
                    rec = reject(path, OK, None) if fields else reject(path, MALFORMED, line)
                    rec.update({f: v for f, v in (fields or {}).items() if f in CSV_FIELDS})
                    records.append(rec | {"member_name": hit})
                    if len(records) >= ROWS_HELD:
                        yield table(records)
                        records = []
            yield table(records)

    return run


def zip_extract(listing: DataFrame, member: str = "_metrics.csv") -> DataFrame:
    """Rows of the first member (archive order) whose name contains ``member``, read as
    CSV with a header and bound by column name; typed in Spark afterwards.

    ``value`` is a double (an empty or non-numeric field gives NULL), ``ts`` is seconds
    since the epoch as a timestamp, ``firmware`` is NULL when the header lacks it, and
    empty text fields are NULL.
    Archives that are unreadable or lack the member yield one reject row each, and so does
    every malformed line.
    """
    ship_library(listing.sparkSession)
    raw = listing.select("path", "content").mapInPandas(_extract_batches(member), EXTRACT_SCHEMA)
    def text(c: str):
        # Empty CSV fields read as NULL, as CSV readers do.
        return F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c)

    seconds = F.col("ts").try_cast("bigint")
    return raw.select(
        "archive_path", "member_name", text("device_id"), text("metric"),
        F.when(F.col("value") == "", F.lit(None)).otherwise(F.col("value").try_cast("double")).alias("value"),
        F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"),
        text("firmware"),
        "status", "error",
    )


LINES_SCHEMA = "source_file string, fields map<string,string>, status string, line string"


def _member_batches(suffix: str):
    def lines_of(path: str, content: bytes) -> Iterator[tuple]:
        try:
            with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
                for name in (i.filename for i in archive.infolist() if i.filename.endswith(suffix)):
                    try:
                        raw = archive.read(name)
                    except DAMAGE as damage:
                        yield f"{path}/{name}", None, UNREADABLE, str(damage)
                        continue
                    for fields, line in csv_lines(raw):
                        yield f"{path}/{name}", fields and list(fields.items()), OK if fields else MALFORMED, None if fields else line
        except DAMAGE as damage:
            yield path, None, UNREADABLE, str(damage)

    types = [pa.string(), pa.map_(pa.string(), pa.string()), pa.string(), pa.string()]

    def batch_of(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), types)], ["source_file", "fields", "status", "line"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for path, content in zip(batch.column("path"), batch.column("content")):
                for row in lines_of(path.as_py(), content.as_py()):
                    held.append(row)
                    if len(held) == ROWS_HELD:
                        yield batch_of(held)
                        held = []
            if held:
                yield batch_of(held)

    return run


def member_lines(archives: DataFrame, suffix: str = "_metrics.csv") -> DataFrame:
    """Every data line of all CSV members whose name ends in ``suffix``, with its fields by
    header name. Malformed lines and unreadable archives or members have a ``status`` other
    than ``ok``, and the line or the reason in ``line``. Works on streams as well."""
    ship_library(archives.sparkSession)
    return archives.select("path", "content").mapInArrow(_member_batches(suffix), LINES_SCHEMA)


def list_files(spark, root: str, modified_after: str | None = None, glob: str | None = None) -> DataFrame:
    """Path, modification time and length of files below ``root`` (contents are not read)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", "modificationTime", "length")
