"""Telemetry files in archives, as a batch and as a stream. All files are made up, some of
them deliberately damaged."""

import io
import os
import zipfile

from pyspark.sql import functions as F

from emberlake.sources import archives
from emberlake.streaming import ingest


def packed(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(name.replace("__", "/") + ".csv", text)
    return out.getvalue()


def test_a_malformed_line_costs_only_itself():
    raw = b'a,b\r\n1,"x, ""y"""\r\n\r\n1,2,3\r\nshort\r\n4,"open\r\n5,6\r\n7,"two\r\nlines"\r\n\xff,9\r\n,8'
    assert list(archives.csv_lines(raw)) == [
        ({"a": "1", "b": 'x, "y"'}, '1,"x, ""y"""'), (None, "1,2,3"), (None, "short"), (None, '4,"open'),
        ({"a": "5", "b": "6"}, "5,6"), ({"a": "7", "b": "two\r\nlines"}, '7,"two\r\nlines"'), (None, "�,9"),
        ({"a": "", "b": "8"}, ",8")]
    assert list(archives.csv_lines(b"")) == list(archives.csv_lines(b"a,b\n")) == []


def test_a_surplus_field_moves_no_value(spark):
    text = "metric,device_id,ts,value\nheat,d1,60,1.5,extra\nheat,d2,60,2.5\n"
    rows = spark.createDataFrame([("p.zip", packed(x_metrics=text))], "path string, content binary")
    found = {r.status: (r.device_id, r.metric, r.value, r.error) for r in archives.zip_extract(rows).collect()}
    assert found == {"ok": ("d2", "heat", 2.5, None), "malformed_line": (None, None, None, "heat,d1,60,1.5,extra")}


def test_stream_grows_columns_and_survives_restarts(spark, tmp_path):
    landing, bronze, checkpoint = (str(tmp_path / x) for x in ("landing", "bronze", "checkpoint"))
    os.mkdir(landing)

    def land(name, content):
        (tmp_path / "landing" / name).write_bytes(content)

    def run():
        ingest.telemetry_stream(ingest.archive_stream(spark, landing), bronze, checkpoint)
        lines = ingest.read_telemetry(spark, bronze)
        return lines.columns, sorted(tuple(r)[:5] for r in lines.select("device_id", "metric", "value", "ts", "partition_name").collect())

    land("1.zip", packed(in__day1_metrics="device_id,metric,value,ts\nd1,heat,,1\nd1,heat,,1\n", other="device_id\nno\n"))
    columns, rows = run()
    assert rows == [("d1", "heat", None, "1", "day1")] * 2
    land("2.zip", packed(day2_metrics="ts,value,batch,Rack,metric,device_id\n2,07,b,r9,heat,d2\n1,2\n"))
    land("3.zip", b"not an archive")
    wider, rows = run()
    assert rows == [("d1", "heat", None, "1", "day1")] * 2 + [("d2", "heat", "07", "2", "day2")]
    assert [c for c in wider if c not in columns] == ["batch_field", "rack"]
    assert run() == (wider, rows)
    racks = ingest.read_telemetry(spark, bronze).groupBy("rack", "batch_field").count().collect()
    assert {tuple(r) for r in racks} == {(None, None, 2), ("r9", "b", 1)}
    aside = ingest.read_set_aside(spark, bronze).select("status", F.substring_index("source_file", "/", -1)).collect()
    assert sorted(map(tuple, aside)) == [("malformed_line", "day2_metrics.csv"), ("unreadable", "3.zip")]
