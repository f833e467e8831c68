"""Tests for upload and bulk file ingestion. All data is synthetic, with deliberately malformed values."""

import gzip
import json
import os
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sensorloom.queries.export import NOW, RUN_ONCE_SCHEDULE
from sensorloom.sources.bulk_files import read_bulk_folder, list_unsupported_files
from sensorloom.sources.parquet import ParquetSource
from sensorloom.sources.uploads import Uploads
from sensorloom.streaming.uploads import (
    BULK_PUBLISH_JOB,
    CSV_LOAD_JOB,
    start_bulk_publish,
    start_csv_load,
)
from sensorloom.tables import BULK_MESSAGES, REFUSED_FILES, REFUSED_LINES
from tests.support import T0, dicts, session_settings, stop_at_commit, sorted_tuples


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "uploads").mkdir()
    return tmp_path / "uploads"


def write(folder, name, *lines, ending="\n"):
    (folder / name).write_bytes("".join(line + ending for line in lines).encode())


def test_csv_load_parses_each_file_with_its_own_header(
    spark, warehouse, topics, folder
):
    header = "status,temperature,device_id,temperature,signal_strength"
    lines = [
        '"a, ""b""",x,d1, 1e1 ,-5,surplus',
        "",
        ",,d2 ",
        "only status",
        header,
        "ok,,d3,72F",
        "ok,,d4,1,-5.0",
    ]
    write(folder, "a + b%20.txt", header, *lines)
    write(
        folder, "windows.CSV", "\ufeffdevice_id,timestamp", "d5,", "d5,", ending="\r\n"
    )
    write(folder, "nameless.csv", "Device_Id,temperature", "d6,1")
    start_csv_load(
        Uploads(folder), topics, warehouse, RUN_ONCE_SCHEDULE
    ).awaitTermination()

    records = dicts(topics.read(spark), "seq")
    fields = (
        "source_file",
        "device_id",
        "timestamp",
        "temperature",
        "signal_strength",
        "status",
    )
    assert [
        tuple(map(json.loads(record["value"]).get, fields)) for record in records
    ] == [
        ("a + b%20.txt", "d1", NOW.isoformat(), 10.0, -5, 'a, "b"'),
        ("a + b%20.txt", "d2 ", NOW.isoformat(), None, None, ""),
        ("a + b%20.txt", None, NOW.isoformat(), None, None, "only status"),
        *[("windows.CSV", "d5", "", None, None, "normal")] * 2,
    ]
    assert [record["key"] for record in records] == ["d1", "d2 ", None, "d5", "d5"]
    assert sorted_tuples(warehouse.read(REFUSED_LINES), "line_no", "line_text") == list(
        enumerate(lines[4:], start=6)
    )
    assert sorted_tuples(warehouse.read(REFUSED_FILES), "file_name", "line_count") == [
        ("nameless.csv", 1)
    ]
    assert warehouse.progress(CSV_LOAD_JOB) == {
        "failed": 4,
        "lines_read": 13,
        "published": 5,
        "refused_files": 1,
    }


def test_bulk_publish_infers_id_and_timestamp_columns(
    spark, warehouse, folder, tmp_path
):
    write(
        folder,
        "a.csv",
        "id,sensor_id,Updated,timestamp,v,v",
        "1,s1,soon,later,2, 3 ",
        "2,,,,NaN",
    )
    write(folder, "b.CSV", "ts,flow", "5,open,surplus", "5,open,surplus")
    write(folder, "c.csv", 'device_id,Date,stamp,"[""]"', "d,x,y,-1e999")
    write(folder, "d.xlsx", "device_id", "d")
    landing_dir = str(tmp_path / "landing")
    start_bulk_publish(
        Uploads(folder), landing_dir, warehouse, "stamp", RUN_ONCE_SCHEDULE
    ).awaitTermination()

    messages = dicts(
        ParquetSource(landing_dir).read(spark, BULK_MESSAGES), "message_seq"
    )
    generated_id = messages[2]["topic"].removeprefix("iot/sensors/")
    assert int(generated_id.removeprefix("device_")) in range(10_000)
    assert [json.loads(message["payload"]) for message in messages] == [
        {
            "device_id": "s1",
            "timestamp": "soon",
            "id": 1,
            "sensor_id": "s1",
            "Updated": "soon",
            "v": 3,
        },
        {"device_id": "unknown", "timestamp": None, "id": 2, "v": "NaN"},
        *[
            {
                "device_id": generated_id,
                "timestamp": NOW.isoformat(),
                "ts": 5,
                "flow": "open",
            }
        ]
        * 2,
        {
            "device_id": "d",
            "timestamp": "y",
            "Date": "x",
            "stamp": "y",
            '["]': float("-inf"),
        },
    ]
    assert sorted_tuples(warehouse.read(REFUSED_FILES), "file_name", "reason") == [
        ("d.xlsx", "unsupported_suffix")
    ]
    assert (
        warehouse.progress(BULK_PUBLISH_JOB).items()
        >= {"published": 5, "failed": 1}.items()
    )


def test_split_files_are_published_exactly_once_across_restarts_regardless_of_mtime(
    spark, warehouse, folder, tmp_path
):
    landing_dir = str(tmp_path / "landing")

    def publish():
        start_bulk_publish(
            Uploads(folder, files_per_batch=1), landing_dir, warehouse
        ).awaitTermination()

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for file_index, after_commit in enumerate((False, True)):
            write(
                folder,
                f"{file_index}.csv",
                "id",
                *map(str, range(1000 * file_index, 1000 * file_index + 1000)),
            )
            if file_index:
                os.utime(folder / f"{file_index}.csv", (1, 1))
            with stop_at_commit(after=after_commit), pytest.raises(
                StreamingQueryException
            ):
                publish()
        publish()
    seq_id_pairs = sorted_tuples(
        ParquetSource(landing_dir).read(spark, BULK_MESSAGES), "message_seq", "id_cell"
    )
    assert (
        list(dict(seq_id_pairs).values())
        == [id_cell for _, id_cell in seq_id_pairs]
        == list(map(str, range(2000)))
    )


def test_parquet_files_with_different_schemas_are_published_exactly_once_across_restarts(
    spark, warehouse, folder, tmp_path
):
    landing_dir = str(tmp_path / "landing")

    def publish():
        start_bulk_publish(
            Uploads(folder, files_per_batch=2),
            landing_dir,
            warehouse,
            schedule=RUN_ONCE_SCHEDULE,
        ).awaitTermination()

    pq.write_table(
        pa.table({"device": [7, 7], "read.time": [T0, T0], "v": [None, 2**60]}),
        folder / "one [1].PQ",
    )
    (folder / "two.csv.gz").write_bytes(gzip.compress(b"device,date\nb,1\n"))
    with stop_at_commit(), pytest.raises(StreamingQueryException):
        publish()
    utc_timestamp = T0.replace(microsecond=500, tzinfo=UTC)
    pq.write_table(
        pa.table({"device_id": ["c"], "timestamp": [utc_timestamp], "v": [""]}),
        folder / "_three.parquet",
    )
    write(folder, "broken.parquet", "not what its name says")
    with stop_at_commit(after=True), pytest.raises(StreamingQueryException):
        publish()
    for _ in range(2):
        publish()

    messages = dicts(
        ParquetSource(landing_dir).read(spark, BULK_MESSAGES),
        "source_file",
        "message_seq",
    )
    timestamp_str = "2024-01-30 12:00:00"
    base_payload = {
        "device_id": "7",
        "timestamp": timestamp_str,
        "device": 7,
        "read.time": timestamp_str,
    }
    assert [
        (message["source_file"], json.loads(message["payload"])) for message in messages
    ] == [
        (
            "_three.parquet",
            {"device_id": "c", "timestamp": f"{timestamp_str}.000500", "v": ""},
        ),
        ("one [1].PQ", base_payload),
        ("one [1].PQ", {**base_payload, "v": 2**60}),
        ("two.csv.gz", {"device_id": "b", "timestamp": "1", "device": "b", "date": 1}),
    ]
    assert (
        len({message["message_seq"] for message in messages})
        == warehouse.progress(BULK_PUBLISH_JOB)["published"]
        == 4
    )
    assert sorted_tuples(warehouse.read(REFUSED_FILES), "file_name", "reason") == [
        ("broken.parquet", "not_parquet")
    ]


def test_hidden_files_are_loaded_or_reported(spark, warehouse, topics, folder):
    (folder / "_late").mkdir()
    for name in ("_c.csv", ".d.csv", "_late/e.csv", "_SUCCESS", "._c.csv._COPYING_"):
        write(folder, name, "device_id", name)
    write(folder, "_notes.txt", "remarks", "none")
    for _ in range(2):
        start_csv_load(
            Uploads(folder), topics, warehouse, RUN_ONCE_SCHEDULE
        ).awaitTermination()
    expected = [(".d.csv",), ("_c.csv",), ("_late/e.csv",)]
    assert (
        sorted_tuples(topics.read(spark), "key")
        == sorted_tuples(read_bulk_folder(spark, folder), "device_id")
        == expected
    )
    assert sorted_tuples(warehouse.read(REFUSED_FILES), "file_name") == [
        ("_notes.txt",)
    ]
    assert sorted_tuples(list_unsupported_files(spark, folder), "path") == [
        (f"file:{folder}/_notes.txt",)
    ]


def test_all_null_column_does_not_affect_type_inference(spark, folder):
    write(folder, "a.csv", "id,temperature,note", "1,,")
    write(folder, "b.csv", "temperature,id", "1.5,2")
    assert sorted_tuples(
        read_bulk_folder(spark, folder), "id", "temperature", "note"
    ) == [(1, None, None), (2, 1.5, None)]


def test_bulk_read_detects_format_from_suffix_and_infers_csv_types(spark, folder):
    write(
        folder,
        "one [1].CSV",
        "id,code,seen,value",
        '1,007,2024-01-30T12:00:00.000001Z," a ""b"" "',
    )
    write(folder, "two.csv", "value,id,weight", '"",2,1.5')
    (folder / "three.Csv.gz").write_bytes(gzip.compress(b"id,value\n3,9\n"))
    pq.write_table(pa.table({"id": [2**40], "value": [""]}), folder / "four.PQ")
    pq.write_table(pa.table({"id": [5], "value": ["é"]}), folder / "five.parquet")
    write(folder, "six.csv.txt", "id", "6")

    df = read_bulk_folder(spark, folder, text_columns=["code"])
    assert (
        dict(df.dtypes).items()
        >= {"id": "bigint", "seen": "timestamp_ntz", "weight": "double"}.items()
    )
    assert sorted_tuples(df, "id", "file_format", "code", "seen", "value") == [
        (1, "csv", "007", datetime(2024, 1, 30, 12, 0, 0, 1), ' a "b" '),
        (2, "csv", None, None, None),
        (3, "csv.gz", None, None, "9"),
        (5, "parquet", None, None, "é"),
        (2**40, "pq", None, None, None),
    ]
    assert [
        path.rpartition("/")[2]
        for (path,) in sorted_tuples(list_unsupported_files(spark, folder), "path")
    ] == ["six.csv.txt"]


def test_gzip_is_decompressed_regardless_of_suffix_case(spark, folder):
    (folder / "LOUD.CSV.GZ").write_bytes(gzip.compress(b'id,value\n1,"a,b"\n2,\n'))
    assert sorted_tuples(
        read_bulk_folder(spark, folder), "id", "value", "file_format"
    ) == [
        (1, "a,b", "csv.gz"),
        (2, None, "csv.gz"),
    ]
