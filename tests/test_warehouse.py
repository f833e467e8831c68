from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, current_timestamp, lit

from sensorloom import scratch
from sensorloom.operators.keyed import upsert, with_surrogate_ids
from sensorloom.sources.layout import (
    MAX_SPARSE_DAYS,
    DayRange,
    count_rows_per_partition,
)
from sensorloom.sources.topics import (
    FolderTopics,
    KafkaTopics,
    from_kafka_rows,
    open_topics,
    to_kafka_rows,
)
from sensorloom.sources.warehouse import ConcurrentModificationError, Warehouse
from sensorloom.tables import EVENT_LEDGER, LOG_SUMMARY, TOPIC_RECORDS, Table
from tests.support import (
    T0,
    Stopped,
    make_arrow_table,
    dicts,
    frame,
    write_landing_file,
    stop_at_commit,
    append_rows,
    sorted_tuples,
)

DATE_PARTITIONED_TABLE = Table(
    "dated", {"id": "int", "on_date": "date"}, dated_by="on_date", stray_dates=True
)
UNPARTITIONED_TABLE = Table("plain", {"id": "int"})
THREE_DAY_ROWS = [{"id": day, "on_date": date(2024, 1, day)} for day in (1, 2, 3)]


def ids(df):
    return [row_id for (row_id,) in sorted_tuples(df, "id")]


def test_failure_before_commit_leaves_tables_unchanged(spark, warehouse):
    append_rows(warehouse, DATE_PARTITIONED_TABLE, THREE_DAY_ROWS)
    with stop_at_commit(), pytest.raises(
        Stopped
    ), warehouse.transaction() as transaction:
        transaction.append(UNPARTITIONED_TABLE, spark.range(3))
        transaction.rewrite(DATE_PARTITIONED_TABLE, lambda df: df.limit(0))
        transaction.count("job", {"rows": 3})
    assert (
        ids(warehouse.read(DATE_PARTITIONED_TABLE)),
        ids(warehouse.read(UNPARTITIONED_TABLE)),
        warehouse.progress("job"),
    ) == ([1, 2, 3], [], {})


def test_rewrite_replaces_only_target_partitions_and_can_empty_them(warehouse):
    append_rows(warehouse, DATE_PARTITIONED_TABLE, [*THREE_DAY_ROWS, {"id": 4}])
    files_before = set(warehouse.read(DATE_PARTITIONED_TABLE).inputFiles())
    with warehouse.transaction() as transaction:
        transaction.rewrite(
            DATE_PARTITIONED_TABLE, lambda df: df.filter("id != 2"), {"2024-01-02"}
        )
    assert ids(warehouse.read(DATE_PARTITIONED_TABLE)) == [1, 3, 4]
    # The null-date row is in the catch-all partition, which is read and rewritten along with any date partition.
    assert ids(
        warehouse.read(
            DATE_PARTITIONED_TABLE, DayRange(date(2024, 1, 2), date(2024, 1, 3))
        )
    ) == [3, 4]
    replaced_partitions = sorted(
        file.split("/")[-3]
        for file in files_before
        - set(warehouse.read(DATE_PARTITIONED_TABLE).inputFiles())
    )
    assert (
        replaced_partitions
        == list(warehouse.work_area.names("*/replaced/dated/*"))
        == ["part=2024-01-02", "part=other"]
    )


def test_next_reader_completes_transaction_interrupted_after_commit_marker(
    spark, warehouse
):
    append_rows(warehouse, DATE_PARTITIONED_TABLE, THREE_DAY_ROWS)
    with stop_at_commit(after=True), pytest.raises(
        Stopped
    ), warehouse.transaction() as transaction:
        transaction.append(UNPARTITIONED_TABLE, spark.range(2))
        transaction.rewrite(DATE_PARTITIONED_TABLE, lambda df: df.filter("id > 1"))
    assert (
        ids(warehouse.read(DATE_PARTITIONED_TABLE)),
        ids(warehouse.read(UNPARTITIONED_TABLE)),
    ) == ([2, 3], [0, 1])


def test_sparse_dates_share_a_partition_and_remain_queryable(spark, warehouse):
    sparse_rows = [
        {"id": i, "on_date": date(1970, 1, 1) + timedelta(days=i)} for i in range(600)
    ]
    append_rows(warehouse, DATE_PARTITIONED_TABLE, sparse_rows)
    assert (
        len(list((warehouse.root / DATE_PARTITIONED_TABLE.name).names()))
        == MAX_SPARSE_DAYS + 1
    )
    with warehouse.transaction() as transaction:
        partition_counts = count_rows_per_partition(
            frame(spark, DATE_PARTITIONED_TABLE, sparse_rows[:1]),
            DATE_PARTITIONED_TABLE,
        )
        transaction.rewrite(
            DATE_PARTITIONED_TABLE, lambda df: df.filter("id > 0"), partition_counts
        )
    assert ids(warehouse.read(DATE_PARTITIONED_TABLE)) == list(range(1, 600))
    assert 1 in ids(warehouse.read(DATE_PARTITIONED_TABLE, {"1970-01-02"}))


def test_commit_metadata_does_not_grow_with_history(spark, warehouse, tmp_path):
    for i in range(200):
        with warehouse.transaction() as transaction:
            transaction.count("job", {"batches": 1})
            if i % 33 == 1:
                transaction.append(UNPARTITIONED_TABLE, spark.range(1))
    commit_markers = sorted((tmp_path / "warehouse" / "_commits").glob("*/commit.json"))
    assert (
        len(commit_markers) < 70 and commit_markers[-1].read_text().count("plain/") == 1
    )
    assert (warehouse.progress("job"), warehouse.read(UNPARTITIONED_TABLE).count()) == (
        {"batches": 200},
        7,
    )


def test_native_batch_and_streaming_reads_see_only_committed_rows(
    spark, warehouse, tmp_path
):
    table_dir = str(tmp_path / "warehouse" / DATE_PARTITIONED_TABLE.name)
    sink_dir = str(tmp_path / "copy")
    for _ in range(2):
        append_rows(warehouse, DATE_PARTITIONED_TABLE, THREE_DAY_ROWS)
        with stop_at_commit(), pytest.raises(Stopped):
            append_rows(warehouse, DATE_PARTITIONED_TABLE, THREE_DAY_ROWS)
        stream_writer = (
            spark.readStream.schema(DATE_PARTITIONED_TABLE.schema)
            .parquet(table_dir, recursiveFileLookup=True)
            .writeStream
        )
        stream_writer.trigger(availableNow=True).start(
            sink_dir, checkpointLocation=f"{sink_dir}-progress"
        ).awaitTermination()
    assert (
        ids(spark.read.parquet(sink_dir))
        == ids(spark.read.parquet(table_dir))
        == [1, 1, 2, 2, 3, 3]
    )


def test_remove_skips_files_without_matching_rows(spark, warehouse, tmp_path):
    for rows in (THREE_DAY_ROWS[:2], THREE_DAY_ROWS[2:]):
        write_landing_file(
            tmp_path / "ex port%", make_arrow_table(DATE_PARTITIONED_TABLE, rows)
        )
    warehouse.adopt({DATE_PARTITIONED_TABLE: str(tmp_path / "ex port%")})
    append_rows(warehouse, DATE_PARTITIONED_TABLE, THREE_DAY_ROWS)
    files_before = set(warehouse.read(DATE_PARTITIONED_TABLE).inputFiles())
    with warehouse.transaction() as transaction:
        assert (
            transaction.remove(
                DATE_PARTITIONED_TABLE, frame(spark, UNPARTITIONED_TABLE, [{"id": 2}])
            )
            == 2
        )
    assert ids(warehouse.read(DATE_PARTITIONED_TABLE)) == [1, 1, 3, 3]
    assert (
        len(files_before & set(warehouse.read(DATE_PARTITIONED_TABLE).inputFiles()))
        == 3
    )
    assert len(list((tmp_path / "ex port%").iterdir())) == 2


def test_adopted_external_files_are_never_modified(spark, warehouse, tmp_path):
    write_landing_file(
        tmp_path / "export", make_arrow_table(DATE_PARTITIONED_TABLE, THREE_DAY_ROWS)
    )
    warehouse.adopt({DATE_PARTITIONED_TABLE: str(tmp_path / "export")})
    with warehouse.transaction() as transaction:
        transaction.rewrite(
            DATE_PARTITIONED_TABLE, lambda df: df.filter("id != 2"), {"2024-01-02"}
        )
    assert ids(warehouse.read(DATE_PARTITIONED_TABLE)) == [1, 3]
    assert ids(spark.read.parquet(str(tmp_path / "export"))) == [1, 2, 3]
    with pytest.raises(ValueError):
        warehouse.adopt({DATE_PARTITIONED_TABLE: str(tmp_path / "export")})


def test_warehouse_can_be_relocated(spark, tmp_path):
    append_rows(
        Warehouse(spark, tmp_path / "old"), DATE_PARTITIONED_TABLE, THREE_DAY_ROWS
    )
    moved_warehouse = Warehouse(spark, (tmp_path / "old").rename(tmp_path / "new [1]"))
    append_rows(moved_warehouse, DATE_PARTITIONED_TABLE, THREE_DAY_ROWS)
    assert ids(moved_warehouse.read(DATE_PARTITIONED_TABLE)) == [1, 1, 2, 2, 3, 3]


def test_rewrite_preserves_concurrently_appended_rows(warehouse):
    append_rows(warehouse, UNPARTITIONED_TABLE, [{"id": 1}])
    with warehouse.transaction() as transaction:
        transaction.rewrite(
            UNPARTITIONED_TABLE, lambda df: df.withColumn("id", col("id") * 10)
        )
        append_rows(warehouse, UNPARTITIONED_TABLE, [{"id": 2}])
    assert ids(warehouse.read(UNPARTITIONED_TABLE)) == [2, 10]


@pytest.mark.parametrize("stored", [[], [{"id": 1}]])
def test_conflicting_rewrites_fail_the_later_commit(spark, warehouse, stored):
    if stored:
        append_rows(warehouse, UNPARTITIONED_TABLE, stored)
    with pytest.raises(
        ConcurrentModificationError
    ), warehouse.transaction() as outer_transaction:
        outer_transaction.replace(UNPARTITIONED_TABLE, spark.range(5, 6))
        with warehouse.transaction() as inner_transaction:
            inner_transaction.replace(UNPARTITIONED_TABLE, spark.range(7, 8))
    assert ids(warehouse.read(UNPARTITIONED_TABLE)) == [7]


def test_concurrent_commits_do_not_lose_updates(warehouse):
    def increment_counter(counter_name):
        for _ in range(10):
            with warehouse.transaction() as transaction:
                transaction.count("race", {counter_name: 1})

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(increment_counter, "abcd"))
    assert warehouse.progress("race") == dict.fromkeys("abcd", 10)


def test_compaction_preserves_rows_and_reduces_file_count(warehouse):
    for _ in range(2):
        append_rows(warehouse, DATE_PARTITIONED_TABLE, THREE_DAY_ROWS)
    warehouse.compact(DATE_PARTITIONED_TABLE)
    assert ids(warehouse.read(DATE_PARTITIONED_TABLE)) == [1, 1, 2, 2, 3, 3]
    assert len(warehouse.read(DATE_PARTITIONED_TABLE).inputFiles()) == 3


def test_upsert_overwrites_preserves_and_increments_columns(spark):
    schema = "id int, label string, born int, hits int"
    target_df = frame(
        spark, schema, [{"id": n, "label": "old", "hits": 1} for n in (1, 2)]
    ).withColumn("own", lit("x"))
    updates_df = frame(
        spark,
        schema,
        [
            {"id": 2, "born": 5, "hits": 2},
            {"id": 3, "label": "new", "born": 6, "hits": 4},
        ],
    )
    merged_df = upsert(target_df, updates_df, ["id"], keep=["born"], add=["hits"])
    assert sorted_tuples(merged_df, *merged_df.columns) == [
        (1, "old", None, 1, "x"),
        (2, None, None, 3, "x"),
        (3, "new", 6, 4, None),
    ]


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        with_surrogate_ids(
            spark.range(0, 250_000, 1, num_partitions), ["id"], "new", 2**40, 250_000
        )
        for num_partitions in (1, 7)
    )
    assert tuple(
        single_partition_df.select(count_distinct("new"), F.min("new") > 2**40).first()
    ) == (250_000, True)
    assert single_partition_df.exceptAll(multi_partition_df).isEmpty()


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


def test_cluster_requires_shared_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError):
        scratch.get_scratch_dir(spark)


def test_folder_topics_send_is_idempotent_per_label(spark, topics):
    records_df = frame(
        spark,
        TOPIC_RECORDS,
        [{"topic": "a", "seq": 1}, {"topic": "odd/name", "seq": 2}],
    )
    for label in ("first", "first", "second"):
        topics.send(records_df, label)
    assert (
        sorted_tuples(topics.read(spark), "topic", "seq")
        == [("a", 1)] * 2 + [("odd/name", 2)] * 2
    )


def test_kafka_conversion_preserves_per_key_order_in_both_directions(spark):
    records = [
        {"topic": "t", "key": "ab"[seq % 2], "value": str(seq), "seq": seq}
        for seq in reversed(range(10))
    ]
    produced_rows = dicts(to_kafka_rows(frame(spark, TOPIC_RECORDS, records)))
    assert [row["value"] for row in produced_rows if row["key"] == "a"] == list("02468")
    broker_metadata = {
        "partition": lit(0),
        "offset": lit(0),
        "timestamp": current_timestamp(),
    }
    round_trip_df = from_kafka_rows(
        to_kafka_rows(frame(spark, TOPIC_RECORDS, records)).withColumns(
            broker_metadata
        ),
        across_topics=True,
    )
    assert sorted_tuples(round_trip_df, "seq", "value") == [
        (seq, str(seq)) for seq in range(10)
    ]

    schema = "topic string, key binary, value binary, partition int, offset bigint, timestamp timestamp"
    kafka_rows = [
        {
            "key": "é".encode(),
            "value": b"{}",
            "partition": partition,
            "offset": offset,
            "timestamp": T0.replace(tzinfo=UTC),
        }
        for partition, offset in ((0, 0), (1, 0), (0, 1))
    ]
    consumed_df = from_kafka_rows(frame(spark, schema, kafka_rows))
    assert sorted_tuples(consumed_df, "seq", "key", "value", "sent_at") == [
        (seq, "é", "{}", T0) for seq in (0, 1, 4096)
    ]
    with pytest.raises(PySparkException, match="max_partitions"):
        from_kafka_rows(frame(spark, schema, kafka_rows), max_partitions=1).collect()


def test_open_topics_selects_backend_from_uri():
    assert open_topics("kafka://broker:9092") == KafkaTopics("broker:9092")
    assert (
        open_topics("topics:/data/bus")
        == open_topics("/data/bus")
        == FolderTopics("/data/bus")
    )


def test_only_event_tables_override_default_compression_codec(warehouse):
    append_rows(warehouse, EVENT_LEDGER, [{"event_id": "a"}])
    append_rows(warehouse, LOG_SUMMARY, [{"log_id": 1}])
    for table, codec in ((EVENT_LEDGER, "zstd"), (LOG_SUMMARY, "snappy")):
        assert {file.split(".")[-2] for file in warehouse.read(table).inputFiles()} == {
            codec
        }
