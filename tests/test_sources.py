"""Tests for the table store, message feeds and scratch storage."""

import re
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5, raise_error

from presslake.plans.measure import get_physical_plan, get_file_scans
from presslake.sources import scratch, store, topics
from presslake.sources.exports import SchemaMismatchError, read_validated_export
from presslake.sources.schemas import EXPORT_SCHEMAS
from presslake.sources.store import Store
from presslake.sources.tables import read_table
from tests.support.compare import assert_rows_equal
from tests.support.exports import write_exports
from tests.support.faults import stopped


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id int, word string"
    ).coalesce(1)


@pytest.mark.parametrize("name", EXPORT_SCHEMAS)
def test_sample_exports_match_declared_schemas(spark, sample_dir, name):
    read_validated_export(spark, sample_dir, name)


def test_upserts_and_deletes_are_correct_across_bucket_splits(
    spark, out_dir, stored, pairs, monkeypatch
):
    monkeypatch.setattr(store, "BUCKET_BYTES", 300)
    expected = {None: "first", 0: "first", 1: "first", 9: "first"}
    table = Store(spark, out_dir).table(
        "t", initial=pairs(*expected.items()), key=["id"]
    )
    for step, (upsert_id, delete_id) in enumerate(
        [(2, 0), (None, 2), (0, 1), (3, None), (3, 7), (1, 0)]
    ):
        table.store.commit(
            table.upsert(pairs((upsert_id, f"v{step}")), deleted=pairs((delete_id, "")))
        )
        expected[upsert_id] = f"v{step}"
        expected.pop(delete_id, None)
        assert_rows_equal(stored("t"), expected.items())


def test_keyed_table_read_is_plain_scan_and_single_key_touches_one_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(store, "BUCKET_BYTES", 40_000)
    df = spark.range(10_000).withColumn("word", md5(col("id").cast("string")))
    table = Store(spark).table("t", key=["id"])
    updates_df = df.limit(1).withColumn("word", lit("x"))
    table.rebuild(df)
    table.store.commit(table.upsert(df.limit(1)))
    uris_before = {partition.uri for partition in table.partitions().values()}
    table.store.commit(table.upsert(updates_df))
    uris_after = {partition.uri for partition in table.partitions().values()}
    assert len(uris_before) > 4 and len(uris_after - uris_before) == 1
    assert (
        uris_before.intersection(table.store.unused_folders())
        == uris_before - uris_after
    )

    assert not re.search("Join|Window|Exchange", get_physical_plan(table.read()))
    matched_df = table.matching(spark.range(1).select(col("id").cast("int")))
    assert "key_bucket" in get_file_scans(matched_df)[0].partition_filters
    assert (matched_df.collect(), table.read().count()) == ([(0, "x")], 10_000)


def test_appended_rows_can_be_read_by_partition(spark, pairs):
    table = Store(spark).table("t", partition_by="word")
    rows = [(1, "a"), (1, "a"), (2, None), (3, "{b}, [c]*")]
    for row in rows:
        table.store.commit(table.append(pairs(row)))
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(table.read({"a"}), rows[:2])


def test_commit_is_atomic_on_write_failure(spark, out_dir, stored, pairs):
    table_store = Store(spark, out_dir)
    table_store.table("a").rebuild(pairs((1, "old")))
    failing_df = pairs((1, "x")).withColumn(
        "word", raise_error("made-up fault").cast("string")
    )
    with pytest.raises(PySparkException, match="made-up fault"):
        table_store.commit(
            table_store.table("a").replace(pairs((2, "new"))),
            table_store.table("b").replace(failing_df),
            marks={"done": True},
        )
    assert_rows_equal(stored("a"), [(1, "old")])
    assert not Store(spark, out_dir).table("b").exists
    assert not Store(spark, out_dir).marks


def test_reader_keeps_snapshot_when_table_is_replaced(spark, pairs):
    table = Store(spark).table("t")
    snapshot_df = table.rebuild(pairs((1, "old")))
    assert_rows_equal(
        table.rebuild(snapshot_df.withColumn("word", lit("new"))), [(1, "new")]
    )
    assert_rows_equal(snapshot_df, [(1, "old")])


def test_concurrent_writers_conflict_only_on_same_table(spark, out_dir, stored, pairs):
    first, second, third = (Store(spark, out_dir) for _ in range(3))
    first.table("t").rebuild(pairs((1, "first")))
    second.table("other").rebuild(pairs((2, "second")))
    with pytest.raises(store.CommitConflictError):
        third.table("t").rebuild(pairs((3, "third")))
    assert_rows_equal(stored("t").union(stored("other")), [(1, "first"), (2, "second")])
    (orphaned_dir,) = Store(spark, out_dir).unused_folders()
    assert_rows_equal(spark.read.parquet(orphaned_dir), [(3, "third")])


def test_stored_table_takes_precedence_over_export_with_same_name(spark, tmp_path):
    data_dir = write_exports(tmp_path, tags=[{"tag_id": 1}, {"tag_id": 2}])
    Store(spark, data_dir).table("tags").rebuild(
        read_table(spark, data_dir, "tags").limit(1)
    )
    assert read_table(spark, data_dir, "tags").count() == 1


def test_table_enforces_declared_schema(spark, pairs):
    table = Store(spark).table(
        "t", initial="id int, word string, note string", key=["id"]
    )
    for invalid_df in (pairs((1, "a")).withColumn("extra", lit(1)), spark.range(1)):
        with pytest.raises(SchemaMismatchError):
            table.upsert(invalid_df)
    table.store.commit(table.upsert(pairs((1, "a"))))
    assert_rows_equal(table.read(), [(1, "a", None)])


def test_feed_publish_is_atomic_and_idempotent(spark, out_dir):
    feed = topics.open_feed(spark, out_dir, "topic")
    messages = topics.to_json_messages(
        spark.range(2), col("id"), n=col("id"), gap=lit(None)
    )
    feed.publish(messages.filter("msg_key = '0'"), "one")
    with stopped("before", publishing="delivery-two"):
        feed.publish(messages, "two")
    for _ in range(2):
        feed.publish(messages.filter("msg_key = '1'"), "two")
    first_headers = [("delivery", "one")]
    second_headers = [("delivery", "two")]
    assert_rows_equal(
        feed.read(),
        [
            ("0", '{"n":0,"gap":null}', first_headers),
            ("1", '{"n":1,"gap":null}', second_headers),
        ],
    )


def test_kafka_record_round_trip_preserves_key_value_and_headers(spark):
    messages = spark.createDataFrame([("é", "{}")], "msg_key string, msg_value string")
    kafka_df = topics.to_kafka_records(messages, "views-7").withColumns(
        {
            "key": col("key").cast("binary"),
            "value": col("value").cast("binary"),
            "topic": lit("t"),
            "partition": lit(2),
            "offset": lit(5).cast("bigint"),
            "timestamp": lit(datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)),
        }
    )
    actual = topics.from_kafka_records(kafka_df)
    assert (
        actual.schema.simpleString() == EXPORT_SCHEMAS["topic_messages"].simpleString()
    )
    headers = [("delivery", "views-7")]
    assert_rows_equal(
        actual, [("t", 2, 5, datetime(2025, 3, 9, 2, 30), "é", "{}", headers)]
    )


def test_scratch_uses_configured_dir_and_cleans_up_only_scoped_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    long_lived_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch():
        assert scratch.materialize(spark.range(5)).count() == 5
        assert len(list(Path(tmp_path).iterdir())) == 2
    assert len(list(Path(tmp_path).iterdir())) == 1
    assert long_lived_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: "hdfs:/shared"}, sparkContext=context
    )
    assert scratch.shared_folder(session) == "hdfs:/shared"
