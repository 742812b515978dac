"""Tests for late-arriving data in document histories and reader sessions."""

import json
from datetime import datetime, timedelta

import pytest

from presslake import streaming
from presslake.sources.store import Store
from presslake.streaming import events, sessions
from tests.support.compare import SQL_FILES, assert_matches_sql, assert_rows_equal
from tests.support.exports import read_export_rows, write_exports
from tests.support.faults import stopped

NOON = datetime(2025, 3, 13, 12)


def at_minute(minutes):
    return NOON + timedelta(minutes=minutes)


def make_change_event(change_id, minutes, operation="update", doc_id=1):
    return {
        "change_id": change_id,
        "doc_id": doc_id,
        "operation_type": operation,
        "changed_at": at_minute(minutes),
        "full_document": {"title": f"v{change_id}"},
    }


def make_view_message(minutes, article=1, event_type=events.VIEWED):
    event = {
        "eventType": event_type,
        "timestamp": (at_minute(minutes) - datetime(1970, 1, 1))
        // timedelta(milliseconds=1),
        "payload": {"articleId": article},
        "metadata": {"userId": "reader"},
    }
    return {"topic": events.VIEWS_TOPIC, "msg_value": json.dumps(event)}


@pytest.mark.parametrize(
    "job, export",
    [
        (streaming.document_history_stream, "doc_changes"),
        (streaming.reader_sessions_stream, "topic_messages"),
    ],
)
def test_stream_tolerates_out_of_order_input_and_restarts(
    spark, awkward_dir, tmp_path, out_dir, job, export
):
    rows = read_export_rows(awkward_dir, export)
    data_dir = write_exports(
        tmp_path, article_docs=read_export_rows(awkward_dir, "article_docs")
    )
    job(spark, write_exports(tmp_path, **{export: rows[2::3]}), out_dir)
    write_exports(tmp_path, **{export: rows[1::3]})
    for when in ("before", "after"):
        with stopped(when):
            job(spark, data_dir, out_dir)
    result_df = job(spark, write_exports(tmp_path, **{export: rows[::3]}), out_dir)
    assert_matches_sql(result_df, SQL_FILES[job.__name__], awkward_dir)


def test_late_change_is_merged_into_history_in_order(spark, tmp_path, out_dir):
    def read_snapshot(as_of=None):
        replica_df = streaming.replicated_collection(spark, out_dir, as_of)
        return replica_df.select("doc_id", "title", "body")

    write_exports(tmp_path, article_docs=[{"doc_id": 1, "title": "v0", "body": "text"}])
    first_batch = [
        make_change_event(1, 0),
        make_change_event(2, 100),
        make_change_event(5, 300, "delete"),
        make_change_event(7, 50, doc_id=2),
    ]
    late_batch = [
        make_change_event(3, 200),
        make_change_event(2, 100),
        make_change_event(6, 60, doc_id=2),
        make_change_event(8, 0, "rename"),
    ]
    for changes in (first_batch, late_batch):
        data_dir = write_exports(tmp_path, doc_changes=changes)
        history_df = streaming.document_history_stream(spark, data_dir, out_dir)
    assert_rows_equal(
        history_df.select("doc_id", "version_no", "title", "valid_to", "is_current"),
        [
            (1, 1, "v0", at_minute(0), False),
            (1, 2, "v1", at_minute(100), False),
            (1, 3, "v2", at_minute(200), False),
            (1, 4, "v3", at_minute(300), False),
            (1, 5, None, None, False),
            (2, 1, "v6", at_minute(50), False),
            (2, 2, "v7", None, True),
        ],
    )
    assert_rows_equal(read_snapshot(), [(2, "v7", None)])
    assert_rows_equal(read_snapshot(at_minute(-1)), [(1, "v0", "text")])
    assert_rows_equal(read_snapshot(at_minute(200)), [(1, "v3", None), (2, "v7", None)])


def test_late_event_merges_sessions_without_rewriting_other_partitions(
    spark, tmp_path, out_dir
):
    def run_stream(*messages):
        data_dir = write_exports(tmp_path, topic_messages=messages)
        return streaming.reader_sessions_stream(spark, data_dir, out_dir).drop(
            "user_id"
        )

    def get_evening_partition_uri():
        return (
            Store(spark, out_dir)
            .table(sessions.SESSIONS)
            .partitions()["2025-03-13T22"]
            .uri
        )

    assert (
        run_stream(
            make_view_message(40),
            make_view_message(70),
            make_view_message(71, article=2),
            make_view_message(600),
        ).count()
        == 3
    )
    original_uri = get_evening_partition_uri()
    assert_rows_equal(
        run_stream(
            make_view_message(55, 3, events.LIKED),
            make_view_message(55, 3, events.LIKED),
        ),
        [
            (at_minute(40), at_minute(71), 3, 2, 0, 2),
            (at_minute(600), at_minute(600), 1, 0, 0, 1),
        ],
    )
    assert get_evening_partition_uri() == original_uri


def test_session_gap_cannot_change_after_first_run(spark, tmp_path, out_dir):
    data_dir = write_exports(
        tmp_path,
        topic_messages=[
            make_view_message(0),
            make_view_message(4),
            make_view_message(9),
        ],
    )
    sessions_df = streaming.reader_sessions_stream(
        spark, data_dir, out_dir, gap=timedelta(minutes=5)
    )
    assert_rows_equal(sessions_df.select("views"), [(2,), (1,)])
    for gap in (timedelta(0), sessions.SESSION_GAP):
        with pytest.raises(ValueError, match="gap"):
            streaming.reader_sessions_stream(spark, data_dir, out_dir, gap=gap)
