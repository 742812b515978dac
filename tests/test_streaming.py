"""Tests for streaming jobs: incremental input, failure recovery and topic output."""

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from presslake import streaming
from presslake.plans.measure import get_file_scans
from presslake.sources import store
from presslake.sources.exports import STREAM_OPTION_PREFIX
from presslake.sources.store import Store
from presslake.sources.topics import open_feed
from presslake.streaming import (
    author_mart,
    cache_expiry,
    connectors,
    consumers,
    dead_letters,
    events,
    first_hour,
    ingest,
    runner,
    titles,
    views,
)
from tests.support.compare import SQL_FILES, assert_matches_sql, assert_rows_equal
from tests.support.exports import read_export_rows, write_exports
from tests.support.faults import stopped
from tests.support.metrics import logged_tasks, rows_read_and_written
from tests.support.replay import parse_json_object

NOON = datetime(2025, 3, 13, 12)
STREAM_SORT_KEYS = {
    "topic_messages": itemgetter(*events.ARRIVAL_ORDER),
    "doc_writes": itemgetter("write_id"),
    "doc_changes": itemgetter("changed_at"),
}


def message(offset, seconds, event_type=events.VIEWED, article=1, partition=0):
    event = {
        "eventId": f"e{offset}",
        "eventType": event_type,
        "entityId": str(article),
        "payload": {"articleId": article},
    }
    return {
        "topic": events.VIEWS_TOPIC,
        "partition_no": partition,
        "msg_offset": offset,
        "appended_at": NOON + timedelta(seconds=seconds),
        "msg_value": json.dumps(event),
    }


def read_published_messages(spark, out_dir, topic):
    """Return the (key, decoded value) pairs that a job published to a topic."""
    messages = open_feed(spark, f"{out_dir}/feeds", topic).read().collect()
    return [(key, json.loads(value)) for key, value, _ in messages]


@pytest.mark.parametrize(
    "job, export",
    [
        (streaming.article_counters_consumer, "topic_messages"),
        (streaming.author_mart_change_stream, "doc_changes"),
        (streaming.cache_expiry_stream, "topic_messages"),
        (streaming.category_minute_windows_stream, "topic_messages"),
        (streaming.dead_letter_log_stream, "topic_messages"),
        (streaming.event_schema_ingest_stream, "topic_messages"),
        (streaming.first_hour_engagement_stream, "topic_messages"),
        (streaming.like_totals_stream, "topic_messages"),
        (streaming.publish_notifications_consumer, "topic_messages"),
        (streaming.title_dedup_stream, "doc_writes"),
        (streaming.view_leaderboard_stream, "topic_messages"),
        (streaming.views_stream_app, "topic_messages"),
    ],
)
def test_results_are_unaffected_by_batch_boundaries_and_restarts(
    spark, awkward_dir, tmp_path, out_dir, job, export
):
    rows = sorted(read_export_rows(awkward_dir, export), key=STREAM_SORT_KEYS[export])
    batch_size = len(rows) // 3
    data_dir = write_exports(
        tmp_path, article_docs=read_export_rows(awkward_dir, "article_docs")
    )

    write_exports(tmp_path, **{export: rows[:batch_size]})
    job(spark, data_dir, out_dir)
    write_exports(tmp_path, **{export: rows[batch_size : 2 * batch_size]})
    for when in ("before", "after"):
        with stopped(when):
            job(spark, data_dir, out_dir)
    write_exports(tmp_path, **{export: rows[2 * batch_size :]})
    result_df = job(spark, data_dir, out_dir)

    if job is streaming.dead_letter_log_stream:
        assert_matches_sql(
            result_df.drop("failed_at"), SQL_FILES["dead_letters"], data_dir
        )
    else:
        assert_matches_sql(result_df, SQL_FILES[job.__name__], data_dir)


def test_backlog_processing_respects_max_files_per_trigger(
    spark, awkward_dir, tmp_path, out_dir, setting
):
    setting(f"{STREAM_OPTION_PREFIX}maxFilesPerTrigger", "1")
    messages = read_export_rows(awkward_dir, "topic_messages")
    for start in range(4):
        data_dir = write_exports(tmp_path, topic_messages=messages[start::4])
    counters_df = streaming.article_counters_consumer(spark, data_dir, out_dir)
    assert_matches_sql(counters_df, SQL_FILES["article_counters_consumer"], data_dir)
    assert Store(spark, out_dir).version == 4


def test_counter_table_is_compacted_periodically(spark, monkeypatch):
    monkeypatch.setattr("presslake.streaming.history.BATCHES_PER_REWRITE", 2)
    table_store = Store(spark)
    counter_table = consumers.open_counter_table(table_store)
    single_view_df = spark.createDataFrame(
        [(1, 1, 0, NOON)], consumers.COUNTER_SCHEMA
    ).coalesce(1)
    for _ in range(4):
        table_store.commit(counter_table.upsert(single_view_df))
    assert_rows_equal(counter_table.read(), [(1, 4, 0, NOON)])
    assert table_store.table(consumers.ARTICLE_COUNTERS).part_count == 2


def test_dead_letter_log_matches_reference_sql(spark, data_dir):
    log_df = streaming.dead_letter_log_stream(spark, data_dir)
    assert_matches_sql(log_df.drop("failed_at"), SQL_FILES["dead_letters"], data_dir)
    assert log_df.filter("failed_at IS NULL").isEmpty()


def test_dead_letter_queries_process_new_files_and_stop_together(
    spark, tmp_path, out_dir
):
    def wait_for_log_count(expected_count):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not future.done():
            log_table = Store(spark, out_dir).table(dead_letters.DEAD_LETTER_LOG)
            if log_table.exists and log_table.read().count() == expected_count:
                return True
            time.sleep(0.2)
        return False

    invalid_messages = [message(offset, 0) | {"msg_value": None} for offset in range(2)]
    data_dir = write_exports(tmp_path, topic_messages=invalid_messages[:1])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.dead_letter_log_stream, spark, data_dir, out_dir, every="1 second"
        )
        # Each message fails in both consumer groups, so it is logged twice.
        first_logged = wait_for_log_count(2)
        write_exports(tmp_path, topic_messages=invalid_messages[1:])
        second_logged = wait_for_log_count(4)
        spark.streams.active[0].stop()
    assert first_logged and second_logged
    assert future.result().count() == 4
    assert not spark.streams.active


def test_consumer_group_dead_letters_match_dead_letter_log(spark, awkward_dir, out_dir):
    for group in ("notifications-group", "analytics-group"):
        streaming.run_consumer_group(spark, awkward_dir, out_dir, group)
    dlq_messages = read_published_messages(
        spark, out_dir, dead_letters.DEAD_LETTER_TOPIC
    )
    log_df = streaming.dead_letter_log_stream(spark, awkward_dir, out_dir)
    get_fields = itemgetter("originalTopic", "originalKey", "message", "error")
    assert_rows_equal(
        log_df.select(
            "letter_key", "original_topic", "original_key", "message", "error_kind"
        ),
        [(key, *get_fields(envelope)) for key, envelope in dlq_messages],
    )
    with pytest.raises(ValueError, match="unknown consumer group"):
        streaming.run_consumer_group(spark, awkward_dir, out_dir, "billing-group")


def test_views_app_publishes_each_view_exactly_once_per_topic(
    spark, awkward_dir, out_dir
):
    with stopped("before", publishing=views.VIEW_TOTALS_TOPIC):
        streaming.views_stream_app(spark, awkward_dir, out_dir)
    view_counts_df = streaming.views_stream_app(spark, awkward_dir, out_dir)

    totals = read_published_messages(spark, out_dir, views.VIEW_TOTALS_TOPIC)
    assert all(
        list(total) == ["articleId", "totalViews", "updatedAt"] for _, total in totals
    )
    assert_rows_equal(
        view_counts_df.select("article_key", "total_views"),
        [(key, total["totalViews"]) for key, total in totals],
    )
    windows = read_published_messages(spark, out_dir, views.CATEGORY_WINDOWS_TOPIC)
    assert_rows_equal(
        view_counts_df.select("category_id", "category_label", "window_count"),
        [
            (int(key), window["categoryName"], window["windowCount"])
            for key, window in windows
        ],
    )

    enriched = read_published_messages(spark, out_dir, views.ENRICHED_VIEWS_TOPIC)
    assert all(
        event.pop("enriched") and event.pop("processedAt") for _, event in enriched
    )
    assert_rows_equal(
        view_counts_df.select("article_key", "category_label", "engagement_score"),
        [
            (key, view.pop("categoryLabel"), view.pop("engagementScore"))
            for key, view in enriched
        ],
    )
    messages = read_export_rows(awkward_dir, "topic_messages")
    inputs = [
        parse_json_object(m["msg_value"])
        for m in messages
        if m["topic"] == events.VIEWS_TOPIC
    ]
    assert sorted(repr(event) for _, event in enriched) == sorted(
        repr(event) for event in inputs if event is not None
    )


def test_sink_loads_view_totals_from_topic(spark, tmp_path, out_dir):
    messages = [message(0, 0.000001), message(1, 5, article=2), message(2, 9.5)]
    feeds_dir = str(tmp_path / "topics")
    # Two independent runs share the topic, and each publishes its own first batch.
    for batch in (messages[:1], messages[1:]):
        data_dir = write_exports(tmp_path, topic_messages=batch)
        streaming.views_stream_app(spark, data_dir, feeds=feeds_dir)
    expected = [
        (1, 2, 0, messages[2]["appended_at"]),
        (2, 1, 0, messages[1]["appended_at"]),
    ]
    assert_rows_equal(streaming.sink_view_totals(spark, feeds_dir, out_dir), expected)


def test_stale_total_does_not_overwrite_newer_total(spark, tmp_path, out_dir, stored):
    def publish_and_sink(delivery_id, *records):
        rows = [
            (
                "key",
                json.dumps(
                    {"articleId": article_id, "totalViews": total, "updatedAt": day}
                ),
            )
            for article_id, total, day in records
        ]
        feed = open_feed(spark, str(tmp_path), views.VIEW_TOTALS_TOPIC)
        feed.publish(
            spark.createDataFrame(rows, "msg_key string, msg_value string"), delivery_id
        )
        return streaming.sink_view_totals(spark, str(tmp_path), out_dir)

    publish_and_sink(
        "a", ("7", 5, "2025-01-05"), ("07", 9, "2025-01-09"), (7, 9, "2025-01-09")
    )
    df = publish_and_sink(
        "b", ("7", 4, "2025-01-04"), ("7", 5, "2025-01-05"), ("8", None, "2025-01-01")
    )
    assert_rows_equal(df, [(7, 5, 0, datetime(2025, 1, 5))])
    assert stored(connectors.REJECTED_TOTALS).count() == 3


@pytest.mark.parametrize("when", ["before", "after"])
def test_counter_changes_are_exported_exactly_once(spark, tmp_path, out_dir, when):
    counters_dir = str(tmp_path / "counters")

    def consume(*messages):
        data_dir = write_exports(tmp_path, topic_messages=messages)
        streaming.article_counters_consumer(spark, data_dir, counters_dir)

    consume(message(0, 0), message(1, 1, article=2))
    with stopped(when, publishing="delivery-"):
        streaming.export_changed_counters(spark, counters_dir, out_dir)
    consume(message(2, 1.000001, events.LIKED))
    assert streaming.export_changed_counters(spark, counters_dir, out_dir).count() == 1
    assert streaming.export_changed_counters(spark, counters_dir, out_dir).isEmpty()

    records = read_published_messages(
        spark, out_dir, connectors.EXPORTED_COUNTERS_TOPIC
    )
    actual = [(key, record["poll_no"], record["like_count"]) for key, record in records]
    assert_rows_equal(actual, [("1", 1, 0), ("2", 1, 0), ("1", 2, 1)])


@pytest.mark.parametrize("failures", [2, 3])
def test_failing_commit_is_attempted_three_times(
    spark, tmp_path, out_dir, monkeypatch, failures
):
    original_commit, attempts = Store.commit, []

    def flaky_commit(table_store, *changes, **kwargs):
        attempts.append(table_store)
        if len(attempts) <= failures:
            raise OSError("made-up outage")
        original_commit(table_store, *changes, **kwargs)

    monkeypatch.setattr(Store, "commit", flaky_commit)
    monkeypatch.setattr(runner, "FIRST_RETRY_SECONDS", 0)
    data_dir = write_exports(tmp_path, topic_messages=[message(0, 0)])
    if failures < 3:
        assert_rows_equal(
            streaming.article_counters_consumer(spark, data_dir), [(1, 1, 0, NOON)]
        )
    else:
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            streaming.article_counters_consumer(spark, data_dir, out_dir)
        assert consumers.open_counter_table(Store(spark, out_dir)).read().isEmpty()
    assert len(attempts) == 3


def test_ingest_counts_reconcile_with_input(spark, awkward_dir, out_dir, stored):
    landed_df = streaming.event_schema_ingest_stream(spark, awkward_dir, out_dir)
    counts = stored(ingest.INGEST_COUNTS).first()
    assert counts.landed == landed_df.count()
    assert counts.invalid == stored(ingest.INVALID_MESSAGES).count()
    assert counts.landed + counts.resent + counts.invalid == 700
    assert min(counts.landed, counts.resent, counts.invalid) > 0
    single_day_df = stored(ingest.LANDED_EVENTS).filter("event_day = DATE '2025-03-13'")
    assert "event_day" in get_file_scans(single_day_df)[0].partition_filters


def test_title_dedup_stores_accepted_and_rejected_writes(
    spark, awkward_dir, out_dir, stored
):
    outcomes_df = streaming.title_dedup_stream(spark, awkward_dir, out_dir)
    columns = ["write_id", "doc_id", "title_hash"]
    for table, sql_operator in (
        (titles.ACCEPTED_ARTICLES, "="),
        (titles.REJECTED_ARTICLES, "<>"),
    ):
        expected_df = outcomes_df.filter(f"outcome {sql_operator} 'admitted'").select(
            columns
        )
        assert_rows_equal(stored(table).select(columns), expected_df.collect())


def test_only_authors_of_changed_documents_are_refreshed(
    spark, tmp_path, out_dir, stored
):
    def make_doc(email):
        return {
            "author": {"email": email},
            "metadata": {"is_active": True, "publish_date": NOON},
        }

    change = {
        "change_id": 1,
        "operation_type": "update",
        "doc_id": 1,
        "full_document": make_doc("new"),
    }
    documents = [{"doc_id": 1} | make_doc("old"), {"doc_id": 2} | make_doc("idle")]
    data_dir = write_exports(tmp_path, article_docs=documents, doc_changes=[change])
    streaming.author_mart_change_stream(spark, data_dir, out_dir)
    mart_df = stored(author_mart.AUTHOR_SCORE_MART)
    refresh_times = dict(mart_df.select("author_email", "refreshed_at").collect())
    assert refresh_times.keys() == {"new", "idle"}
    assert refresh_times["idle"] < refresh_times["new"]


def test_write_at_exact_expiry_starts_new_cache_lifetime(
    spark, tmp_path, out_dir, stored
):
    for offset, seconds in enumerate([0, 3599, 7199, 20000]):
        data_dir = write_exports(tmp_path, topic_messages=[message(offset, seconds)])
        lifetimes_df = streaming.cache_expiry_stream(spark, data_dir, out_dir)
    assert [row.write_count for row in lifetimes_df.orderBy("cached_at").collect()] == [
        2,
        1,
        1,
    ]
    assert stored(cache_expiry.LIFETIMES).count() == 3


def test_late_arriving_write_extends_expired_cache_lifetime(
    spark, tmp_path, out_dir, stored
):
    for messages in (
        [message(0, 0), message(1, 9000, article=2)],
        [message(0, 3500, partition=1)],
    ):
        streaming.cache_expiry_stream(
            spark, write_exports(tmp_path, topic_messages=messages), out_dir
        )
    lifetime_df = stored(cache_expiry.LIFETIMES).filter("cache_key = 'article:1'")
    assert_rows_equal(
        lifetime_df.select("expires_at", "write_count"),
        [(NOON + timedelta(seconds=7100), 2)],
    )


def test_late_view_corrects_counts_of_next_view(spark, tmp_path, out_dir, stored):
    for messages in ([message(0, 0), message(1, 61)], [message(2, 59, partition=1)]):
        data_dir = write_exports(tmp_path, topic_messages=messages)
        view_counts_df = streaming.views_stream_app(spark, data_dir, out_dir)
    columns = ["msg_offset", "total_views", "window_count"]
    assert_rows_equal(view_counts_df.select(columns), [(0, 1, 1), (2, 2, 2), (1, 3, 2)])
    assert_rows_equal(stored(views.CORRECTED_VIEWS).select(columns), [(1, 3, 2)])


@pytest.mark.parametrize(
    "job",
    [
        streaming.cache_expiry_stream,
        streaming.first_hour_engagement_stream,
        streaming.views_stream_app,
    ],
)
def test_results_are_unaffected_by_partition_lag(
    spark, awkward_dir, tmp_path, out_dir, job
):
    messages = read_export_rows(awkward_dir, "topic_messages")
    for partition_group in range(3):
        batch = [m for m in messages if m["partition_no"] % 3 == partition_group]
        result_df = job(spark, write_exports(tmp_path, topic_messages=batch), out_dir)
    assert_matches_sql(result_df, SQL_FILES[job.__name__], awkward_dir)


def test_re_enriching_event_does_not_duplicate_fields(spark, tmp_path, out_dir):
    headers = [{"header_key": "origin", "header_value": "app"}]
    overrides = {
        "msg_value": '{"enriched": 0, "n": [1.5, null], "gap": null}',
        "headers": headers,
    }
    data_dir = write_exports(tmp_path, topic_messages=[message(0, 0) | overrides])
    streaming.views_stream_app(spark, data_dir, out_dir)
    published = (
        open_feed(spark, f"{out_dir}/feeds", views.ENRICHED_VIEWS_TOPIC).read().first()
    )
    fields = json.loads(published.msg_value, object_pairs_hook=list)
    assert fields[:3] == [("n", [1.5, None]), ("gap", None), ("enriched", True)]
    assert [header.header_key for header in published.headers] == ["origin", "delivery"]


def test_subscription_matches_topic_pattern_and_excludes_output_topics(spark, tmp_path):
    topics = [
        "anything",
        events.VIEWS_TOPIC,
        views.ENRICHED_VIEWS_TOPIC,
        dead_letters.DEAD_LETTER_TOPIC,
    ]
    messages = [
        message(offset, 0) | {"topic": topic} for offset, topic in enumerate(topics)
    ]
    data_dir = write_exports(tmp_path, topic_messages=messages)
    assert streaming.cache_expiry_stream(spark, data_dir).first().write_count == 2
    assert (
        streaming.cache_expiry_stream(spark, data_dir, topics="any.*")
        .first()
        .write_count
        == 1
    )


def history(start, stop):
    """Generate input for every stream: ten new articles per hour, each published and viewed."""
    id_keys = ("categoryId", "sourceId", "authorId")
    name_keys = ("categoryName", "sourceName")
    payload = dict.fromkeys(id_keys, 1) | dict.fromkeys(
        (*name_keys, "title", "publishDate"), "x"
    )
    envelope = {"timestamp": 0, "source": "x", "metadata": {"correlationId": "x"}}
    tables = {
        "topic_messages": [],
        "doc_writes": [],
        "doc_changes": [],
        "article_docs": [],
    }
    for n in range(start, stop):
        for step, event_type in enumerate((events.PUBLISHED, events.VIEWED)):
            base_message = message(
                2 * n + step, 360 * n + step, event_type, article=n + 1
            )
            event = json.loads(base_message["msg_value"]) | envelope
            event["payload"] |= payload
            tables["topic_messages"].append(
                base_message | {"msg_value": json.dumps(event)}
            )
        request = json.dumps({"title": str(n)})
        tables["doc_writes"].append({"write_id": n, "op": "insert", "request": request})
        document = {
            "author": {"email": "one"},
            "metadata": {"is_active": True, "publish_date": NOON},
        }
        change = {
            "change_id": n,
            "doc_id": n,
            "operation_type": "insert",
            "full_document": document,
        }
        tables["doc_changes"].append(change)
    return tables


def views_into_their_sink(spark, data_dir, out_dir):
    streaming.views_stream_app(spark, data_dir, out_dir)
    streaming.sink_view_totals(spark, f"{out_dir}/feeds", out_dir)


@pytest.mark.parametrize(
    "job, short_history",
    [
        (streaming.article_counters_consumer, 30),
        (streaming.author_mart_change_stream, 5000),
        (streaming.cache_expiry_stream, 30),
        (streaming.event_schema_ingest_stream, 30),
        (streaming.first_hour_engagement_stream, 30),
        (streaming.title_dedup_stream, 30),
        (views_into_their_sink, 30),
    ],
)
def test_batch_io_does_not_scale_with_history_size(
    spark, tmp_path, monkeypatch, job, short_history
):
    monkeypatch.setattr(store, "BUCKET_BYTES", 20_000)

    def run_batch(history_size, start, stop):
        run_dir = tmp_path / str(history_size)
        job(spark, write_exports(run_dir, **history(start, stop)), str(run_dir / "out"))

    def backfill(history_size):
        run_batch(history_size, 0, history_size)
        if job is streaming.author_mart_change_stream:
            # The first upsert after a large load splits the table into buckets.
            run_batch(history_size, 0, 1)

    history_sizes = (short_history, 10 * short_history)
    io_row_counts = []
    with ThreadPoolExecutor() as pool:
        list(pool.map(backfill, history_sizes))
    for history_size in history_sizes:
        with logged_tasks(spark, tmp_path / f"log-{history_size}") as stages:
            run_batch(history_size, history_size, history_size + 1)
        io_row_counts.append(rows_read_and_written(stages))
    assert 0 < io_row_counts[1] < 2 * io_row_counts[0]


def test_first_hour_window_spans_batches_and_drops_later_events(
    spark, tmp_path, out_dir, stored
):
    batches = [
        [message(0, -1), message(1, 0), message(2, 10), message(9, 400)],
        [message(3, 0, events.PUBLISHED)],
        [message(2, 20), message(4, 3599.999999, events.LIKED), message(5, 3600)],
        [message(6, 9000, article=2)],
        [message(7, 20000, events.PUBLISHED), message(8, 20001)],
    ]
    for messages in batches:
        data_dir = write_exports(tmp_path, topic_messages=messages)
        result_df = streaming.first_hour_engagement_stream(spark, data_dir, out_dir)
    assert_rows_equal(result_df, [(1, NOON, 3, 1)])
    assert (
        stored(first_hour.CANDIDATE_EVENTS)
        .filter("event_id IN ('e5', 'e7', 'e8')")
        .isEmpty()
    )


def test_leaderboard_reports_periodically_and_on_shutdown(spark, tmp_path):
    data_dir = write_exports(tmp_path, topic_messages=[message(0, 0)])
    reports = []

    def stop_streams():
        for query in spark.streams.active:
            query.stop()

    def record_report(rows):
        reports.append([tuple(row) for row in rows])
        if reports.count([(1, "1", 1, 1)]) == 2:
            stop_streams()

    timeout_timer = threading.Timer(120, stop_streams)
    timeout_timer.start()
    streaming.view_leaderboard_stream(
        spark, data_dir, every="1 second", report_seconds=0.3, report=record_report
    )
    timeout_timer.cancel()
    assert reports[-3:] == [[(1, "1", 1, 1)]] * 3
