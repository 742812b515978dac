"""Tests for warehouse jobs: stored output, failure recovery and idempotency."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import count_distinct

from presslake import reports, warehouse
from presslake.sources.exports import SchemaMismatchError, read_export
from presslake.sources.store import Store
from presslake.warehouse import audit, cache, live_counters, load, partitions, summaries
from tests.support.compare import SQL_FILES, assert_matches_sql, assert_rows_equal
from tests.support.exports import AS_OF, read_export_rows, write_exports
from tests.support.faults import stopped


def test_load_stores_each_article_once_after_restart(
    spark, awkward_dir, out_dir, stored
):
    with stopped("before", after_others=1):
        warehouse.news_warehouse_load(spark, awkward_dir, out_dir)
    assert set(Store(spark, out_dir).entries) == set(load.DIMENSIONS)
    for _ in range(2):
        warehouse.news_warehouse_load(spark, awkward_dir, out_dir)
        actual_df = stored(load.ARTICLES).unionByName(
            stored(load.QUARANTINE).drop("reasons")
        )
        expected_df = read_export(spark, awkward_dir, "news").fillna(load.DEFAULTS)
        assert_rows_equal(actual_df, expected_df.collect())


def test_load_fails_on_export_schema_mismatch(spark, awkward_dir, tmp_path, out_dir):
    data_dir = write_exports(tmp_path, **dict.fromkeys(load.DIMENSIONS, ()))
    read_export(spark, awkward_dir, "news").drop("url").write.parquet(
        f"{data_dir}/news.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="url"):
        warehouse.news_warehouse_load(spark, data_dir, out_dir)
    assert not Store(spark, out_dir).entries


@pytest.fixture
def news(spark):
    days = ["2024-09-30", "2024-11-01", "2024-11-30", "2025-01-01", "2025-03-02"]
    rows = [(news_id, datetime.fromisoformat(day)) for news_id, day in enumerate(days)]
    return spark.createDataFrame(rows, "news_id bigint, publish_date timestamp_ntz")


@pytest.fixture
def monthly(spark, out_dir, news):
    articles = partitions.MonthlyArticles(Store(spark, out_dir))
    articles.load(news)
    return articles


def get_partition_uris(articles):
    return {name: folder.uri for name, folder in articles.table.partitions().items()}


def ids(articles):
    return sorted(row.news_id for row in articles.table.read().collect())


def test_every_partition_has_directory_and_is_included_in_usage_stats(monthly):
    month_partitions = [f"news_2024_{month:02d}" for month in range(9, 13)]
    assert list(get_partition_uris(monthly)) == [*month_partitions, "news_future"]
    assert all(folder.exists() for folder in monthly.table.partitions().values())
    assert_rows_equal(
        partitions.partition_usage(monthly.distribution()), [(5, 3, 60.0, 1, 0, 2)]
    )


def test_reloading_month_overwrites_only_its_partition(monthly, news):
    before = get_partition_uris(monthly)
    monthly.load_month(news.filter("news_id <> 1"), datetime(2024, 11, 15))
    rewritten = [
        name for name, uri in get_partition_uris(monthly).items() if uri != before[name]
    ]
    assert rewritten == ["news_2024_11"]
    assert ids(monthly) == [0, 2, 3, 4]


def test_reloading_month_in_catch_all_partition_preserves_other_months(monthly, news):
    monthly.load_month(news.filter("news_id <> 3"), datetime(2025, 3, 1))
    assert ids(monthly) == [0, 1, 2, 3, 4]


def test_initial_single_month_load_creates_catch_all_partition(spark, awkward_dir):
    stats_df = warehouse.monthly_partition_load(
        spark, awkward_dir, month=datetime(2024, 3, 1)
    )
    assert_rows_equal(
        stats_df.drop("row_count"), [("news_2024_03", 100.0), ("news_future", 0.0)]
    )


def test_create_partition_skips_months_already_covered(monthly):
    months = [
        datetime(2022, 12, 1),
        datetime(2022, 12, 9),
        datetime(2024, 11, 1),
        AS_OF,
    ]
    assert [monthly.create_partition(month) for month in months] == [
        True,
        False,
        False,
        False,
    ]
    assert ids(monthly) == [0, 1, 2, 3, 4]


def test_interrupted_partition_split_can_be_retried_without_data_loss(monthly, news):
    before = get_partition_uris(monthly)
    with stopped("before"):
        monthly.split_catch_all()
    assert get_partition_uris(monthly) == before

    monthly.split_catch_all()
    after = get_partition_uris(monthly)
    assert before.items() - after.items() == {("news_future", before["news_future"])}
    assert after.keys() - before.keys() == {"news_2025_01", "news_2025_03"}
    monthly.split_catch_all()
    assert get_partition_uris(monthly) == after

    monthly.load_month(news, datetime(2025, 3, 1))
    assert get_partition_uris(monthly).keys() == after.keys()
    assert ids(monthly) == [0, 1, 2, 3, 4]


def test_failed_refresh_preserves_previous_summaries(
    spark, awkward_dir, empty_dir, out_dir
):
    previous_rows = warehouse.summary_tables_refresh(
        spark, awkward_dir, out_dir
    ).collect()
    with stopped("before"):
        warehouse.summary_tables_refresh(spark, empty_dir, out_dir)
    assert_rows_equal(summaries.read_summaries(Store(spark, out_dir)), previous_rows)
    assert warehouse.summary_tables_refresh(spark, empty_dir, out_dir).isEmpty()


def test_audit_records_pass_or_fail_for_each_checked_column(
    spark, data_dir, out_dir, stored
):
    violations = warehouse.constraint_audit(spark, data_dir, out_dir).collect()
    results = {
        row.checked_column: row.verdict
        for row in stored(audit.CONSTRAINT_RESULTS).collect()
    }
    failed_columns = {row.checked_column for row in violations}
    assert len(results) == 12
    assert results == {
        column: "fail" if column in failed_columns else "pass" for column in results
    }


def test_only_counters_outlive_cache_snapshot_ttl(
    spark, awkward_dir, empty_dir, out_dir, stored
):
    articles = warehouse.article_cache_snapshot(spark, awkward_dir, out_dir).collect()
    store = Store(spark, out_dir)
    assert cache.read_unexpired_entries(
        store, AS_OF + timedelta(minutes=59)
    ).count() == 2 * len(articles)
    counters = [(article.views_key, str(article.views), None) for article in articles]
    assert_rows_equal(
        cache.read_unexpired_entries(store, AS_OF + timedelta(hours=1)), counters
    )
    assert_rows_equal(
        stored(cache.LEADERBOARD), [(row.news_id, row.views) for row in articles]
    )
    expected_fields = ["id", "title", "category", "published_at", "views"]
    assert all(
        list(json.loads(article.article_json)) == expected_fields
        for article in articles
    )

    warehouse.article_cache_snapshot(spark, empty_dir, out_dir)
    assert stored(cache.ENTRIES).isEmpty() and stored(cache.LEADERBOARD).isEmpty()


def test_incremental_merge_applies_each_event_once(
    spark, awkward_dir, tmp_path, out_dir, stored
):
    messages = read_export_rows(awkward_dir, "topic_messages")
    older = [m for m in messages if m["appended_at"] < AS_OF - timedelta(hours=12)]
    newer = [m for m in messages if m not in older]
    data_dir = write_exports(
        tmp_path, news=read_export_rows(awkward_dir, "news"), topic_messages=older
    )
    warehouse.live_counter_merge(spark, data_dir, out_dir)
    write_exports(tmp_path, topic_messages=newer)
    with stopped("after"):
        warehouse.live_counter_merge(spark, data_dir, out_dir)
    merged_df = warehouse.live_counter_merge(spark, data_dir, out_dir)
    assert_matches_sql(merged_df, SQL_FILES["live_counter_merge"], data_dir)

    unchanged_columns = ["news_id", "body", "category_id", "url", "publish_date"]
    source_df = read_export(spark, data_dir, "news").select(unchanged_columns)
    assert source_df.exceptAll(
        stored(load.ARTICLES).select(unchanged_columns)
    ).isEmpty()
    orphans_df = stored(live_counters.ORPHANED_EVENTS)
    assert orphans_df.join(merged_df, "news_id").isEmpty()
    assert (
        orphans_df.count()
        == orphans_df.select(count_distinct("event_id")).first()[0]
        > 0
    )


def test_merge_updates_reports_and_defers_views_until_article_exists(spark, tmp_path):
    def merge_events(*events):
        messages = [
            {
                "appended_at": AS_OF + timedelta(seconds=second),
                "msg_value": json.dumps(
                    {
                        "eventId": str(second),
                        "eventType": event_type,
                        "payload": {"articleId": article_id},
                    }
                ),
            }
            for second, event_type, article_id in events
        ]
        write_exports(tmp_path, topic_messages=messages)
        return warehouse.live_counter_merge(spark, data_dir, data_dir)

    news = [
        {
            "news_id": n,
            "title": "t",
            "body": "b",
            "views_count": 5,
            "publish_date": AS_OF,
        }
        for n in (1, 2)
    ]
    data_dir = write_exports(tmp_path, news=news, **dict.fromkeys(load.DIMENSIONS, ()))
    warehouse.news_warehouse_load(spark, data_dir, data_dir)
    merge_events(
        (7, "ArticleViewed", 1), (8, "ArticleDeleted", 2), (9, "ArticleViewed", 3)
    )
    merged_df = merge_events((1, "ArticlePublished", 3), (2, "ArticleViewed", 1))
    report_df = reports.most_viewed_articles(spark, data_dir).select(
        "news_id", "views_count"
    )
    assert report_df.collect() == [(1, 7), (3, 1)]
    assert [
        row.updated_at.second for row in merged_df.orderBy("news_id").collect()
    ] == [7, 8, 9]
