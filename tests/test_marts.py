"""Tests for rebuilding, merging into and reading from the data marts."""

from datetime import date, datetime

import pytest

from presslake import marts
from presslake.marts import authors, daily
from tests.support.compare import assert_rows_equal
from tests.support.exports import read_export_rows, write_exports
from tests.support.faults import stopped


def document(day, views, category=None):
    publish_date = datetime.fromisoformat(day)
    return {
        "category": category,
        "metrics": {"views": views},
        "metadata": {"publish_date": publish_date, "is_active": True},
    }


@pytest.mark.parametrize(
    "build, table",
    [
        (marts.author_category_mart, authors.AUTHOR_CATEGORY_MART),
        (marts.author_category_day_mart, authors.AUTHOR_CATEGORY_DAY_MART),
        (marts.daily_category_mart, daily.DAILY_CATEGORY_MART),
    ],
)
def test_mart_rebuild_is_atomic(
    spark, awkward_dir, empty_dir, out_dir, stored, build, table
):
    original_rows = build(spark, awkward_dir, out_dir).collect()
    with stopped("before"):
        build(spark, empty_dir, out_dir)
    assert_rows_equal(stored(table), original_rows)
    assert build(spark, empty_dir, out_dir).isEmpty()


def test_author_category_day_mart_stores_row_count_and_top_rows(
    spark, sample_dir, out_dir, stored
):
    rows = marts.author_category_day_mart(spark, sample_dir, out_dir).collect()
    top_counts = sorted(row.articles_count for row in rows)[-5:]
    leaders_df = stored(authors.AUTHOR_CATEGORY_DAY_LEADERS).select(
        "articles_count", "mart_rows"
    )
    assert_rows_equal(leaders_df, [(count, len(rows)) for count in top_counts])


def test_merge_matches_null_authors_and_keeps_older_days(spark, tmp_path, out_dir):
    def refresh_mart(day):
        mart_df = marts.author_day_mart_refresh(
            spark, data_dir, out_dir, datetime.fromisoformat(day)
        )
        return (
            mart_df.orderBy("publish_day")
            .select("total_views", "merge_action")
            .collect()
        )

    first_batch = [document("2025-01-05", 1), document("2025-01-25", 2)]
    data_dir = write_exports(tmp_path, article_docs=first_batch)
    assert refresh_mart("2025-02-01") == [(1, "inserted"), (2, "inserted")]
    write_exports(
        tmp_path, article_docs=[document("2025-01-25", 4), document("2025-02-09", 8)]
    )
    assert refresh_mart("2025-02-10") == [(1, "kept"), (6, "replaced"), (8, "inserted")]
    assert refresh_mart("2025-02-10") == [(1, "kept"), (6, "replaced"), (8, "replaced")]


def test_daily_listing_reads_stored_mart(spark, tmp_path, empty_dir, out_dir):
    def get_views(**filters):
        listing_df = marts.daily_category_listing(spark, empty_dir, out_dir, **filters)
        return [row.total_views for row in listing_df.collect()]

    rows = [("2025-01-01", 9, "a"), ("2025-01-02", 1, "a"), ("2025-01-02", 5, "b")]
    data_dir = write_exports(tmp_path, article_docs=[document(*row) for row in rows])
    marts.daily_category_mart(spark, data_dir, out_dir)
    assert get_views() == [5, 1, 9]
    assert get_views(limit=1) == [5]
    assert get_views(category="a") == [1, 9]
    assert get_views(category="a", day=date(2025, 1, 1)) == [9]


def test_midday_refresh_preserves_full_day_aggregates(spark, tmp_path, out_dir):
    same_day_docs = [document("2025-01-10T08", 100), document("2025-01-10T20", 100)]
    data_dir = write_exports(tmp_path, article_docs=same_day_docs)
    for as_of in (datetime(2025, 2, day, 12) for day in (8, 9, 10)):
        mart_df = marts.author_day_mart_refresh(spark, data_dir, out_dir, as_of)
    assert_rows_equal(mart_df.select("articles_count", "total_views"), [(2, 200)])


def test_totals_check_detects_mismatches_between_mart_and_source(
    spark, awkward_dir, tmp_path, out_dir
):
    data_dir = write_exports(
        tmp_path, article_docs=read_export_rows(awkward_dir, "article_docs")
    )
    rows = marts.mart_totals_check(spark, data_dir, out_dir).collect()
    assert (
        all(row.matches for row in rows) and len({row.mart_name for row in rows}) == 4
    )
    write_exports(tmp_path, article_docs=[document("2023-05-05", 7)])
    mismatches_df = marts.mart_totals_check(spark, data_dir, out_dir).filter(
        "NOT matches"
    )
    assert_rows_equal(
        mismatches_df.selectExpr(
            "mart_name", "publish_day", "source_views - mart_views"
        ),
        [
            (authors.AUTHOR_CATEGORY_MART, None, 7),
            (authors.AUTHOR_CATEGORY_DAY_MART, date(2023, 5, 5), 7),
        ],
    )


def test_day_mart_check_flags_stale_orphaned_and_missing_rows(
    spark, tmp_path, out_dir, caplog
):
    days = ["2025-03-01", "2025-03-02", "2025-03-03", "2025-03-04"]
    previous_dir = write_exports(
        tmp_path / "then", article_docs=[document(day, 1) for day in days[:3]]
    )
    marts.author_day_mart_refresh(spark, previous_dir, out_dir)
    current_docs = [
        document(days[0], 1),
        document(days[1], 1, "sports"),
        document(days[3], 1),
    ]
    data_dir = write_exports(
        tmp_path / "now", article_docs=[*current_docs, document("2020-01-01", 1)]
    )
    with caplog.at_level("INFO", "presslake"):
        result_df = marts.check_author_day_mart(spark, data_dir, out_dir)
    statuses = [row.verdict for row in result_df.orderBy("publish_day").collect()]
    assert statuses == ["ok", "stale", "orphaned", "missing"]
    assert "'mart_rows': 3" in caplog.text and "'documents': 4" in caplog.text
    latest_day_df = marts.check_author_day_mart(
        spark, data_dir, out_dir, datetime(2025, 3, 4)
    )
    assert_rows_equal(latest_day_df.select("verdict"), [("missing",)])


def test_day_mart_check_logs_empty_mart(spark, empty_dir, tmp_path, out_dir, caplog):
    marts.author_day_mart_refresh(spark, empty_dir, out_dir)
    data_dir = write_exports(tmp_path, article_docs=[document("2020-01-01", 1)])
    result_df = marts.check_author_day_mart(spark, data_dir, out_dir)
    assert_rows_equal(result_df.select("verdict"), [("missing",)])
    assert "is empty" in caplog.text
