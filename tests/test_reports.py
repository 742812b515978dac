"""Tests for report parameters, query plans and stored outputs."""

from datetime import datetime

import pytest

from presslake import reports
from presslake.plans.measure import get_file_scans
from presslake.reports import management
from tests.support.compare import assert_rows_equal
from tests.support.exports import write_exports


@pytest.mark.parametrize(
    "report",
    [
        reports.author_summary,
        reports.category_growth_trends,
        reports.category_kpi_board,
        reports.category_summary,
        reports.hourly_publication_share,
        reports.monthly_cumulative_views,
        reports.source_weekly_market_share,
    ],
)
def test_report_scans_articles_once_and_prunes_text_columns(spark, sample_dir, report):
    (scan,) = [
        s
        for s in get_file_scans(report(spark, sample_dir))
        if "views_count" in s.read_schema
    ]
    assert "title" not in scan.read_schema and "body" not in scan.read_schema


def test_date_and_active_filters_are_pushed_down(spark, sample_dir):
    filters = get_file_scans(reports.category_last_day_activity(spark, sample_dir))[
        0
    ].pushed_filters
    assert (
        "GreaterThanOrEqual(publish_date" in filters
        and "EqualTo(is_active,true)" in filters
    )


def test_weekly_stats_respect_as_of_and_split_at_year_boundary(spark, tmp_path):
    days = [datetime(2024, 10, 4), datetime(2024, 12, 30), datetime(2025, 1, 1)]
    news = [{"publish_date": day, "views_count": 4} for day in days]
    data_dir = write_exports(tmp_path, news=news)
    actual = reports.weekly_publication_stats(
        spark, data_dir, as_of=datetime(2025, 1, 5)
    )
    assert_rows_equal(actual, [(2024, 1, 1, 4, 4.0), (2025, 1, 1, 4, 4.0)])


def test_management_report_is_stored_as_metric_list_and_json(
    spark, data_dir, out_dir, stored
):
    report = (
        reports.management_summary_report(spark, data_dir, out_dir).first().asDict()
    )
    metric_rows = [
        (name, None if value is None else str(value)) for name, value in report.items()
    ]
    assert_rows_equal(stored(management.METRIC_LIST), metric_rows)
    assert_rows_equal(
        stored(management.DASHBOARD_JSON), [("last_month", *list(report.values())[:6])]
    )
