"""Tests that compare reports with hand-computed results on a small synthetic dataset."""

from datetime import date, datetime, timedelta, timezone

import pytest

from presslake import site
from presslake.cli import discover_jobs
from tests.support.compare import assert_rows_equal
from tests.support.exports import write_exports


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def document(
    doc_id,
    title,
    category,
    outlet,
    author,
    metrics,
    publish_date,
    tags,
    body,
    content_hash,
):
    """Build an article document. Of the four test documents, only doc_id 4 is inactive."""
    return {
        "doc_id": doc_id,
        "title": title,
        "category": category,
        "body": body,
        "content_hash": content_hash,
        "outlet": table("name country", outlet.split())[0],
        "author": table("name email", author.split())[0],
        "metrics": table("views likes", metrics)[0],
        "metadata": {
            "publish_date": publish_date,
            "is_active": doc_id < 4,
            "tags": tags,
        },
    }


JANUARY = datetime(2025, 1, 1)
MARCH = datetime(2025, 3, 12)

SITE_TABLES = {
    "categories": table(
        "category_id category_name", (1, "technology"), (2, "sports"), (3, "local")
    ),
    "sources": table(
        "source_id source_name country reliability",
        (1, "Ovrelun Wire", "UK", 9),
        (2, "Post", "USA", 5),
    ),
    "authors": table(
        "author_id first_name last_name email rating country source_id",
        (1, "Ann", "Lee", "a@site.example", 8.5, "USA", 1),
        (2, "Bo", "Ray", "b@site.example", 8.0, "USA", 2),
    ),
    "news": table(
        "news_id title category_id source_id author_id publish_date"
        " views_count likes_count is_active",
        (1, "A", 1, 1, 1, datetime(2024, 12, 30, 9), 1430, 13, True),
        (2, "B", 1, 1, 1, datetime(2025, 3, 1, 9), 300, 30, True),
        (3, "C", 1, 2, 2, datetime(2025, 3, 8, 9), 300, 0, True),
        (4, "D", 2, 1, 1, datetime(2025, 3, 10, 18), None, 5, True),
        (5, "E", 2, 2, 2, datetime(2025, 3, 14, 18), 600, 6, False),
        (6, "F", None, None, None, datetime(2025, 3, 14, 18), 900, None, True),
    ),
    "tags": table("tag_id tag_name", (1, "ai"), (2, "ai"), (3, "Cup")),
    "news_tags": table("news_id tag_id", (2, 1), (2, 2), (2, 3), (5, 3), (5, 99)),
    "news_comments": table(
        "comment_id news_id body parent_comment_id is_approved created_at"
        " article_title likes user_name",
        (1, 2, "abc", None, True, JANUARY, "Moon", 4, "eve"),
        (2, 2, "😀😀", 1, True, MARCH, "Moon", 1, "eve"),
        (3, 5, None, 2, False, MARCH, "Goal", None, "max"),
        (4, 99, "a reply to itself", 4, True, MARCH, "Gone", 9, "max"),
    ),
    "article_docs": [
        document(
            1,
            "Moon",
            "space",
            "Wire UK",
            "Ann a",
            (100, 10),
            MARCH,
            [*"xy"],
            "a" * 120,
            "h",
        ),
        document(
            2,
            "Moon",
            "sports",
            "Wire US",
            "Ann a",
            (300, 3),
            MARCH,
            [*"xx"],
            "b" * 120,
            "h",
        ),
        document(
            3,
            "Goal",
            "sports",
            "Post US",
            "Bo b",
            (50, 2),
            JANUARY,
            [None],
            "c" * 100,
            "i",
        ),
        document(
            4,
            "Old",
            "sports",
            "Post US",
            "Ann c",
            (600, 7),
            MARCH,
            ["y"],
            "d" * 100,
            None,
        ),
    ],
    "tuning_steps": table(
        "step_id optimization_name step_name execution_time_ms records_affected created_at",
        (1, "nightly", "prepare", 10, 100, MARCH),
        (2, "nightly", "prepare", 30, None, JANUARY),
        (3, "nightly", "index", None, 5, MARCH),
        (4, "weekly", "prepare", 35, 7, JANUARY),
    ),
}

# Parameter overrides for jobs whose default thresholds this small dataset does not meet.
JOB_OPTIONS = {
    "author_output_stats": {"min_articles": 2},
    "headline_watch": {"pattern": "B%"},
    "source_efficiency": {"min_articles": 3},
    "source_engagement_ranking": {"min_articles": 2},
    "top_articles_of_month": {"views_above": 100},
}

# Job name -> (columns to compare, expected rows).
EXPECTED_UNORDERED = {
    "article_view_ranks": (
        "news_id rank_in_category global_rank",
        [(1, 1, 1), (2, 2, 2), (3, 2, 2), (4, 1, 3)],
    ),
    "views_moving_average": (
        "news_id moving_avg_7_rows moving_avg_7_days",
        [
            (2, 300.0, 300.0),
            (3, 300.0, 300.0),
            (4, 300.0, 300.0),
            (5, 400.0, 600.0),
            (6, 525.0, 600.0),
        ],
    ),
    "article_share_of_category": (
        "news_id category_views percent_of_category",
        [(1, 2030, 70.44), (2, 2030, 14.78), (3, 2030, 14.78), (5, 600, 100.0)],
    ),
    "author_previous_article_diff": (
        "news_id prev_views views_diff",
        [
            (1, None, None),
            (2, 1430, -1130),
            (4, 300, None),
            (3, None, None),
            (5, 300, 300),
        ],
    ),
    "monthly_cumulative_views": (
        "publish_month articles_count avg_views cumulative_views",
        [(12, 1, 1430.0, 1430), (3, 5, 525.0, 3530)],
    ),
    "category_growth_trends": (
        "category_name news_count news_growth_percent views_growth_percent",
        [
            ("technology", 1, None, None),
            ("technology", 2, 100.0, -58.0),
            ("sports", 2, None, None),
        ],
    ),
    "category_kpi_board": (
        "category_name avg_views_per_article views_market_share engagement_rate",
        [("technology", 676.7, 57.5, 2.12), ("sports", 600.0, 17.0, 1.83)],
    ),
    "category_activity_last_month": (
        "category_name articles_count total_views",
        [("technology", 2, 600), ("sports", 2, 600), ("local", 0, None)],
    ),
    "hourly_publication_share": (
        "hour_of_day avg_views percent_of_total",
        [(9, 676.7, 50.0), (18, 750.0, 50.0)],
    ),
    "weekly_publication_stats": (
        "publish_year publish_week weekly_views",
        [(2024, 1, 1430), (2025, 9, 300), (2025, 10, 300), (2025, 11, 1500)],
    ),
    "source_weekly_market_share": (
        "source_id weekly_views engagement_rate market_share_percent",
        [(1, None, None, 25.0), (2, 900, 0.667, 50.0)],
    ),
    "category_views_forecast": (
        "category_name monthly_trend forecast_views",
        [
            ("technology", 35.0, 1430 / 12 + 6.5 * 35),
            ("sports", 0.0, 0.0),
            ("local", 0.0, 0.0),
        ],
    ),
    "graph_pattern_lookups": (
        "lookup_name node_key",
        [
            *[("in_category", key) for key in "123"],
            *[("in_source", key) for key in "124"],
            ("with_tag", "2"),
            ("rated_authors", "a@site.example"),
            ("uk_staff", "a@site.example"),
            ("reliable_sources", "Ovrelun Wire"),
        ],
    ),
    "graph_article_counts": (
        "node_key articles_count total_views",
        [
            ("technology", 3, 2030),
            ("sports", 2, 600),
            ("Ovrelun Wire", 3, 1730),
            ("Post", 2, 900),
        ],
    ),
    "authors_linked_by_tag": (
        "author_email tag_name linked_authors",
        [("a@site.example", "Cup", 1), ("b@site.example", "Cup", 1)],
    ),
    "author_pairs_by_common_tags": (
        "author1 author2 common_tags",
        [
            ("a@site.example", "b@site.example", 1),
            ("b@site.example", "a@site.example", 1),
        ],
    ),
    "top_tag_article_lists": (
        "tag_name news_id articles_count",
        [("Cup", 2, 2), ("Cup", 5, 2), ("ai", 2, 1)],
    ),
    "monthly_activity": (
        "publish_year publish_month articles_count monthly_views avg_views",
        [(2024, 12, 1, 1430, 1430.0), (2025, 3, 5, 2100, 525.0)],
    ),
    "weekly_category_stats": (
        "week_start category_name news_count total_views",
        [
            (date(2024, 12, 30), "technology", 1, 1430),
            (date(2025, 2, 24), "technology", 1, 300),
            (date(2025, 3, 3), "technology", 1, 300),
            (date(2025, 3, 10), "sports", 2, 600),
        ],
    ),
    "source_summary": (
        "source_name articles_count total_views avg_views max_views total_likes",
        [("Ovrelun Wire", 3, 1730, 865.0, 1430, 48), ("Post", 2, 900, 450.0, 600, 6)],
    ),
    "source_efficiency": ("source_id avg_views engagement_rate", [(1, 865.0, 2.77)]),
    "author_output_stats": (
        "author_id articles_written categories_covered avg_views_per_article views_place",
        [(1, 3, 2, 865.0, 1), (2, 2, 2, 450.0, 2)],
    ),
    "tag_popularity": (
        "tag_id usage_count avg_views",
        [(1, 1, 300.0), (2, 1, 300.0), (3, 2, 450.0)],
    ),
    "headline_watch": (
        "matching_articles recent_articles watched_articles",
        [(1, 0, 1)],
    ),
    "comment_thread_depths": (
        "comment_id root_comment_id depth thread_size",
        [(1, 1, 0, 3), (2, 1, 1, 3), (3, 1, 2, 3), (4, None, None, None)],
    ),
    "recent_category_stats": (
        "category total_articles total_views engagement_rate",
        [("space", 1, 100, 10.0), ("sports", 1, 300, 1.0)],
    ),
    "duplication_stats": (
        "hash_column missing_hashes total_articles duplication_rate duplicate_pairs",
        [("content_hash", 1, 3, 33.33, 2), ("title_hash", 4, 0, None, 0)],
    ),
    "content_lookalike_groups": (
        "doc_id content_length group_size",
        [(1, 120, 2), (2, 120, 2)],
    ),
}
EXPECTED_ORDERED = {
    "top_commented_article_cards": (
        "news_id author_name tag_list comments_count avg_comment_length",
        [(5, "Bo Ray", "Cup", 1, None), (2, "Ann Lee", "Cup, ai", 2, 2.5)],
    ),
    "top_recent_article_cards": ("news_id", [(5,), (2,), (3,), (4,)]),
    "top_articles_of_week": ("news_id", [(5,), (3,), (4,)]),
    "most_viewed_articles": ("news_id", [(1,), (6,), (2,), (3,), (4,)]),
    "latest_articles_feed": (
        "news_id tag_list",
        [(4, None), (3, None), (2, "Cup, ai"), (1, None)],
    ),
    "latest_bylines": ("news_id", [(5,), (4,), (3,), (2,)]),
    "latest_tagged_articles": ("news_id tag_list", [(5, "Cup"), (2, "Cup, ai")]),
    "graph_article_cards": ("news_id", [(1,), (5,), (2,), (3,), (4,)]),
    "graph_busiest_authors": (
        "author_name avg_views",
        [("Ann Lee", 865.0), ("Bo Ray", 450.0)],
    ),
    "source_staff_ratings": (
        "source_name avg_rating",
        [("Ovrelun Wire", 8.5), ("Post", 8.0)],
    ),
    "graph_latest_articles": ("news_id", [(5,), (4,), (3,), (2,), (1,)]),
    "most_prolific_authors": (
        "author_id articles_count avg_views",
        [(1, 3, 865.0), (2, 2, 450.0)],
    ),
    "most_viewed_authors": (
        "author_id total_views total_likes",
        [(1, 1730, 48), (2, 900, 6)],
    ),
    "source_engagement_ranking": (
        "source_id engagement_rate",
        [(1, 2.775), (2, 0.667)],
    ),
    "top_articles_of_month": (
        "news_id engagement_rate",
        [(5, 1.0), (2, 10.0), (3, 0.0)],
    ),
    "latest_approved_comments": ("comment_id title", [(2, "B"), (1, "B")]),
    "most_liked_discussions": (
        "title category total_comments total_comment_likes unique_commenters",
        [("Moon", "space", 2, 5, 1), ("Goal", "sports", 1, 0, 1)],
    ),
    "top_document_tags": ("tag tag_usage_count", [("x", 3), ("y", 1)]),
    "category_teasers": ("doc_id views", [(2, 300), (3, 50)]),
    "author_engagement_lookup": (
        "author_email total_views categories_count engagement_rate",
        [("a", 400, 2, 2.0), ("b", 50, 1, 4.0)],
    ),
    "source_category_breakdown": (
        "source_name category country total_views",
        [
            ("Wire", "sports", "UK", 300),
            ("Wire", "space", "UK", 100),
            ("Post", "sports", "US", 50),
        ],
    ),
    "costliest_tuning_steps": (
        "optimization_name total_calls total_time_ms mean_time_ms total_rows",
        [("nightly", 2, 40, 20.0, 100), ("weekly", 1, 35, 35.0, 7)],
    ),
    "latest_tuning_steps": ("step_id", [(3,), (1,), (4,), (2,)]),
}


@pytest.fixture(scope="module")
def site_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("small"), **SITE_TABLES)


def run_report(spark, site_dir, name, columns):
    return discover_jobs()[name](spark, site_dir, **JOB_OPTIONS.get(name, {})).select(
        columns.split()
    )


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_report_returns_expected_rows(spark, site_dir, name):
    columns, expected_rows = EXPECTED_UNORDERED[name]
    assert_rows_equal(run_report(spark, site_dir, name, columns), expected_rows)


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_report_returns_expected_rows_in_order(spark, site_dir, many_tasks, name):
    columns, expected_rows = EXPECTED_ORDERED[name]
    assert run_report(spark, site_dir, name, columns).collect() == expected_rows


def test_current_time_defaults_to_system_clock(spark, site_dir, monkeypatch):
    monkeypatch.delenv(site.NOW_ENV_VAR)
    time_diff = datetime.now(timezone.utc) - site.get_current_time().replace(
        tzinfo=timezone.utc
    )
    assert abs(time_diff) < timedelta(minutes=1)
    assert discover_jobs()["top_articles_of_week"](spark, site_dir).isEmpty()
