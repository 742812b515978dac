"""Publishing activity reports by time period and tag."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, hour, month, trunc, weekofyear

from presslake.functions.ratios import half_away
from presslake.functions.times import add_months, at
from presslake.reports.measures import (
    aggregate_article_totals,
    grand_total,
    mean_views,
    read_news_since,
)
from presslake.site import get_current_time
from presslake.sources.tables import read_table


def weekly_publication_stats(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return weekly article counts and views for the last three months.

    Groups by calendar year and ISO week number, so a week spanning New Year produces two rows.
    """
    as_of = as_of or get_current_time()
    news = read_news_since(spark, data_dir, add_months(as_of, -3))
    year = F.year("publish_date").alias("publish_year")
    week = weekofyear("publish_date").alias("publish_week")
    return aggregate_article_totals(news, year, week).select(
        "publish_year",
        "publish_week",
        "articles_count",
        col("total_views").alias("weekly_views"),
        mean_views(2).alias("avg_views_per_article"),
    )


def hourly_publication_share(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return article count, share and average views by hour of day for the last six months."""
    as_of = as_of or get_current_time()
    news = read_news_since(spark, data_dir, add_months(as_of, -6))
    share = half_away.percent("articles_count", grand_total("articles_count"), 2)
    return aggregate_article_totals(
        news, hour("publish_date").alias("hour_of_day")
    ).select(
        "hour_of_day",
        col("articles_count").alias("news_count"),
        mean_views(1).alias("avg_views"),
        share.alias("percent_of_total"),
    )


def monthly_activity(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return monthly article counts and views for the last 12 months."""
    as_of = as_of or get_current_time()
    return _aggregate_by_month(read_news_since(spark, data_dir, add_months(as_of, -12)))


def monthly_cumulative_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly article counts and views, with an all-time running total of views."""
    cumulative_window = Window.orderBy("publish_year", "publish_month")
    monthly_totals = _aggregate_by_month(read_table(spark, data_dir, "news"))
    return monthly_totals.withColumn(
        "cumulative_views", F.sum("monthly_views").over(cumulative_window)
    )


def _aggregate_by_month(news: DataFrame) -> DataFrame:
    return aggregate_article_totals(
        news, trunc("publish_date", "month").alias("month")
    ).select(
        F.year("month").alias("publish_year"),
        month("month").alias("publish_month"),
        "articles_count",
        col("total_views").alias("monthly_views"),
        mean_views().alias("avg_views"),
    )


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of article links per tag and the average views across those links."""
    news_tags = read_table(spark, data_dir, "news_tags")
    tagged_news = news_tags.join(read_table(spark, data_dir, "news"), "news_id")
    return (
        aggregate_article_totals(tagged_news, "tag_id")
        .join(read_table(spark, data_dir, "tags"), "tag_id")
        .select(
            "tag_id",
            "tag_name",
            col("articles_count").alias("usage_count"),
            mean_views().alias("avg_views"),
        )
    )


def headline_watch(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "%technology%",
    as_of: datetime | None = None,
) -> DataFrame:
    """Count articles with a title matching a ``LIKE`` pattern or created within the last hour."""
    as_of = as_of or get_current_time()
    matches_pattern = col("title").like(pattern)
    is_recent = col("created_at") > at(as_of - timedelta(hours=1))
    return read_table(spark, data_dir, "news").agg(
        count_if(matches_pattern).alias("matching_articles"),
        count_if(is_recent).alias("recent_articles"),
        count_if(matches_pattern | is_recent).alias("watched_articles"),
    )
