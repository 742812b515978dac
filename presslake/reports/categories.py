"""Reports aggregated by category."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnotnull, lag, trunc

from presslake.functions.columns import fill_null
from presslake.functions.ratios import half_away
from presslake.functions.times import add_months, month_label
from presslake.reports.measures import (
    aggregate_article_totals,
    read_categorized_news_since,
    engagement_rate,
    grand_total,
    mean_views,
    read_news_since,
    aggregate_by_dimension,
)
from presslake.site import get_current_time
from presslake.sources.tables import read_table


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time article counts, views and likes per category for active articles."""
    active_news = read_table(spark, data_dir, "news").filter("is_active")
    return aggregate_by_dimension(
        active_news, read_table(spark, data_dir, "categories"), "category_id"
    ).select(
        "category_id",
        "category_name",
        "articles_count",
        "total_views",
        mean_views().alias("avg_views"),
        "max_views",
        "total_likes",
    )


def weekly_category_stats(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return weekly articles, views, likes and shares per category for the last three months."""
    as_of = as_of or get_current_time()
    news = read_categorized_news_since(spark, data_dir, add_months(as_of, -3))
    week_start = trunc("publish_date", "week").alias("week_start")
    return aggregate_article_totals(news, week_start, "category_name").select(
        "week_start",
        "category_name",
        col("articles_count").alias("news_count"),
        "total_views",
        mean_views().alias("avg_views"),
        "total_likes",
        "total_shares",
    )


def category_activity_last_month(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the last month's article counts and views per category, including empty categories."""
    as_of = as_of or get_current_time()
    totals = aggregate_article_totals(
        read_news_since(spark, data_dir, add_months(as_of, -1)), "category_id"
    )
    return (
        read_table(spark, data_dir, "categories")
        .join(totals, "category_id", "left")
        .select(
            "category_id",
            "category_name",
            fill_null("articles_count", 0).alias("articles_count"),
            "total_views",
            mean_views(2).alias("avg_views"),
        )
    )


def category_last_day_activity(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate active articles from the last 24 hours by category for the monitoring dashboard."""
    as_of = as_of or get_current_time()
    news = read_categorized_news_since(
        spark, data_dir, as_of - timedelta(hours=24)
    ).filter("is_active")
    return aggregate_article_totals(news, "category_name").select(
        "category_name",
        col("articles_count").alias("news_last_24h"),
        "total_views",
        "total_likes",
        mean_views(1).alias("avg_views"),
        "max_views",
    )


def category_kpi_board(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return dashboard KPIs per category for the last three months.

    Market share is a category's percentage of all views, including those of uncategorized articles.
    """
    as_of = as_of or get_current_time()
    news = read_categorized_news_since(
        spark, data_dir, add_months(as_of, -3), how="left"
    )
    market_share = half_away.percent("total_views", grand_total("total_views"), 1)
    totals = aggregate_article_totals(news, "category_name").withColumn(
        "views_market_share", market_share
    )
    return totals.filter(isnotnull("category_name")).select(
        "category_name",
        col("articles_count").alias("total_articles"),
        "total_views",
        "total_likes",
        "total_shares",
        mean_views(1).alias("avg_views_per_article"),
        "views_market_share",
        engagement_rate(2),
    )


def category_growth_trends(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return month-over-month article and view growth per category for the last six months.

    Each month is compared with the most recent earlier month in which the category had articles.
    """
    as_of = as_of or get_current_time()
    news = read_categorized_news_since(spark, data_dir, add_months(as_of, -6))
    month = trunc("publish_date", "month").alias("month")
    category_window = Window.partitionBy("category_name").orderBy("month")

    def growth_percent(metric_col: str) -> Column:
        previous = lag(metric_col).over(category_window)
        return half_away.percent(col(metric_col) - previous, previous, 1)

    return aggregate_article_totals(news, "category_name", month).select(
        "category_name",
        month_label("month").alias("publish_month"),
        col("articles_count").alias("news_count"),
        "total_views",
        growth_percent("articles_count").alias("news_growth_percent"),
        growth_percent("total_views").alias("views_growth_percent"),
    )
