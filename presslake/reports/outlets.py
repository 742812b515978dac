"""Reports aggregated by news source."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, when

from presslake.functions.ratios import half_away
from presslake.functions.times import add_months
from presslake.reports.measures import (
    aggregate_article_totals,
    engagement_rate,
    grand_total,
    mean_views,
    read_news_since,
    aggregate_by_dimension,
)
from presslake.site import get_current_time
from presslake.sources.tables import read_table


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time article counts, views and likes per source."""
    news = read_table(spark, data_dir, "news")
    return aggregate_by_dimension(
        news, read_table(spark, data_dir, "sources"), "source_id"
    ).select(
        "source_id",
        "source_name",
        "articles_count",
        "total_views",
        mean_views().alias("avg_views"),
        "max_views",
        "total_likes",
    )


def source_efficiency(
    spark: SparkSession, data_dir: str, min_articles: int = 11
) -> DataFrame:
    """Return all-time mean views and engagement for sources with at least ``min_articles``."""
    news = read_table(spark, data_dir, "news")
    return (
        aggregate_by_dimension(
            news, read_table(spark, data_dir, "sources"), "source_id"
        )
        .filter(col("articles_count") >= min_articles)
        .select(
            "source_id",
            "source_name",
            "country",
            "articles_count",
            "total_views",
            mean_views(2).alias("avg_views"),
            engagement_rate(2),
        )
    )


def source_engagement_ranking(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    min_articles: int = 10,
    limit: int = 15,
) -> DataFrame:
    """Return the top sources by engagement rate for articles from the last 12 months."""
    as_of = as_of or get_current_time()
    news = read_news_since(spark, data_dir, add_months(as_of, -12))
    return (
        aggregate_by_dimension(
            news, read_table(spark, data_dir, "sources"), "source_id"
        )
        .filter(col("articles_count") >= min_articles)
        .select(
            "source_id",
            "source_name",
            "country",
            col("articles_count").alias("total_news"),
            "total_views",
            "total_likes",
            mean_views(1).alias("avg_views_per_news"),
            engagement_rate(3),
        )
        .orderBy(desc("engagement_rate"), "source_id")
        .limit(limit)
    )


def source_weekly_market_share(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return metrics and market share per source for the last seven days.

    Market share is a source's percentage of all articles, including those with no matching source.
    """
    as_of = as_of or get_current_time()
    news = read_news_since(spark, data_dir, as_of - timedelta(days=7))
    sources = read_table(spark, data_dir, "sources")
    matched_source_id = when(isnotnull("source_name"), col("source_id")).alias(
        "source_id"
    )
    totals = aggregate_article_totals(
        news.join(sources, "source_id", "left"), matched_source_id, "source_name"
    )
    market_share = half_away.percent("articles_count", grand_total("articles_count"), 2)
    totals_with_share = totals.withColumn("market_share_percent", market_share)
    return totals_with_share.filter(isnotnull("source_id")).select(
        "source_id",
        "source_name",
        col("articles_count").alias("weekly_articles"),
        col("total_views").alias("weekly_views"),
        mean_views(1).alias("avg_views_per_article"),
        engagement_rate(3),
        "market_share_percent",
    )
