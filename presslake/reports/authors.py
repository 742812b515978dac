"""Reports with one row per registered author. Authors sharing a name or email are not merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc

from presslake.functions.columns import fill_null
from presslake.functions.text import full_name
from presslake.operators.ordered import with_row_number
from presslake.reports.measures import (
    aggregate_article_totals,
    mean_views,
    aggregate_by_dimension,
)
from presslake.sources.tables import read_table


def read_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``author_id`` and full ``author_name`` of each author."""
    authors = read_table(spark, data_dir, "authors")
    return authors.select("author_id", full_name().alias("author_name"))


def author_summary(
    spark: SparkSession, data_dir: str, min_articles: int = 11
) -> DataFrame:
    """Return all-time article, view and like counts for authors with at least ``min_articles``."""
    news = read_table(spark, data_dir, "news")
    return (
        aggregate_by_dimension(news, read_author_names(spark, data_dir), "author_id")
        .filter(col("articles_count") >= min_articles)
        .select(
            "author_id",
            "author_name",
            "articles_count",
            "total_views",
            mean_views().alias("avg_views"),
            "max_views",
            "total_likes",
        )
    )


def most_viewed_authors(
    spark: SparkSession, data_dir: str, limit: int = 15
) -> DataFrame:
    """Return the top authors by total views, with no minimum article count."""
    news = read_table(spark, data_dir, "news")
    return (
        aggregate_by_dimension(news, read_author_names(spark, data_dir), "author_id")
        .orderBy(desc("total_views"), "author_id")
        .limit(limit)
        .select(
            "author_id",
            "author_name",
            "articles_count",
            "total_views",
            mean_views(2).alias("avg_views"),
            "total_likes",
        )
    )


def most_prolific_authors(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top authors by article count, using 0 for authors with no articles."""
    totals = aggregate_article_totals(read_table(spark, data_dir, "news"), "author_id")
    return (
        read_author_names(spark, data_dir)
        .join(totals, "author_id", "left")
        .select(
            "author_id",
            "author_name",
            fill_null("articles_count", 0).alias("articles_count"),
            mean_views().alias("avg_views"),
        )
        .orderBy(desc("articles_count"), "author_id")
        .limit(limit)
    )


def author_output_stats(
    spark: SparkSession, data_dir: str, min_articles: int = 5
) -> DataFrame:
    """Return article, category and engagement stats for authors with at least ``min_articles``.

    Authors are ranked separately by total views and by article count.
    """
    totals = aggregate_by_dimension(
        read_table(spark, data_dir, "news"),
        read_author_names(spark, data_dir),
        "author_id",
        categories_covered=count_distinct("category_id"),
    )
    stats = totals.filter(col("articles_count") >= min_articles).select(
        "author_id",
        "author_name",
        col("articles_count").alias("articles_written"),
        "categories_covered",
        "total_views",
        mean_views(1).alias("avg_views_per_article"),
        "max_views",
        "total_likes",
    )
    ranked_by_views = with_row_number(
        stats, [], [desc("total_views"), "author_id"], "views_place"
    )
    return with_row_number(
        ranked_by_views, [], [desc("articles_written"), "author_id"], "output_place"
    )
