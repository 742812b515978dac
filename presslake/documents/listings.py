"""Article, category and author listings served by the site."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
)

from presslake.documents.collection import (
    read_active_documents,
    author_email,
    author_name,
    aggregate_document_totals,
)
from presslake.functions.ratios import half_even, zero_unless_positive
from presslake.operators.top import top_n, top_n_per_group
from presslake.site import get_current_time
from presslake.sources.scratch import materialize


def top_articles_listing(
    spark: SparkSession, data_dir: str, category: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the most viewed active documents for one category, or per category and overall.

    The overall top N is a subset of the per-category top N, so both need only one scan.
    """
    articles = read_active_documents(spark, data_dir).select(
        "doc_id",
        "category",
        "title",
        "metrics.views",
        "metrics.likes",
        "metadata.publish_date",
        col("outlet.name").alias("source_name"),
        "author.first_name",
        "author.last_name",
    )
    sort_order = [desc("views"), "doc_id"]

    def build_listing(name: str, ranked: DataFrame) -> DataFrame:
        return ranked.select(
            lit(name).alias("listing"), "doc_id", "place", *articles.columns[1:]
        )

    if category is not None:
        category_articles = articles.filter(col("category") == category)
        return build_listing("category", top_n(category_articles, sort_order, limit))
    top_per_category = materialize(
        top_n_per_group(articles, ["category"], sort_order, limit)
    )
    return build_listing("all", top_n(top_per_category, sort_order, limit)).unionByName(
        build_listing("category", top_per_category.filter(isnotnull("category")))
    )


def category_teasers(
    spark: SparkSession, data_dir: str, category: str = "sports", limit: int = 10
) -> DataFrame:
    """Return teasers for a category's most viewed documents, with image, rating and comments."""
    return (
        read_active_documents(spark, data_dir)
        .filter(col("category") == category)
        .select(
            "doc_id",
            "title",
            "metrics.views",
            "metrics.comments_count",
            "metadata.publish_date",
            "media.featured_image",
            col("ratings.average").alias("rating"),
            col("reader_comments.body").alias("comment_bodies"),
        )
        .orderBy(desc("views"), "doc_id")
        .limit(limit)
    )


def recent_category_stats(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Aggregate views, likes and engagement per category for recent active documents."""
    as_of = as_of or get_current_time()
    documents = read_active_documents(spark, data_dir, as_of - timedelta(days=days))
    totals = aggregate_document_totals(
        documents, "category", avg_views=half_even.mean("metrics.views", 2)
    )
    return totals.select(
        "category",
        col("articles_count").alias("total_articles"),
        "total_views",
        "total_likes",
        "avg_views",
        half_even.percent("total_likes", "total_views", 2).alias("engagement_rate"),
    )


def top_authors_listing(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 1, 1),
    min_articles: int = 2,
    limit: int = 20,
) -> DataFrame:
    """Return the top authors by total views.

    Each row includes article and category counts, engagement rate and the latest publish date.
    """
    totals = aggregate_document_totals(
        read_active_documents(spark, data_dir, since),
        author_email(),
        author_name(),
        max_views=F.max("metrics.views"),
        categories_covered=count_distinct("category"),
        last_article_date=F.max("metadata.publish_date"),
    )
    engagement_rate = half_even.percent("total_likes", "total_views", 2)
    return (
        totals.filter(col("articles_count") >= min_articles)
        .orderBy(
            desc("total_views"),
            asc_nulls_last("author_email"),
            asc_nulls_last("author_name"),
        )
        .limit(limit)
        .select(
            "author_email",
            "author_name",
            "articles_count",
            "total_views",
            "total_likes",
            "max_views",
            half_even.ratio("total_views", "articles_count", 2).alias(
                "avg_views_per_article"
            ),
            zero_unless_positive("total_views", engagement_rate).alias(
                "engagement_rate"
            ),
            "categories_covered",
            "last_article_date",
        )
    )
