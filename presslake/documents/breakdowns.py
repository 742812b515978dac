"""Editorial statistics for active documents by tag, author, month and source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    min_by,
    size,
    trunc,
)

from presslake.documents.collection import (
    read_active_documents,
    author_email,
    aggregate_document_totals,
)
from presslake.functions.columns import fill_null, total
from presslake.functions.ratios import half_even
from presslake.functions.times import month_label
from presslake.sources.scratch import materialize
from presslake.sources.tables import read_table


def category_tag_usage(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the most frequent (category, tag) pairs with their total and average views."""
    return (
        _explode_tags(read_active_documents(spark, data_dir))
        .groupBy("category", "tag")
        .agg(
            count("*").alias("tag_usage_count"),
            total("views").alias("total_views"),
            half_even.mean("views", 2).alias("avg_views"),
        )
        .orderBy(desc("tag_usage_count"), asc_nulls_last("category"), "tag")
        .limit(limit)
    )


def top_document_tags(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the most frequent tags on active documents across all categories."""
    return (
        _explode_tags(read_active_documents(spark, data_dir))
        .groupBy("tag")
        .agg(count("*").alias("tag_usage_count"))
        .orderBy(desc("tag_usage_count"), "tag")
        .limit(limit)
    )


def _explode_tags(documents: DataFrame) -> DataFrame:
    document_tags = documents.select("category", "metrics.views", "metadata.tags")
    return document_tags.withColumn("tag", explode("tags")).filter(isnotnull("tag"))


def author_engagement_lookup(
    spark: SparkSession, data_dir: str, limit: int = 15
) -> DataFrame:
    """Return the most viewed authors, grouped by email, with their all-time engagement rate.

    The author name comes from the author's first active document. The rate covers all documents
    with that name, regardless of email, and defaults to 0 when it cannot be computed.
    """
    totals = aggregate_document_totals(
        read_active_documents(spark, data_dir),
        author_email(),
        author_name=min_by("author.name", "doc_id"),
        categories_count=size(collect_set("category")).cast("bigint"),
    )
    sort_order = [desc("total_views"), asc_nulls_last("author_email")]
    top_authors = materialize(
        totals.orderBy(*sort_order)
        .limit(limit)
        .select(
            "author_email",
            "author_name",
            "articles_count",
            "total_views",
            "categories_count",
            half_even.ratio("total_views", "articles_count", 2).alias("avg_views"),
        )
    )
    engagement_rates = (
        read_table(spark, data_dir, "article_docs")
        .select(
            col("author.name").alias("author_name"), "metrics.likes", "metrics.views"
        )
        .join(broadcast(top_authors), "author_name", "left_semi")
        .groupBy("author_name")
        .agg(half_even.percent(total("likes"), total("views"), 2).alias("rate"))
    )
    return (
        top_authors.join(broadcast(engagement_rates), "author_name", "left")
        .select(*top_authors.columns, fill_null("rate", 0.0).alias("engagement_rate"))
        .orderBy(*sort_order)
        .limit(limit)
    )


def monthly_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate document counts, views, likes, shares and engagement by month and category."""
    month = trunc("metadata.publish_date", "month").alias("month")
    views_denominator = greatest("total_views", lit(1))
    return aggregate_document_totals(
        read_active_documents(spark, data_dir), month, "category"
    ).select(
        month_label("month").alias("period"),
        "category",
        col("articles_count").alias("monthly_articles"),
        col("total_views").alias("monthly_views"),
        col("total_likes").alias("monthly_likes"),
        col("total_shares").alias("monthly_shares"),
        half_even.percent("total_likes", views_denominator, 2).alias("engagement_rate"),
    )


def source_category_breakdown(
    spark: SparkSession, data_dir: str, limit: int = 25
) -> DataFrame:
    """Return the most viewed (source, category) pairs.

    A source's country can vary between documents, so the value from its first document is used.
    """
    totals = aggregate_document_totals(
        read_active_documents(spark, data_dir),
        col("outlet.name").alias("source_name"),
        "category",
        first_doc_id=F.min("doc_id"),
    )
    source_first_doc_id = F.min("first_doc_id").over(Window.partitionBy("source_name"))
    sort_order = [
        desc("total_views"),
        *map(asc_nulls_last, ("source_name", "category")),
    ]
    top_pairs = (
        totals.withColumn("doc_id", source_first_doc_id)
        .orderBy(*sort_order)
        .limit(limit)
    )
    countries = read_table(spark, data_dir, "article_docs").select(
        "doc_id", "outlet.country"
    )
    enriched = (
        countries.join(broadcast(top_pairs), "doc_id").orderBy(*sort_order).limit(limit)
    )
    return enriched.select(
        "source_name",
        "category",
        "country",
        "articles_count",
        "total_views",
        half_even.ratio("total_views", "articles_count", 2).alias("avg_views"),
        half_even.percent("total_likes", "total_views", 3).alias("engagement_rate"),
    )
