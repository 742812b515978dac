"""Denormalize the relational tables into nested documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    sort_array,
    struct,
)

from presslake.functions.columns import fill_null
from presslake.operators.joins import semi_join
from presslake.sources.store import Store
from presslake.sources.tables import read_table

ASSEMBLED_DOCUMENTS = "assembled_documents"


def article_document_assembly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per article for the document store, and read them back.

    Tags and comments are each aggregated to one row per article before joining to avoid
    fan-out, and both joins share one shuffle of the articles.
    """
    outlets = read_table(spark, data_dir, "sources").select(
        "source_id",
        struct(
            col("source_name").alias("name"),
            col("website_url").alias("website"),
            "country",
        ).alias("outlet"),
    )
    authors = read_table(spark, data_dir, "authors").select(
        "author_id", struct("first_name", "last_name", "email").alias("author")
    )
    tags = (
        read_table(spark, data_dir, "news_tags")
        .join(read_table(spark, data_dir, "tags"), "tag_id")
        .groupBy("news_id")
        .agg(sort_array(collect_set("tag_name")).alias("tags"))
    )
    news = read_table(spark, data_dir, "news")
    comments = (
        semi_join(read_table(spark, data_dir, "news_comments"), news, ["news_id"])
        .groupBy("news_id")
        .agg(sort_array(collect_list("comment_id")).alias("comment_ids"))
    )
    counts = {
        "views": "views_count",
        "likes": "likes_count",
        "shares": "shares_count",
        "comments_count": array_size("comment_ids"),
    }
    metrics = [
        fill_null(count, 0).cast("bigint").alias(name) for name, count in counts.items()
    ]
    documents = (
        news.join(authors, "author_id", "left")
        .join(tags, "news_id", "left")
        .join(comments, "news_id", "left")
        .join(read_table(spark, data_dir, "categories"), "category_id", "left")
        .join(outlets, "source_id", "left")
        .select(
            col("news_id").alias("doc_id"),
            "title",
            "publish_date",
            col("category_name").alias("category"),
            "outlet",
            "author",
            struct(*metrics).alias("metrics"),
            fill_null("tags", []).alias("tags"),
            fill_null("comment_ids", []).alias("comment_ids"),
        )
    )
    return (
        Store(spark, out_dir)
        .table(ASSEMBLED_DOCUMENTS, file_format="json")
        .rebuild(documents)
    )
