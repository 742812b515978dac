"""Analytics for reader comments, both embedded in documents and in the comments table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    count,
    count_distinct,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from presslake.documents.collection import read_active_documents
from presslake.functions.columns import fill_null, total
from presslake.functions.ratios import half_even
from presslake.operators.forest import find_roots
from presslake.operators.joins import null_safe_join, lookup_by_batch_keys
from presslake.operators.top import top_n_filtered
from presslake.sources.tables import read_table


def most_liked_discussions(
    spark: SparkSession, data_dir: str, limit: int = 15
) -> DataFrame:
    """Return the document titles with the most comment likes.

    Each comment is counted once even if multiple documents share its title; the category comes
    from the first such document. Distinct commenters are counted only for the top titles.
    """
    comments = read_table(spark, data_dir, "news_comments").select(
        col("article_title").alias("title"), "likes", "user_name"
    )
    discussions = comments.groupBy("title").agg(
        count("*").alias("total_comments"), total("likes").alias("total_comment_likes")
    )

    def join_document_categories(titles: DataFrame) -> DataFrame:
        categories = (
            lookup_by_batch_keys(
                read_table(spark, data_dir, "article_docs"), titles, "title"
            )
            .groupBy("title")
            .agg(min_by("category", "doc_id").alias("category"))
        )
        return categories.join(titles, "title")

    sort_order = [desc("total_comment_likes"), "title"]
    top_discussions = top_n_filtered(
        discussions, sort_order, limit, join_document_categories
    )
    commenter_counts = (
        lookup_by_batch_keys(comments, top_discussions, "title")
        .groupBy("title")
        .agg(count_distinct("user_name").alias("unique_commenters"))
    )
    mean_likes = half_even.ratio("total_comment_likes", "total_comments", 2)
    enriched = (
        top_discussions.join(commenter_counts, "title")
        .orderBy(*sort_order)
        .limit(limit)
    )
    return enriched.withColumn("avg_likes_per_comment", mean_likes)


def embedded_comment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approved embedded comments by category: count, mean likes and distinct users."""
    # Zip only these three fields instead of exploding the structs, so comment bodies are not read.
    fields = ("is_approved", "likes", "user_name")
    return (
        read_active_documents(spark, data_dir)
        .select("category", *[f"reader_comments.{name}" for name in fields])
        .select("category", inline(arrays_zip(*fields)))
        .filter("is_approved")
        .groupBy("category")
        .agg(
            count("*").alias("total_comments"),
            half_even.mean("likes", 2).alias("avg_comment_likes"),
            count_distinct("user_name").alias("unique_users"),
        )
    )


def first_comment_per_reader(
    spark: SparkSession, data_dir: str, user_name: str | None = None
) -> DataFrame:
    """Return each reader's first comment on every document that has an approved comment.

    Pass ``user_name`` to filter to one reader. Sorting each comment array by reader and position
    identifies the first comments without a shuffle.
    """

    def add_sort_keys(comment: Column, i: Column) -> Column:
        reader = comment["user_name"].alias("user_name")
        return struct(reader, (i + 1).alias("list_position"), comment.alias("entry"))

    def is_first_for_reader(current: Column, i: Column) -> Column:
        return ~current["user_name"].eqNullSafe(get("turns", i - 1)["user_name"])

    first_comments = (
        read_table(spark, data_dir, "article_docs")
        .filter(array_contains("reader_comments.is_approved", True))
        .withColumn("turns", sort_array(transform("reader_comments", add_sort_keys)))
        .select("doc_id", "title", inline(F.filter("turns", is_first_for_reader)))
        .select(
            "doc_id",
            "user_name",
            "title",
            "list_position",
            "entry.comment_no",
            "entry.body",
            "entry.likes",
            "entry.is_approved",
        )
    )
    return (
        first_comments
        if user_name is None
        else first_comments.filter(col("user_name") == user_name)
    )


def comment_thread_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thread root, depth and thread size for each comment.

    A comment with a null or unknown parent is a root. All three values are null for a comment
    that never reaches a root because its ancestors form a cycle.
    """
    comments = read_table(spark, data_dir, "news_comments").select(
        col("comment_id").alias("node"), col("parent_comment_id").alias("parent")
    )
    replies = comments.join(
        comments.select(col("node").alias("parent")), "parent", "left_semi"
    )
    reply_roots = find_roots(replies)
    is_root = isnull("parent")
    thread_nodes = (
        comments.select("node")
        .join(replies, "node", "left")
        .join(reply_roots, "node", "left")
        .select(
            "node",
            when(is_root, col("node")).otherwise(col("root")).alias("root"),
            when(is_root, 0).otherwise(col("depth")).alias("depth"),
        )
    )
    reply_counts = reply_roots.groupBy("root").agg(count("*").alias("replies"))
    return null_safe_join(thread_nodes, reply_counts, ["root"]).select(
        col("node").alias("comment_id"),
        col("root").alias("root_comment_id"),
        "depth",
        when(isnotnull("root"), fill_null("replies", 0) + 1).alias("thread_size"),
    )
