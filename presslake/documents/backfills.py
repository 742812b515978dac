"""Idempotent backfills of derived fields across the article collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    size,
    sort_array,
)

from presslake.documents.collection import open_collection
from presslake.functions.columns import fill_null, with_fields
from presslake.functions.hashing import content_hash, detect_hash_algorithm, title_hash
from presslake.functions.ratios import half_away
from presslake.operators.joins import null_safe_join, lookup_by_batch_keys
from presslake.sources.schemas import METRICS
from presslake.sources.store import Store
from presslake.sources.tables import read_table

SHARED_TITLE_HASHES = "shared_title_hashes"


def article_hash_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing title and content hashes for duplicate detection.

    Existing hashes are preserved regardless of algorithm. Title hashes shared by multiple
    documents after the backfill are written to a report table.
    """
    store = Store(spark, out_dir)
    collection = open_collection(store, data_dir)
    original_docs = collection.read()
    hashes = {
        "title_hash": coalesce("title_hash", title_hash("title")),
        "content_hash": coalesce("content_hash", content_hash("title", "body")),
    }
    duplicate_hashes = (
        original_docs.groupBy(hashes["title_hash"].alias("title_hash"))
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc_id"))
        .filter(isnotnull("title_hash") & (col("documents") > 1))
    )
    store.commit(
        collection.replace(original_docs.withColumns(hashes)),
        store.table(SHARED_TITLE_HASHES).replace(duplicate_hashes),
    )
    is_backfilled = isnotnull("title") & (isnull("title_hash") | isnull("content_hash"))
    return (
        collection.read()
        .select(
            "doc_id", *hashes, detect_hash_algorithm("title_hash").alias("hash_kind")
        )
        .join(original_docs.select("doc_id", is_backfilled.alias("changed")), "doc_id")
    )


def comment_link_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill each document's comment ids and comment count by joining comments on title.

    Also recomputes ``engagement_rate`` as likes plus comments per 100 views.
    """
    collection = open_collection(Store(spark, out_dir), data_dir)
    comments = read_table(spark, data_dir, "news_comments").select(
        col("article_title").alias("title"), "comment_id"
    )
    ids_by_title = (
        lookup_by_batch_keys(comments, collection.read(), "title")
        .groupBy("title")
        .agg(sort_array(collect_list("comment_id")).alias("linked"))
    )
    comment_ids = fill_null("linked", [])
    count = size(comment_ids).cast("bigint")
    updates = {
        "comment_ids": comment_ids,
        "metrics": with_fields("metrics", METRICS, comments_count=count),
        "engagement_rate": half_away.percent(
            col("metrics.likes") + count, "metrics.views", 2
        ),
    }
    updated_docs = (
        null_safe_join(collection.read(), ids_by_title, ["title"])
        .withColumns(updates)
        .drop("linked")
    )
    return collection.rebuild(updated_docs).select(
        "doc_id", "metrics.comments_count", "comment_ids", "engagement_rate"
    )
