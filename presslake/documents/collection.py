"""Shared readers, column expressions and aggregations for the article document collection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, sort_array, to_date

from presslake.functions.columns import ColumnOrName
from presslake.functions.text import full_name
from presslake.functions.times import at
from presslake.sources.store import Store, Table
from presslake.sources.tables import read_table

COLLECTION = "article_docs"

# Null metrics count as 0. Spark prunes any aggregates that a job does not use.
_TOTAL_AGGREGATES = (
    "count(*) AS articles_count",
    "coalesce(sum(metrics.views), 0) AS total_views",
    "coalesce(sum(metrics.likes), 0) AS total_likes",
    "coalesce(sum(metrics.shares), 0) AS total_shares",
    "coalesce(sum(metrics.comments_count), 0) AS total_comments",
)


def open_collection(store: Store, data_dir: str) -> Table:
    """Open the collection table, which defaults to the exported documents until its first write."""
    exported = read_table(store.spark, data_dir, "article_docs")
    return store.table(COLLECTION, initial=exported, key=["doc_id"])


def read_active_documents(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Read active exported documents, optionally only those published at or after ``since``."""
    active = read_table(spark, data_dir, "article_docs").filter("metadata.is_active")
    return active.filter(is_published_since(since)) if since else active


def is_published_since(start: datetime) -> Column:
    """Return a predicate matching documents published at or after ``start``."""
    return col("metadata.publish_date") >= at(start)


def aggregate_document_totals(
    documents: DataFrame, *keys: ColumnOrName, **extra_aggs: Column
) -> DataFrame:
    """Compute the document count, metric totals and any extra aggregates per group."""
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return documents.groupBy(*keys).agg(*map(expr, _TOTAL_AGGREGATES), *aliased_aggs)


def author_email() -> Column:
    """Return ``author.email`` aliased as ``author_email``."""
    return col("author.email").alias("author_email")


def author_name() -> Column:
    """Build ``author_name`` from the first and last name; null if either is null."""
    return full_name("author.first_name", "author.last_name").alias("author_name")


def publish_day() -> Column:
    """Return the date part of ``metadata.publish_date`` aliased as ``publish_day``."""
    return to_date("metadata.publish_date").alias("publish_day")


def collect_categories() -> Column:
    """Collect a group's distinct categories into a sorted array."""
    return sort_array(collect_set("category"))
