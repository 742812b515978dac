"""Bulk updates and deletes of documents that match a condition."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from presslake.documents.collection import open_collection
from presslake.functions.columns import increment_counter, fill_null, with_fields
from presslake.functions.times import at, now
from presslake.site import get_current_time
from presslake.sources.schemas import METRICS
from presslake.sources.store import Change, Store

MAINTENANCE_LOG = "maintenance_log"


def category_mass_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str = "technology",
    added_views: int = 10,
    added_comments: int = 1,
    reading_level: str = "advanced",
    as_of: datetime | None = None,
) -> DataFrame:
    """Increment view and comment counts and set the reading level of a category's active documents.

    The number of matched documents is logged. The arguments, as passed, form an idempotency key
    within the store, so a retry does not increment twice. To repeat an update, pass a different
    ``as_of``.
    """
    store = Store(spark, out_dir)
    collection = open_collection(store, data_dir)
    is_match = fill_null(
        (col("category") == category) & col("metadata.is_active"), False
    )
    idempotency_key = f"mass_update {category, added_views, added_comments, reading_level, str(as_of)}"
    if idempotency_key not in store.marks:
        documents = collection.read()
        metrics = with_fields(
            "metrics",
            METRICS,
            views=increment_counter("metrics.views", lit(added_views)),
            comments_count=increment_counter(
                "metrics.comments_count", lit(added_comments)
            ),
        )
        metadata = col("metadata").withField("reading_level", lit(reading_level))
        updated_at = at(as_of or get_current_time())
        updated_docs = update_where(
            documents,
            is_match,
            metrics=metrics,
            metadata=metadata,
            updated_at=updated_at,
        )
        store.commit(
            collection.replace(updated_docs),
            _build_log_change(store, idempotency_key, documents.filter(is_match)),
            marks={idempotency_key: True},
        )
    return collection.read().select(
        "doc_id",
        is_match.alias("matched"),
        "metrics.views",
        "metrics.comments_count",
        "metrics.likes",
        "metadata.reading_level",
        "updated_at",
    )


def update_where(df: DataFrame, condition: Column, **updates: Column) -> DataFrame:
    """Update the given columns in rows that match the condition, leaving other rows unchanged."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def article_purge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_views: int = 100
) -> DataFrame:
    """Delete documents that are inactive, archived or below ``min_views``; return the rest.

    A null field never triggers a deletion. The number of deleted documents is logged.
    """
    store = Store(spark, out_dir)
    collection = open_collection(store, data_dir)
    documents = collection.read()
    should_delete = (
        ~col("metadata.is_active")
        | col("status.is_archived")
        | (col("metrics.views") < min_views)
    )
    store.commit(
        collection.replace(documents.filter(~fill_null(should_delete, False))),
        _build_log_change(store, "purge", documents.filter(should_delete)),
    )
    return collection.read().select(
        "doc_id", "title", "metadata.is_active", "status.is_archived", "metrics.views"
    )


def _build_log_change(store: Store, action: str, affected_docs: DataFrame) -> Change:
    log_entry = affected_docs.agg(
        lit(action).alias("action"),
        count("*").alias("documents"),
        now().alias("logged_at"),
    )
    return store.table(MAINTENANCE_LOG).append(log_entry)
