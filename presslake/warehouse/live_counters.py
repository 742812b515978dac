"""Merge the event log into the article table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from presslake.functions.columns import increment_counter
from presslake.operators.joins import (
    union_by_name,
    filter_new_rows,
    upsert_rows,
    semi_join,
    anti_join,
)
from presslake.operators.top import first_per_group
from presslake.sources.scratch import materialize
from presslake.sources.store import Change, Store, Table
from presslake.sources.tables import read_table
from presslake.streaming import events
from presslake.streaming.events import (
    ARRIVAL_ORDER,
    event_field,
    parse_well_formed_events,
)
from presslake.warehouse.load import ARTICLES

MERGED_EVENTS = "live_news_merged_events"
ORPHANED_EVENTS = "live_news_orphaned_events"
UPDATED_ARTICLES = "live_news_touched_articles"

_MERGED_SCHEMA = "event_id string"
_UPDATED_SCHEMA = "news_id bigint, touched_at timestamp_ntz"
_COUNTERS = {
    "views_count": events.VIEWED,
    "likes_count": events.LIKED,
    "shares_count": events.SHARED,
}


def live_counter_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert published articles, add views, likes and shares, and deactivate deleted articles.

    Updates the stored ``news`` table, which is initialized from the export, and widens its
    counters to 64 bits. Events for unknown articles are held as orphans until the article appears.
    Applied event ids are committed with the articles, so the merge is idempotent: a replayed or
    overlapping log contributes only its new events.
    """
    store = Store(spark, out_dir)
    articles = store.table(
        ARTICLES, initial=read_table(spark, data_dir, "news"), key=["news_id"]
    )
    merged_events = store.table(MERGED_EVENTS, initial=_MERGED_SCHEMA)
    last_event_times = store.table(
        UPDATED_ARTICLES, initial=_UPDATED_SCHEMA, key=["news_id"]
    )

    event_log = _parse_valid_events(read_table(spark, data_dir, "topic_messages"))
    orphaned_events = store.table(ORPHANED_EVENTS, initial=event_log.schema)
    deduplicated = first_per_group(
        event_log.unionByName(orphaned_events.read()), ["event_id"], ARRIVAL_ORDER
    )
    new_events = filter_new_rows(
        materialize(deduplicated), merged_events.read(), "event_id"
    )
    updates = materialize(_aggregate_article_updates(new_events))
    existing_articles = _cast_counters_to_bigint(articles.matching(updates))
    unmatched = materialize(updates.join(existing_articles, "news_id", "left_anti"))
    is_published = isnotnull("published_at")
    updated_articles = materialize(
        _apply_article_updates(
            union_by_name(
                [existing_articles, _build_new_articles(unmatched.filter(is_published))]
            ),
            updates.join(last_event_times.matching(updates), "news_id", "left"),
        )
    )
    store.commit(
        _upsert_articles(articles, updated_articles.drop("touched_at")),
        last_event_times.upsert(updated_articles.select("news_id", "touched_at")),
        merged_events.append(
            anti_join(new_events, unmatched.filter(~is_published), ["news_id"]).select(
                "event_id"
            )
        ),
        orphaned_events.replace(
            semi_join(new_events, unmatched.filter(~is_published), ["news_id"])
        ),
    )
    return articles.read().select(
        "news_id", "title", *_COUNTERS, "is_active", "updated_at"
    )


def _cast_counters_to_bigint(news: DataFrame) -> DataFrame:
    return news.withColumns({name: col(name).cast("bigint") for name in _COUNTERS})


def _upsert_articles(articles: Table, updated_articles: DataFrame) -> Change:
    """Upsert the articles. The first run rewrites the table to widen every article's counters."""
    existing_articles = articles.read()
    if existing_articles.dtypes == updated_articles.dtypes:
        return articles.upsert(updated_articles)
    return articles.replace(
        upsert_rows(
            _cast_counters_to_bigint(existing_articles), updated_articles, articles.key
        )
    )


def _parse_valid_events(messages: DataFrame) -> DataFrame:
    event_type = event_field("eventType")
    article = struct(
        event_field("payload.title", "Unknown").alias("title"),
        event_field("payload.content", "").alias("body"),
        event_field("payload.categoryId").alias("category_id"),
        event_field("payload.sourceId").alias("source_id"),
        event_field("payload.authorId").alias("author_id"),
        event_field("payload.url").alias("url"),
    )
    return (
        parse_well_formed_events(messages)
        .select(
            *ARRIVAL_ORDER,
            event_field("eventId").alias("event_id"),
            event_type.alias("event_type"),
            event_field("payload.articleId").alias("news_id"),
            when(event_type == events.PUBLISHED, article).alias("article"),
        )
        .dropna(subset=["event_id", "news_id"])
        .filter(col("event_type").isin(*events.EVENT_TYPES))
    )


def _aggregate_article_updates(event_log: DataFrame) -> DataFrame:
    """Aggregate the events into one update per article."""
    event_type = col("event_type")
    publish_event = when(
        event_type == events.PUBLISHED, struct(*ARRIVAL_ORDER, "article")
    )
    return event_log.groupBy("news_id").agg(
        *[
            F.sum(when(event_type == counted_type, 1)).alias(f"added_{name}")
            for name, counted_type in _COUNTERS.items()
        ],
        bool_or(event_type == events.DELETED).alias("deleted"),
        F.max(when(event_type != events.PUBLISHED, col("appended_at"))).alias(
            "changed_at"
        ),
        F.min(publish_event)["appended_at"].alias("published_at"),
        F.min(publish_event)["article"].alias("article"),
    )


def _build_new_articles(updates: DataFrame) -> DataFrame:
    timestamp_columns = ("publish_date", "created_at", "inserted_at")
    return updates.select(
        "news_id",
        "article.*",
        *[lit(0).cast("bigint").alias(name) for name in _COUNTERS],
        lit(True).alias("is_active"),
        *[col("published_at").alias(name) for name in timestamp_columns],
    )


def _apply_article_updates(articles: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updated articles with ``touched_at``, the time of the latest event across runs."""
    last_event_time = greatest("changed_at", "inserted_at", "touched_at")
    column_updates = {
        name: increment_counter(name, f"added_{name}") for name in _COUNTERS
    } | {
        "is_active": when(col("deleted"), False).otherwise(col("is_active")),
        "updated_at": coalesce(last_event_time, "updated_at"),
        "touched_at": last_event_time,
    }
    updated_articles = articles.join(updates, "news_id").withColumns(column_updates)
    return updated_articles.select(*articles.columns, "touched_at").drop("inserted_at")
