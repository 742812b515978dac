"""Engagement metrics for the first hour after an article is published."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, min_by, struct, when

from presslake.functions.columns import fill_null
from presslake.operators.joins import null_safe_join
from presslake.sources.scratch import materialize
from presslake.sources.store import Change, Store
from presslake.sources.topics import stream_topics
from presslake.streaming import events, runner
from presslake.streaming.events import event_field
from presslake.streaming.history import (
    HOUR_COLUMN,
    MergeOnReadTable,
    get_hour_partitions_between,
    with_hour,
)

FIRST_HOURS = "first_hour_engagement"
CANDIDATE_EVENTS = "first_hour_candidate_events"

FIRST_HOUR = timedelta(seconds=3600)

_COUNTED_EVENT_TYPES = {
    "first_hour_views": events.VIEWED,
    "first_hour_likes": events.LIKED,
}
_SCHEMA = """
    article_id bigint, published_at timestamp_ntz, first_hour_views bigint, first_hour_likes bigint
"""


def first_hour_engagement_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    topics: str = events.INPUT_TOPICS_PATTERN,
) -> DataFrame:
    """Maintain distinct view and like counts for the hour after each article's first publication.

    An article gets a row as soon as it is published, and its counts are updated as events arrive.
    Spark's state store holds each article's earliest publication time. Events not known to fall
    after the window are stored in hourly partitions, and a batch recomputes only the windows that
    it adds events to or shifts. Topic partitions may therefore lag by any amount. ``topics`` is a
    pattern for the topics to read.
    """
    store = Store(spark, out_dir)
    stream = (
        events.parse_well_formed_events(stream_topics(spark, data_dir, topics))
        .select(
            event_field("payload.articleId").alias("article_id"),
            event_field("eventType").alias("event_type"),
            event_field("eventId").alias("event_id"),
            "appended_at",
        )
        .filter(isnotnull("article_id"))
        .filter(
            col("event_type").isin(events.PUBLISHED, *_COUNTED_EVENT_TYPES.values())
        )
    )
    appended_at = col("appended_at")
    published_at = col("published_at")
    window_end = published_at + lit(FIRST_HOUR)
    is_in_window = (appended_at >= published_at) & (appended_at < window_end)
    # A publication time can only move earlier, and its counts can only increase.
    merge_order = struct(published_at, -sum(map(col, _COUNTED_EVENT_TYPES)))
    latest_aggregates = {
        name: min_by(name, merge_order)
        for name in ("published_at", *_COUNTED_EVENT_TYPES)
    }
    results_table = MergeOnReadTable(
        store, FIRST_HOURS, _SCHEMA, ["article_id"], **latest_aggregates
    )
    stream_with_hour = with_hour(stream, "appended_at")
    candidates_table = store.table(
        CANDIDATE_EVENTS, initial=stream_with_hour.schema, partition_by=HOUR_COLUMN
    )

    def process_batch(
        batch: DataFrame, publications: DataFrame, _: str
    ) -> list[Change]:
        enriched_events = null_safe_join(batch, publications, ["article_id"])
        affected_articles = materialize(
            enriched_events.filter(is_in_window)
            .select(*publications.columns)
            .distinct()
        )
        since, until = affected_articles.agg(
            F.min(published_at), F.max(window_end)
        ).first()
        candidate_events = batch.unionByName(
            candidates_table.read(
                get_hour_partitions_between(candidates_table, since, until)
                if since
                else ()
            )
        )
        first_hour_events = null_safe_join(
            candidate_events, affected_articles, ["article_id"], "inner"
        ).filter(is_in_window)
        return [
            results_table.upsert(
                _with_first_hour_counts(affected_articles, first_hour_events)
            ),
            candidates_table.append(
                enriched_events.filter(fill_null(appended_at < window_end, True)).drop(
                    "published_at"
                )
            ),
        ]

    first_published_at = F.min(
        when(col("event_type") == events.PUBLISHED, appended_at)
    ).alias("published_at")
    state = stream.groupBy("article_id").agg(first_published_at)
    runner.run_with_state(
        stream_with_hour, state, store, FIRST_HOURS, process_batch, every
    )
    return results_table.read()


def _with_first_hour_counts(
    articles: DataFrame, first_hour_events: DataFrame
) -> DataFrame:
    event_type = col("event_type")
    counts = (
        first_hour_events.filter(isnotnull("event_id"))
        .select("article_id", "event_type", "event_id")
        .distinct()
        .groupBy("article_id")
        .agg(
            *[
                count_if(event_type == counted_type).alias(name)
                for name, counted_type in _COUNTED_EVENT_TYPES.items()
            ]
        )
    )
    return articles.join(counts, "article_id", "left").withColumns(
        {name: fill_null(name, 0) for name in _COUNTED_EVENT_TYPES}
    )
