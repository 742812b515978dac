"""Notification and analytics consumer groups. Both dead-letter failed messages and continue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, nullifzero, size, struct, when

from presslake.sources.scratch import materialize
from presslake.sources.store import Change, Store
from presslake.sources.topics import stream_topics
from presslake.streaming import events, runner
from presslake.streaming.dead_letters import (
    ANALYTICS_GROUP,
    DEAD_LETTER_TOPIC,
    NOTIFICATIONS_GROUP,
    dead_letters,
    failures_column,
)
from presslake.streaming.events import event_field, parse_messages
from presslake.streaming.history import MergeOnReadTable

NOTIFICATIONS = "notifications"
ARTICLE_COUNTERS = "article_counters"

COUNTER_SCHEMA = (
    "article_id bigint, view_count bigint, like_count bigint, updated_at timestamp_ntz"
)


def open_counter_table(store: Store) -> MergeOnReadTable:
    """Open the table of view and like counts per article. Each batch appends its increments."""
    return MergeOnReadTable(
        store, ARTICLE_COUNTERS, COUNTER_SCHEMA, ["article_id"], **_counter_aggregates()
    )


def _counter_aggregates() -> dict[str, Column]:
    sums = {name: F.sum(name) for name in ("view_count", "like_count")}
    return sums | {"updated_at": F.max("updated_at")}


def publish_notifications_consumer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    feeds: str | None = None,
) -> DataFrame:
    """Append a notification with title and source for every publication event; return them all."""
    store = Store(spark, out_dir)
    messages = parse_messages(
        stream_topics(spark, data_dir, NOTIFICATIONS_GROUP.topics)
    )
    is_publication = event_field("eventType") == events.PUBLISHED
    should_notify = is_publication & NOTIFICATIONS_GROUP.error().isNull()
    notification = struct(
        *events.POSITION_COLUMNS,
        event_field("entityId", "?").alias("article_key"),
        event_field("payload.title", "Unknown").alias("title"),
        event_field("payload.sourceName", "Unknown").alias("source_name"),
    )
    stream = messages.select(
        when(should_notify, notification).alias("notification"),
        failures_column(NOTIFICATIONS_GROUP),
    )
    notifications = store.table(
        NOTIFICATIONS, initial=stream.schema["notification"].dataType
    )
    dead_letter_feed = runner.open_output_feed(store, DEAD_LETTER_TOPIC, feeds)

    def process_batch(batch: DataFrame, batch_label: str) -> list[Change]:
        has_notification = isnotnull("notification")
        batch = materialize(batch.filter(has_notification | (size("failures") > 0)))
        dead_letter_feed.publish(dead_letters(batch), batch_label)
        return [
            notifications.append(
                batch.filter(has_notification).select("notification.*")
            )
        ]

    runner.run(stream, store, NOTIFICATIONS_GROUP.name, process_batch, every)
    return notifications.read()


def article_counters_consumer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    feeds: str | None = None,
) -> DataFrame:
    """Add each view and like to its article's stored counters, and return the counters."""
    store = Store(spark, out_dir)
    counters = open_counter_table(store)
    dead_letter_feed = runner.open_output_feed(store, DEAD_LETTER_TOPIC, feeds)

    def process_batch(batch: DataFrame, batch_label: str) -> list[Change]:
        # Valid messages all have an empty failures array, so they aggregate to one row per article.
        aggregates = [
            aggregate.alias(name) for name, aggregate in _counter_aggregates().items()
        ]
        batch_totals = materialize(
            batch.groupBy("article_id", "failures").agg(*aggregates)
        )
        dead_letter_feed.publish(dead_letters(batch_totals), batch_label)
        return [add_to_counters(counters, batch_totals)]

    stream = to_counter_events(stream_topics(spark, data_dir, ANALYTICS_GROUP.topics))
    runner.run(stream, store, ANALYTICS_GROUP.name, process_batch, every)
    return counters.read()


def to_counter_events(messages: DataFrame) -> DataFrame:
    """Map each message to its article id, counter increments and failures.

    ``article_id`` is null unless the event is a view or like with a nonzero article id.
    """
    event_type = event_field("eventType")
    article_id = nullifzero(event_field("payload.articleId"))
    return parse_messages(messages).select(
        when(event_type.isin(events.VIEWED, events.LIKED), article_id).alias(
            "article_id"
        ),
        (event_type == events.VIEWED).cast("bigint").alias("view_count"),
        (event_type == events.LIKED).cast("bigint").alias("like_count"),
        col("appended_at").alias("updated_at"),
        failures_column(ANALYTICS_GROUP),
    )


def add_to_counters(counters: MergeOnReadTable, batch: DataFrame) -> Change:
    """Return the upsert that adds a batch from ``to_counter_events`` to the counters."""
    increments = batch.filter(isnotnull("article_id")).drop("failures")
    return counters.upsert(counters.combined(increments))


def run_consumer_group(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group: str = NOTIFICATIONS_GROUP.name,
    every: str | None = None,
    feeds: str | None = None,
) -> DataFrame:
    """Run the consumer group with the given name."""
    consumers = {
        NOTIFICATIONS_GROUP.name: publish_notifications_consumer,
        ANALYTICS_GROUP.name: article_counters_consumer,
    }
    if group not in consumers:
        raise ValueError(
            f"unknown consumer group {group!r}; choose from {sorted(consumers)}"
        )
    return consumers[group](spark, data_dir, out_dir, every, feeds)
