"""Ingestion of the raw topics into a typed event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from presslake.functions.times import from_epoch_millis
from presslake.operators.joins import semi_join
from presslake.operators.top import first_per_group
from presslake.sources.store import Change, Store
from presslake.sources.topics import stream_topics
from presslake.streaming import events, runner
from presslake.streaming.events import ARRIVAL_ORDER, event_field
from presslake.streaming.history import aggregate_with_state

LANDED_EVENTS = "events"
INVALID_MESSAGES = "invalid_messages"
INGEST_COUNTS = "event_ingest_counts"

# Maps each event table column to its source field and, for optional columns, its default.
REQUIRED_FIELDS = {
    "event_id": "eventId",
    "event_type": "eventType",
    "entity_id": "entityId",
    "event_time": "timestamp",
    "source": "source",
    "article_id": "payload.articleId",
    "title": "payload.title",
    "category_id": "payload.categoryId",
    "category_name": "payload.categoryName",
    "source_id": "payload.sourceId",
    "source_name": "payload.sourceName",
    "author_id": "payload.authorId",
    "publish_date": "payload.publishDate",
    "correlation_id": "metadata.correlationId",
}
OPTIONAL_FIELDS = {
    "version": ("version", "1.0"),
    "user_id": ("metadata.userId", None),
    "environment": ("metadata.environment", "production"),
    "views_count": ("payload.viewsCount", 0),
    "likes_count": ("payload.likesCount", 0),
}


def event_schema_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    topics: str = events.INPUT_TOPICS_PATTERN,
) -> DataFrame:
    """Append each valid event once to a table partitioned by day, and return the ingested events.

    Events are deduplicated against the ids in Spark's state store, with no watermark to limit how
    late a duplicate may arrive. Invalid messages are quarantined with the reason, and every
    micro-batch records its counts of ingested, duplicate and invalid messages. ``topics`` is a
    pattern for the topics to read.
    """
    store = Store(spark, out_dir)
    stream = validate_events(stream_topics(spark, data_dir, topics))
    schema = stream.drop("reason", "raw_text").schema
    events_table = store.table(LANDED_EVENTS, initial=schema, partition_by="event_day")

    def process_batch(
        batch: DataFrame, new_ids: DataFrame, batch_label: str
    ) -> list[Change]:
        valid = batch.filter(isnull("reason")).select(*schema.names)
        deduplicated = first_per_group(valid, ["event_id"], ARRIVAL_ORDER)
        invalid = batch.filter(isnotnull("reason")).select(
            *ARRIVAL_ORDER, "raw_text", "reason"
        )
        return [
            events_table.append(semi_join(deduplicated, new_ids, ["event_id"])),
            store.table(INVALID_MESSAGES).append(invalid),
            store.table(INGEST_COUNTS).append(
                _compute_ingest_counts(batch, new_ids, batch_label)
            ),
        ]

    seen_ids = aggregate_with_state(stream.filter(isnull("reason")), ["event_id"])
    runner.run_with_state(
        stream,
        seen_ids.filter("is_new"),
        store,
        "event_schema_ingest",
        process_batch,
        every,
    )
    return events_table.read().select(
        "event_id", "event_type", "event_time", "article_id", *OPTIONAL_FIELDS
    )


def validate_events(messages: DataFrame) -> DataFrame:
    """Parse messages into typed columns, setting ``reason`` and ``raw_text`` on invalid ones."""
    columns = {name: event_field(path) for name, path in REQUIRED_FIELDS.items()}
    columns |= {
        name: event_field(*field_spec) for name, field_spec in OPTIONAL_FIELDS.items()
    }
    columns["event_time"] = from_epoch_millis(columns["event_time"])
    event_type = columns["event_type"]
    columns["event_type"] = when(event_type.isin(*events.EVENT_TYPES), event_type)

    invalid_fields = concat_ws(
        ", ", *[when(isnull(name), path) for name, path in REQUIRED_FIELDS.items()]
    )
    reason = when(isnull(events.EVENT_COLUMN), "unreadable").when(
        invalid_fields != "", concat(lit("missing or invalid: "), invalid_fields)
    )
    return (
        events.parse_messages(messages)
        .withColumns(columns)
        .withColumn("reason", reason)
        .select(
            *columns,
            to_date("event_time").alias("event_day"),
            *ARRIVAL_ORDER,
            "reason",
            when(isnotnull("reason"), col("msg_value")).alias("raw_text"),
        )
    )


def _compute_ingest_counts(
    batch: DataFrame, new_ids: DataFrame, batch_label: str
) -> DataFrame:
    return (
        batch.agg(count("*").alias("messages"), count("reason").alias("invalid"))
        .withColumn("landed", new_ids.agg(count("*")).scalar())
        .withColumn("resent", col("messages") - col("invalid") - col("landed"))
        .withColumn("batch", lit(batch_label))
    )
