"""Dead-letter handling: detect, publish and log messages that a consumer group cannot process."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    from_json,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from presslake.functions import strict_json
from presslake.functions.times import format_iso_timestamp, now
from presslake.sources.store import Change, Store
from presslake.sources.topics import to_json_messages, stream_topics
from presslake.streaming import events, runner
from presslake.streaming.events import EVENT_COLUMN, event_field
from presslake.streaming.history import MergeOnReadTable

# The dead-letter queue (DLQ) topic, and the log table that it is loaded into.
DEAD_LETTER_TOPIC = "news.events.dlq"
DEAD_LETTER_LOG = "dead_letter_log"

_DEAD_LETTER_KEY = ("consumer_group", "original_topic", "partition_no", "msg_offset")
_ENVELOPE_SCHEMA = """
    consumerGroup string, originalTopic string, originalPartition bigint, originalOffset bigint,
    originalKey string, message string, error string, failedAt timestamp_ntz
"""


@dataclass(frozen=True)
class ConsumerGroup:
    """A consumer group and its topics; ``complaint`` returns the error code of an invalid event."""

    name: str
    topics: tuple[str, ...]
    complaint: Callable[[], Column]

    def error(self) -> Column:
        """Return a parsed message's error code; null if valid or not on this group's topics."""
        error = when(isnull(EVENT_COLUMN), "unreadable").otherwise(self.complaint())
        return when(col("topic").isin(*self.topics), error)


def _check_payload() -> Column:
    is_invalid_payload = ~strict_json.is_object(
        EVENT_COLUMN, "payload"
    ) & strict_json.is_present(EVENT_COLUMN, "payload")
    return when(
        (event_field("eventType") == events.PUBLISHED) & is_invalid_payload,
        "bad_payload",
    )


def _check_article_id() -> Column:
    path = "payload.articleId"
    is_invalid_id = event_field(path).isNull() & strict_json.is_present(
        EVENT_COLUMN, path
    )
    is_counter_event = event_field("eventType").isin(events.VIEWED, events.LIKED)
    return when(is_counter_event & is_invalid_id, "bad_article_id")


NOTIFICATIONS_GROUP = ConsumerGroup(
    "notifications-group",
    (events.ARTICLES_TOPIC, events.VIEWS_TOPIC, events.REACTIONS_TOPIC),
    _check_payload,
)
ANALYTICS_GROUP = ConsumerGroup(
    "analytics-group", (events.VIEWS_TOPIC, events.REACTIONS_TOPIC), _check_article_id
)


def failures_column(*groups: ConsumerGroup) -> Column:
    """Build the ``failures`` column: one envelope per group that rejects a parsed message.

    The array is empty for valid messages, so a batch does not need to retain their raw text.
    """
    envelopes = [
        when(
            group.error().isNotNull(),
            struct(
                lit(group.name).alias("consumerGroup"),
                col("topic").alias("originalTopic"),
                col("partition_no").alias("originalPartition"),
                col("msg_offset").alias("originalOffset"),
                col("msg_key").alias("originalKey"),
                col("msg_value").alias("message"),
                group.error().alias("error"),
            ),
        )
        for group in groups
    ]
    return array_compact(array(*envelopes)).alias("failures")


def dead_letters(batch: DataFrame) -> DataFrame:
    """Build messages for the dead-letter topic from a batch's ``failures`` column."""
    envelopes = batch.select(inline("failures"))
    fields = {name: col(name) for name in envelopes.columns}
    key = when(col("originalKey") != "", col("originalKey")).otherwise(events.UNKNOWN)
    return to_json_messages(
        envelopes, key, **fields, failedAt=format_iso_timestamp(now())
    )


def dead_letter_log_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    feeds: str | None = None,
) -> DataFrame:
    """Publish both groups' failed messages to the dead-letter topic, and load it into a log table.

    The log has one row per group and message, even if a dead letter is delivered more than once.
    """
    store = Store(spark, out_dir)
    dead_letter_feed = runner.open_output_feed(store, DEAD_LETTER_TOPIC, feeds)
    groups = NOTIFICATIONS_GROUP, ANALYTICS_GROUP
    input_topics = sorted({name for group in groups for name in group.topics})
    failures = events.parse_messages(
        stream_topics(spark, data_dir, input_topics)
    ).select(failures_column(*groups))
    entries = _to_log_entries(dead_letter_feed.stream())
    earliest_aggregates = {
        name: min_by(name, "failed_at")
        for name in entries.drop(*_DEAD_LETTER_KEY).columns
    }
    log_table = MergeOnReadTable(
        store, DEAD_LETTER_LOG, entries.schema, _DEAD_LETTER_KEY, **earliest_aggregates
    )

    def publish_dead_letters(batch: DataFrame, batch_label: str) -> list[Change]:
        dead_letter_feed.publish(dead_letters(batch), batch_label)
        return []

    def upsert_log_entries(batch: DataFrame, _: str) -> list[Change]:
        return [log_table.upsert(log_table.combined(batch))]

    publish_query = runner.start(
        failures,
        Store(spark, store.folder.uri),
        "dead_letters",
        publish_dead_letters,
        every,
    )
    if every:
        runner.await_any_termination(
            publish_query,
            runner.start(entries, store, DEAD_LETTER_LOG, upsert_log_entries, every),
        )
    else:
        publish_query.awaitTermination()
        runner.run(entries, store, DEAD_LETTER_LOG, upsert_log_entries)
    return log_table.read()


def _to_log_entries(dead_letters: DataFrame) -> DataFrame:
    return dead_letters.withColumn(
        "letter", from_json("msg_value", _ENVELOPE_SCHEMA)
    ).selectExpr(
        "letter.consumerGroup AS consumer_group",
        "letter.originalTopic AS original_topic",
        "letter.originalPartition AS partition_no",
        "letter.originalOffset AS msg_offset",
        "letter.originalKey AS original_key",
        "msg_key AS letter_key",
        "letter.message",
        "letter.error AS error_kind",
        "letter.failedAt AS failed_at",
    )
