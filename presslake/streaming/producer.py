"""Producer that emits publication events for stored articles through a transactional outbox."""

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    expr,
    lit,
    size,
    struct,
    unix_millis,
)

from presslake.functions.columns import (
    ColumnOrName,
    as_column,
    matching_condition_names,
)
from presslake.functions.text import full_name
from presslake.functions.times import parse_iso_timestamp, format_iso_timestamp
from presslake.operators.joins import with_membership_flag, anti_join
from presslake.sources.store import Store
from presslake.sources.tables import read_table
from presslake.sources.topics import Feed, constant_headers, to_json_messages
from presslake.streaming import events, runner
from presslake.streaming.events import event_field

PUBLISHED_ARTICLES = "published_article_ids"
UNPUBLISHABLE_ARTICLES = "unpublishable_articles"
OUTBOX = "article_event_outbox"

# Metadata included in both the headers and the value of every event.
ENVELOPE = {"eventType": events.PUBLISHED, "version": "1.0", "source": "news-cms"}

_FOREIGN_KEYS = {
    "category_id": "categories",
    "source_id": "sources",
    "author_id": "authors",
}
_PENDING_DELIVERY_MARKER = "undelivered_article_events"

log = logging.getLogger(__name__)


def article_event_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feeds: str | None = None,
) -> DataFrame:
    """Publish an event for each article that has none yet, and return those on the topic.

    An article whose category, source or author is null or unknown is quarantined and retried on
    the next run. Messages are committed to the outbox together with their article ids before they
    are sent, so a run interrupted in between is completed by the next, with the same event ids.
    """
    store = Store(spark, out_dir)
    feed = runner.open_output_feed(store, events.ARTICLES_TOPIC, feeds)
    _flush_outbox(store, feed)

    published_table = store.table(PUBLISHED_ARTICLES, initial="news_id bigint")
    pending_articles = anti_join(
        read_table(spark, data_dir, "news"), published_table.read(), ["news_id"]
    )
    enriched_articles = pending_articles
    flagged_articles = pending_articles.select("news_id", *_FOREIGN_KEYS)
    for foreign_key, table_name in _FOREIGN_KEYS.items():
        dimension = read_table(spark, data_dir, table_name)
        name_columns = [
            column for column in dimension.columns if column.endswith("_name")
        ]
        enriched_articles = enriched_articles.join(
            dimension.select(foreign_key, *name_columns), foreign_key
        )
        flagged_articles = with_membership_flag(
            flagged_articles, dimension, foreign_key, f"has_{foreign_key}"
        )
    bad_references = matching_condition_names(
        {foreign_key: ~col(f"has_{foreign_key}") for foreign_key in _FOREIGN_KEYS}
    )
    validation_results = flagged_articles.select(
        "news_id", *_FOREIGN_KEYS, bad_references.alias("bad_references")
    )

    quarantine_table = store.table(UNPUBLISHABLE_ARTICLES)
    store.commit(
        store.table(OUTBOX).replace(build_publication_messages(enriched_articles)),
        published_table.append(enriched_articles.select("news_id")),
        quarantine_table.replace(validation_results.filter(size("bad_references") > 0)),
        marks={_PENDING_DELIVERY_MARKER: uuid4().hex},
    )
    _flush_outbox(store, feed)
    log.info(
        "%d articles are set aside in %s",
        quarantine_table.read().count(),
        UNPUBLISHABLE_ARTICLES,
    )
    return _read_published_events(feed)


def build_publication_messages(articles: DataFrame) -> DataFrame:
    """Build one message per article; ``articles`` must have category, source and author names."""
    payload = _json_object(
        articleId="news_id",
        title="title",
        content="body",
        categoryId="category_id",
        categoryName="category_name",
        sourceId="source_id",
        sourceName="source_name",
        authorId="author_id",
        authorName=full_name(),
        viewsCount=lit(0),
        likesCount=lit(0),
        publishDate=concat(format_iso_timestamp("publish_date"), lit("Z")),
        url="url",
    )
    messages = to_json_messages(
        articles,
        col("news_id"),
        eventId=expr("uuid()"),
        entityId=col("news_id").cast("string"),
        timestamp=unix_millis(current_timestamp()),
        **{name: lit(value) for name, value in ENVELOPE.items()},
        payload=payload,
        metadata=_json_object(
            correlationId=expr("uuid()"), environment=lit("production")
        ),
    )
    return messages.withColumn("headers", constant_headers(ENVELOPE))


def _json_object(**fields: ColumnOrName) -> Column:
    return struct(*[as_column(value).alias(name) for name, value in fields.items()])


def _flush_outbox(store: Store, feed: Feed) -> None:
    if delivery_id := store.marks.get(_PENDING_DELIVERY_MARKER):
        messages = store.table(OUTBOX).read()
        feed.publish(messages, delivery_id, named=False)
        store.commit(marks={_PENDING_DELIVERY_MARKER: None})
        log.info("published %d messages on %s", messages.count(), events.ARTICLES_TOPIC)


def _read_published_events(feed: Feed) -> DataFrame:
    producer_messages = feed.read().filter(col("headers") == constant_headers(ENVELOPE))
    return events.parse_messages(producer_messages).select(
        event_field("payload.articleId").alias("news_id"),
        lit(events.ARTICLES_TOPIC).alias("topic"),
        "msg_key",
        "headers",
        "msg_value",
        event_field("payload.title").alias("title"),
        event_field("payload.categoryName").alias("category_name"),
        event_field("payload.sourceName").alias("source_name"),
        event_field("payload.authorName").alias("author_name"),
        parse_iso_timestamp(event_field("payload.publishDate")).alias("publish_date"),
    )
