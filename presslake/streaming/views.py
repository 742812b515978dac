"""The view stream application.

Every view is emitted with its article's running total and its category's trailing one-minute
count. Per-key state functions would send all views of a hot article or category through one task.
Instead, the sliced window operators compute each micro-batch's counts from the totals in Spark's
state store and the stored views, starting one minute before the batch's earliest view.

When topic partitions are consumed in sync, that lookback is the last minute. A lagging partition
extends it, and the views that were counted without its data are then corrected and republished.
The result therefore never depends on micro-batch boundaries.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    desc,
    equal_null,
    from_json,
    greatest,
    isnotnull,
    isnull,
    json_object_keys,
    least,
    left,
    length,
    lit,
    map_filter,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)

from presslake.functions.ratios import half_even
from presslake.functions.times import at, format_iso_timestamp, now
from presslake.operators.joins import null_safe_join, union_by_name
from presslake.operators.ordered import with_row_number, with_rolling_sums_by_time
from presslake.sources.scratch import materialize, run_concurrently
from presslake.sources.store import Change, Store
from presslake.sources.topics import to_json_messages, stream_topics
from presslake.streaming import events, runner
from presslake.streaming.events import event_field
from presslake.streaming.history import (
    HOUR_COLUMN,
    get_min_timestamp,
    get_hour_partitions_between,
    with_hour,
)

# Output topics.
ENRICHED_VIEWS_TOPIC = "news.enriched.views"
VIEW_TOTALS_TOPIC = "news.stats.article-views"
CATEGORY_WINDOWS_TOPIC = "news.stats.category-windows"

# Output tables: every view with its initial counts, and corrections caused by late views.
COUNTED_VIEWS = "counted_views"
CORRECTED_VIEWS = "corrected_views"

WINDOW_DURATION = timedelta(seconds=60)
WINDOW_TYPE = "trailing-1min"

_OFFSET_COLUMNS = ("partition_no", "msg_offset")
_ORDER_COLUMNS = ("appended_at", *_OFFSET_COLUMNS)
_COUNT_COLUMNS = ("total_views", "window_count")
_COUNTED_SCHEMA = f"""
    partition_no bigint, msg_offset bigint, article_key string, category_id bigint,
    category_label string, engagement_score double, total_views bigint, window_count bigint,
    appended_at timestamp_ntz, {HOUR_COLUMN} string
"""


def views_stream_app(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    feeds: str | None = None,
) -> DataFrame:
    """Enrich and count every view, and publish views, totals and window counts to three topics.

    Returns one row per view processed so far, with the values published for it.
    """
    store = Store(spark, out_dir)
    tables = counted, corrected = [
        store.table(name, initial=_COUNTED_SCHEMA, partition_by=HOUR_COLUMN)
        for name in (COUNTED_VIEWS, CORRECTED_VIEWS)
    ]

    def process_batch(
        views: DataFrame, totals: DataFrame, batch_label: str
    ) -> list[Change]:
        batch_start = get_min_timestamp(views, "appended_at")
        recent_views = _get_current_counts(
            *[
                table.read(
                    get_hour_partitions_between(table, batch_start - WINDOW_DURATION)
                )
                for table in tables
            ]
        )
        updates = materialize(
            _recompute_counts(
                views.drop("msg_value", "headers"), recent_views, totals, batch_start
            )
        )
        messages_by_topic = {
            ENRICHED_VIEWS_TOPIC: _build_enriched_messages(views),
            VIEW_TOTALS_TOPIC: build_total_messages(updates),
            CATEGORY_WINDOWS_TOPIC: _build_window_messages(updates),
        }
        publish_tasks = [
            partial(
                runner.open_output_feed(store, topic, feeds).publish,
                messages,
                batch_label,
            )
            for topic, messages in messages_by_topic.items()
        ]
        run_concurrently(spark, publish_tasks)
        output_rows = with_hour(updates, "appended_at").withColumn(
            "category_label", events.category_label()
        )
        return [
            counted.append(output_rows.filter(isnull("before")).drop("before")),
            corrected.append(output_rows.filter(isnotnull("before")).drop("before")),
        ]

    stream = parse_and_score_views(stream_topics(spark, data_dir, [events.VIEWS_TOPIC]))
    running_totals = stream.groupBy("article_key").agg(count("*").alias("views_so_far"))
    runner.run_with_state(
        stream, running_totals, store, "views_stream_app", process_batch, every
    )
    return _get_current_counts(counted.read(), corrected.read()).drop(
        "appended_at", HOUR_COLUMN
    )


def parse_and_score_views(messages: DataFrame) -> DataFrame:
    """Return well-formed messages with their article, category and likes per view, capped at 1."""
    view_count = greatest(event_field("payload.viewsCount"), lit(1))
    like_count = least(event_field("payload.likesCount", 0), view_count)
    return events.parse_well_formed_events(messages).select(
        *_ORDER_COLUMNS,
        events.article_key(),
        events.category_id(),
        half_even.ratio(like_count, view_count, 4).alias("engagement_score"),
        "msg_value",
        "headers",
    )


def _get_current_counts(counted: DataFrame, corrected: DataFrame) -> DataFrame:
    """Apply corrections to the counts. Late views only increase a count, so the max is current."""
    latest_corrections = corrected.groupBy(*_OFFSET_COLUMNS).agg(
        *[F.max(c).alias(f"raised_{c}") for c in _COUNT_COLUMNS]
    )
    return (
        counted.join(latest_corrections, list(_OFFSET_COLUMNS), "left")
        .withColumns(
            {name: coalesce(f"raised_{name}", name) for name in _COUNT_COLUMNS}
        )
        .select(*counted.columns)
    )


def _recompute_counts(
    views: DataFrame, recent_views: DataFrame, totals: DataFrame, batch_start: datetime
) -> DataFrame:
    """Return counts for new views and for stored views whose counts differ from ``before``.

    An article's latest view gets its running total, and earlier views count down from there.
    """
    appended_at = col("appended_at")
    counts = struct(*_COUNT_COLUMNS)
    stored_views = recent_views.filter(
        appended_at > at(batch_start - WINDOW_DURATION)
    ).select(*views.columns, counts.alias("before"))
    ranked = with_row_number(
        union_by_name([views, stored_views]),
        ["article_key"],
        list(map(desc, _ORDER_COLUMNS)),
        "place",
    )
    running_total = coalesce(
        col("views_so_far") - col("place") + 1, "before.total_views"
    )
    views_with_totals = null_safe_join(ranked, totals, ["article_key"]).select(
        *stored_views.columns, running_total.alias("total_views")
    )
    return _with_window_count(views_with_totals).filter(
        (appended_at >= at(batch_start)) & ~equal_null("before", counts)
    )


def build_total_messages(views: DataFrame) -> DataFrame:
    """Build one message per view with its article's running total."""
    return to_json_messages(
        views,
        col("article_key"),
        articleId=col("article_key"),
        totalViews=col("total_views"),
        updatedAt=format_iso_timestamp("appended_at"),
    )


def _with_window_count(views: DataFrame) -> DataFrame:
    return with_rolling_sums_by_time(
        views, ["category_id"], _ORDER_COLUMNS, WINDOW_DURATION, window_count=lit(1)
    )


def _build_window_messages(views: DataFrame) -> DataFrame:
    return to_json_messages(
        views,
        col("category_id"),
        categoryId=col("category_id"),
        categoryName=events.category_label(),
        windowCount=col("window_count"),
        windowType=lit(WINDOW_TYPE),
        windowEnd=format_iso_timestamp("appended_at"),
    )


def _build_enriched_messages(views: DataFrame) -> DataFrame:
    enriched = _set_json_fields(
        col("msg_value"),
        enriched=lit(True),
        categoryLabel=events.category_label(),
        engagementScore=col("engagement_score"),
        processedAt=format_iso_timestamp(now()),
    )
    key = col("article_key").alias("msg_key")
    return views.select(key, enriched.alias("msg_value"), "headers")


def _set_json_fields(json_object: Column, **fields: Column) -> Column:
    """Set fields on a JSON object. Existing content is kept byte for byte unless a key collides."""
    fields_json = to_json(
        struct(*[value.alias(name) for name, value in fields.items()])
    )

    def append_fields(text: Column) -> Column:
        trailing_length = length(substring_index(text, "}", -1))
        prefix = left(text, length(text) - trailing_length - 1)
        merged = concat(prefix, lit(","), substr(fields_json, lit(2)))
        has_fields = text.contains('"')
        return when(has_fields, merged).otherwise(fields_json)

    # Check for the field names, or an escape that could encode one, to skip parsing most objects.
    may_collide = greatest(
        *[json_object.contains(substring) for substring in (*fields, "\\u00")]
    )
    has_collision = may_collide & arrays_overlap(
        json_object_keys(json_object), lit(list(fields))
    )
    parsed = from_json(json_object, "map<string, variant>")
    other_fields_json = to_json(map_filter(parsed, lambda name, _: ~name.isin(*fields)))
    return when(
        has_collision & isnotnull(parsed), append_fields(other_fields_json)
    ).otherwise(append_fields(json_object))
