"""Track article lifetimes in a cache whose one-hour TTL resets on every write."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, isnotnull, lit, window

from presslake.functions.columns import fill_null
from presslake.site import CACHE_KEY_PREFIX, CACHE_TTL
from presslake.sources.scratch import materialize
from presslake.sources.store import Change, Store
from presslake.sources.topics import stream_topics
from presslake.streaming import events, runner
from presslake.streaming.events import event_field
from presslake.streaming.history import (
    HOUR_COLUMN,
    get_min_timestamp,
    get_hour_partitions_between,
    with_hour,
)

LIFETIMES = "cache_lifetimes"

_SCHEMA = f"""
    cache_key string, cached_at timestamp_ntz, expires_at timestamp_ntz, write_count bigint,
    {HOUR_COLUMN} string
"""


def cache_expiry_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    topics: str = events.INPUT_TOPICS_PATTERN,
) -> DataFrame:
    """Compute each article's cache lifetimes, resetting the TTL on every publish or view event.

    Lifetimes are partitioned by expiry hour. A batch rewrites only the partitions still active at
    its earliest write, so expired entries are skipped unless a lagging topic partition delivers a
    late write from that period. ``topics`` is a regex for the names of the topics to read.
    """
    store = Store(spark, out_dir)
    lifetimes = store.table(LIFETIMES, initial=_SCHEMA, partition_by=HOUR_COLUMN)

    def process_batch(writes: DataFrame, _: str) -> list[Change]:
        intervals = materialize(_aggregate_hourly_writes(writes))
        active_partitions = get_hour_partitions_between(
            lifetimes, get_min_timestamp(intervals, "cached_at")
        )
        merged = _merged(
            intervals.unionByName(lifetimes.read(active_partitions).drop(HOUR_COLUMN))
        )
        return [
            lifetimes.replace_partitions(
                with_hour(merged, "expires_at"), drop=active_partitions
            )
        ]

    stream = (
        events.parse_well_formed_events(stream_topics(spark, data_dir, topics))
        .filter(event_field("eventType").isin(events.PUBLISHED, events.VIEWED))
        .select(
            concat(lit(CACHE_KEY_PREFIX), event_field("entityId")).alias("cache_key"),
            "appended_at",
        )
        .filter(isnotnull("cache_key"))
    )
    runner.run(stream, store, "cache_expiry", process_batch, every)
    return lifetimes.read().drop(HOUR_COLUMN)


def _aggregate_hourly_writes(writes: DataFrame) -> DataFrame:
    """Pre-aggregate writes by key and hour; an entry cannot expire between writes in one hour."""
    hour_window = window("appended_at", f"{CACHE_TTL.total_seconds():.0f} seconds")
    return (
        writes.groupBy("cache_key", hour_window)
        .agg(
            F.min("appended_at").alias("cached_at"),
            (F.max("appended_at") + lit(CACHE_TTL)).alias("expires_at"),
            count("*").alias("write_count"),
        )
        .drop("window")
    )


def _merged(intervals: DataFrame) -> DataFrame:
    """Merge overlapping intervals per key. Even a hot key has only one per hour, limiting skew."""
    key_window = Window.partitionBy("cache_key").orderBy("cached_at")
    previous_expiry = F.max("expires_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_lifetime = fill_null(col("cached_at") >= previous_expiry, True)
    return (
        intervals.withColumn("starts_anew", is_new_lifetime)
        .withColumn("stay", count_if("starts_anew").over(key_window))
        .groupBy("cache_key", "stay")
        .agg(
            F.min("cached_at").alias("cached_at"),
            F.max("expires_at").alias("expires_at"),
            F.sum("write_count").alias("write_count"),
        )
        .drop("stay")
    )
