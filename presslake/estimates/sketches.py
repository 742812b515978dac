"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    to_date,
)

from presslake.sources.tables import read_table
from presslake.streaming import events
from presslake.streaming.events import event_field, parse_well_formed_events

# 2^14 registers give a standard error of 0.8% at 8 kB per sketch.
_READER_SKETCH_BITS = 14
# Limits the relative rank error of an approximate quantile to 1/10,000.
_QUANTILE_ACCURACY = 10_000
_PERCENTILES = (50, 90, 99)


def approx_unique_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count view events and estimate distinct readers by category, by day, by both and overall.

    One HyperLogLog sketch is built per category and day. Coarser grains merge those sketches, so
    a reader seen in several groups is counted once and the events are scanned once.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    views = (
        parse_well_formed_events(messages.filter(col("topic") == events.VIEWS_TOPIC))
        .filter(event_field("eventType") == events.VIEWED)
        .select(
            events.category_id(),
            to_date("appended_at").alias("view_day"),
            # The sketch skips empty strings, so add a prefix to count an empty id as a reader.
            concat(lit(":"), event_field("metadata.userId")).alias("reader"),
        )
    )
    daily_sketches = views.groupBy("category_id", "view_day").agg(
        count("*").alias("views"),
        hll_sketch_agg("reader", _READER_SKETCH_BITS).alias("readers"),
    )
    grains = lit(["category_day", "category", "day", "all"])
    return (
        daily_sketches.cube("category_id", "view_day")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("views").alias("view_events"),
            hll_sketch_estimate(hll_union_agg("readers")).alias("unique_readers"),
        )
        .select("grain", "category_id", "view_day", "view_events", "unique_readers")
    )


def approx_view_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper view percentiles per category, which are robust to outliers."""
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    return (
        read_table(spark, data_dir, "news")
        .filter(isnotnull("views_count"))
        .join(read_table(spark, data_dir, "categories"), "category_id")
        .groupBy("category_name")
        .agg(
            count("*").alias("articles_count"),
            percentile_approx("views_count", quantiles, _QUANTILE_ACCURACY).alias(
                "views"
            ),
        )
        .select(
            "category_name",
            "articles_count",
            *[col("views")[i].alias(f"views_p{p}") for i, p in enumerate(_PERCENTILES)],
        )
    )
