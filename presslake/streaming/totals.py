"""Running counts in Spark's state store.

Each micro-batch is pre-aggregated on the map side, so a hot key is shuffled as one row per task,
and only the counts that changed are written to the stored tables.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, window

from presslake.functions.columns import fill_null
from presslake.functions.times import from_epoch_millis
from presslake.operators.top import top_n
from presslake.sources.scratch import materialize
from presslake.sources.store import Change, Store
from presslake.sources.topics import stream_topics
from presslake.streaming import events, runner
from presslake.streaming.events import event_field, parse_well_formed_events
from presslake.streaming.history import MergeOnReadTable, aggregate_with_state

LIKE_TOTALS = "like_totals"
VIEW_LEADERBOARD = "view_leaderboard"
CATEGORY_WINDOWS = "category_windows"

_LEADERBOARD_SCHEMA = (
    "place int, article_key string, total_views bigint, tracked_articles bigint"
)

log = logging.getLogger(__name__)


def like_totals_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of reaction counts per article, across all reaction types."""
    reactions = parse_well_formed_events(
        stream_topics(spark, data_dir, [events.REACTIONS_TOPIC])
    )
    totals = reactions.groupBy(events.article_key()).agg(
        count("*").alias("total_likes")
    )
    return _maintain_running_counts(Store(spark, out_dir), LIKE_TOTALS, totals, every)


def category_minute_windows_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of view counts per category in one-minute event-time windows.

    There is no watermark, so a view updates its window however late it arrives. The state
    grows by one count per category and minute, regardless of traffic.
    """
    views = parse_well_formed_events(
        stream_topics(spark, data_dir, [events.VIEWS_TOPIC])
    ).select(
        events.category_id(),
        from_epoch_millis(event_field("timestamp")).alias("event_time"),
    )
    window_counts = (
        views.groupBy("category_id", window("event_time", "1 minute"))
        .count()
        .select(
            "category_id",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            events.category_label().alias("category_name"),
            col("count").alias("window_count"),
        )
    )
    return _maintain_running_counts(
        Store(spark, out_dir), CATEGORY_WINDOWS, window_counts, every
    )


def _maintain_running_counts(
    store: Store, name: str, counts: DataFrame, every: str | None
) -> DataFrame:
    """Upsert the running count in the last column. Counts only increase, so the max is current."""
    *key_columns, count_column = counts.columns
    table = MergeOnReadTable(
        store, name, counts.schema, key_columns, **{count_column: F.max(count_column)}
    )
    runner.run(
        counts, store, name, lambda updates, _: [table.upsert(updates)], every, "update"
    )
    return table.read()


def log_leaders(leaders: list[Row]) -> None:
    """Write a leaderboard report to the log."""
    tracked_count = leaders[0].tracked_articles if leaders else 0
    standings = [(leader.article_key, leader.total_views) for leader in leaders]
    log.info("%d articles tracked, most viewed: %s", tracked_count, standings)


def view_leaderboard_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    limit: int = 3,
    report_seconds: float = 30,
    report: Callable[[list[Row]], None] = log_leaders,
) -> DataFrame:
    """Maintain and return a leaderboard of the most viewed articles and the tracked article count.

    The leaderboard is reported at fixed intervals while the stream runs and again when it ends.
    """
    store = Store(spark, out_dir)
    leaderboard = store.table(VIEW_LEADERBOARD, initial=_LEADERBOARD_SCHEMA)
    views = parse_well_formed_events(
        stream_topics(spark, data_dir, [events.VIEWS_TOPIC])
    )
    totals = aggregate_with_state(
        views.select(events.article_key()), ["article_key"], total_views=count("*")
    )

    def process_batch(updates: DataFrame, _: str) -> list[Change]:
        return [
            leaderboard.replace(
                _update_leaderboard(leaderboard.read(), materialize(updates), limit)
            )
        ]

    query = runner.start(
        totals, store, VIEW_LEADERBOARD, process_batch, every, "update"
    )
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(report_seconds)
        report(leaderboard.read().orderBy("place").take(limit))
    return leaderboard.read()


def _update_leaderboard(
    leaderboard: DataFrame, updates: DataFrame, limit: int
) -> DataFrame:
    """Rerank the previous leaders and updated articles, which suffices as totals only increase."""
    rank_order = [desc("total_views"), "article_key"]
    candidates = (
        updates.orderBy(*rank_order)
        .limit(limit)
        .unionByName(leaderboard, allowMissingColumns=True)
        .groupBy("article_key")
        .agg(F.max("total_views").alias("total_views"))
    )
    previous_count = fill_null(leaderboard.agg(F.max("tracked_articles")).scalar(), 0)
    tracked_count = previous_count + updates.agg(count_if("is_new")).scalar()
    return top_n(candidates, rank_order, limit).select(
        "place", "article_key", "total_views", tracked_count.alias("tracked_articles")
    )
