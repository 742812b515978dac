"""Sessionize reader views, likes and shares by inactivity gap.

Time is bucketed into *slots* as long as the gap. A reader's events within one slot always belong
to one session, so they are pre-aggregated to one row, which limits skew even from crawlers.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from presslake.functions.columns import fill_null
from presslake.functions.times import from_epoch_millis
from presslake.operators.joins import (
    null_safe_join,
    salted_join,
    union_by_name,
    semi_join,
    anti_join,
)
from presslake.sources.scratch import materialize
from presslake.sources.store import Change, Store
from presslake.sources.topics import stream_topics
from presslake.streaming import events, runner
from presslake.streaming.events import event_field
from presslake.streaming.history import (
    HOUR_COLUMN,
    get_min_timestamp,
    get_hour_partitions_between,
    collect_hour_partitions,
    with_hour,
)

SESSIONS = "reader_sessions"
SESSION_ARTICLES = "reader_session_articles"

SESSION_GAP = timedelta(minutes=30)

_COUNTED_EVENT_TYPES = {
    "views": events.VIEWED,
    "likes": events.LIKED,
    "shares": events.SHARED,
}
_GAP_MARKER = "reader_session_gap_ms"

# A stored session is keyed by its user and its first slot.
_SESSION_KEY = ("user_id", "slot")
_SESSION_SCHEMA = f"""
    user_id string, slot bigint, session_start timestamp_ntz, session_end timestamp_ntz,
    views bigint, likes bigint, shares bigint, articles_read bigint, {HOUR_COLUMN} string
"""
_ARTICLE_SCHEMA = (
    f"user_id string, slot bigint, article_id bigint, {HOUR_COLUMN} string"
)


def reader_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Maintain a table of reader sessions, each ending after at least ``gap`` of inactivity.

    Uses event time with no watermark: however late an event is, it extends or merges the adjacent
    sessions. Sessions and their distinct articles (one row each) are partitioned by session end
    hour, and a batch overwrites only the partitions of the sessions that it changes.
    """
    store = Store(spark, out_dir)
    slot_millis = _resolve_gap_millis(store, gap)
    sessions = store.table(SESSIONS, initial=_SESSION_SCHEMA, partition_by=HOUR_COLUMN)
    articles = store.table(
        SESSION_ARTICLES, initial=_ARTICLE_SCHEMA, partition_by=HOUR_COLUMN
    )

    def process_batch(batch: DataFrame, _: str) -> list[Change]:
        by_article = materialize(
            _merge_session_fragments(batch, *_SESSION_KEY, "article_id")
        )
        new_fragments = _merge_session_fragments(by_article, *_SESSION_KEY)
        recent_sessions = sessions.read(
            get_hour_partitions_between(
                sessions, get_min_timestamp(by_article, "session_start") - gap
            )
        )
        candidate_sessions = semi_join(
            recent_sessions, by_article.select("user_id").distinct(), ["user_id"]
        )
        fragments = materialize(
            _find_changed_session_fragments(
                union_by_name([candidate_sessions, new_fragments]), gap
            )
        )
        rekeyed = fragments.withColumn("slot", col("first_slot"))
        changed = with_hour(
            _merge_session_fragments(rekeyed, *_SESSION_KEY), "session_end"
        )
        affected_partitions = collect_hour_partitions(fragments, changed)

        viewed_articles = by_article.filter(isnotnull("article_id")).select(
            *_SESSION_KEY, "article_id"
        )
        session_articles = materialize(
            _reassign_session_articles(
                union_by_name([articles.read(affected_partitions), viewed_articles]),
                fragments,
            )
        )
        article_counts = session_articles.groupBy(*_SESSION_KEY).agg(
            count("*").alias("articles_read")
        )
        changed_with_counts = null_safe_join(
            changed, article_counts, _SESSION_KEY
        ).fillna({"articles_read": 0})
        unchanged = anti_join(
            sessions.read(affected_partitions), fragments, _SESSION_KEY
        )
        return [
            sessions.replace_partitions(
                unchanged.unionByName(changed_with_counts), drop=affected_partitions
            ),
            articles.replace_partitions(session_articles, drop=affected_partitions),
        ]

    messages = stream_topics(
        spark, data_dir, [events.VIEWS_TOPIC, events.REACTIONS_TOPIC]
    )
    runner.run(
        _to_single_event_sessions(messages, slot_millis),
        store,
        SESSIONS,
        process_batch,
        every,
    )
    return sessions.read().drop("slot", HOUR_COLUMN)


def _resolve_gap_millis(store: Store, gap: timedelta) -> int:
    """Return the gap in milliseconds. It is persisted on first use, and later runs must match it."""
    millis, remainder = divmod(gap, timedelta(milliseconds=1))
    if millis < 1 or remainder:
        raise ValueError(
            f"the gap must be a positive number of whole milliseconds, not {gap}"
        )
    if _GAP_MARKER not in store.marks:
        store.commit(marks={_GAP_MARKER: millis})
    if store.marks[_GAP_MARKER] != millis:
        raise ValueError(
            f"the stored sessions have a gap of {store.marks[_GAP_MARKER]} ms"
        )
    return millis


def _to_single_event_sessions(messages: DataFrame, slot_millis: int) -> DataFrame:
    event_type = col("kind")
    event_time = from_epoch_millis("millis")
    parsed = events.parse_well_formed_events(messages).select(
        event_field("metadata.userId").alias("user_id"),
        event_field("eventType").alias("kind"),
        event_field("timestamp").alias("millis"),
        event_field("payload.articleId").alias("article_id"),
    )
    is_valid = (
        event_type.isin(*_COUNTED_EVENT_TYPES.values())
        & isnotnull("user_id")
        & event_time.isNotNull()
    )
    return parsed.filter(is_valid).select(
        "user_id",
        expr(f"millis div {slot_millis}").alias("slot"),
        when(event_type == events.VIEWED, col("article_id")).alias("article_id"),
        event_time.alias("session_start"),
        event_time.alias("session_end"),
        *[
            (event_type == counted_type).cast("bigint").alias(name)
            for name, counted_type in _COUNTED_EVENT_TYPES.items()
        ],
    )


def _merge_session_fragments(fragments: DataFrame, *keys: str) -> DataFrame:
    return fragments.groupBy(*keys).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[F.sum(name).alias(name) for name in _COUNTED_EVENT_TYPES],
    )


def _find_changed_session_fragments(fragments: DataFrame, gap: timedelta) -> DataFrame:
    """Return new fragments and the stored sessions they merge with, plus the merged bounds."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = fill_null(col("session_start") - lit(gap) >= previous_end, True)
    session_window = Window.partitionBy("user_id", "first_slot")
    return (
        fragments.withColumn("first_slot", when(is_session_start, col("slot")))
        .withColumn("first_slot", F.max("first_slot").over(user_window))
        .withColumn("last_event", F.max("session_end").over(session_window))
        .withColumn("is_changed", bool_or(isnull(HOUR_COLUMN)).over(session_window))
        .filter("is_changed")
    )


def _reassign_session_articles(articles: DataFrame, fragments: DataFrame) -> DataFrame:
    """Rekey articles to their merged sessions and deduplicate. Unmatched rows keep their key."""
    session_mapping = with_hour(fragments, "last_event").select(
        *_SESSION_KEY, "first_slot", col(HOUR_COLUMN).alias("to")
    )
    return (
        salted_join(articles, session_mapping.distinct(), _SESSION_KEY)
        .select(
            "user_id",
            coalesce("first_slot", "slot").alias("slot"),
            "article_id",
            coalesce("to", HOUR_COLUMN).alias(HOUR_COLUMN),
        )
        .distinct()
    )
