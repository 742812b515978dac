"""Author marts: persisted totals and scores for the site's authors."""

import logging
from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    size,
    when,
)

from presslake.documents.collection import (
    read_active_documents,
    author_email,
    author_name,
    collect_categories,
    aggregate_document_totals,
    publish_day,
    is_published_since,
)
from presslake.functions.columns import fill_null
from presslake.functions.ratios import half_even, zero_unless_positive
from presslake.operators.joins import null_safe_join
from presslake.site import get_current_time
from presslake.sources.store import Store
from presslake.sources.tables import read_table

AUTHOR_CATEGORY_MART = "author_category_mart"
AUTHOR_CATEGORY_DAY_MART = "author_category_day_mart"
AUTHOR_CATEGORY_DAY_LEADERS = "author_category_day_leaders"
AUTHOR_DAY_MART = "author_day_mart"

AUTHOR_KEY = ("author_email", "author_name")
AUTHOR_DAY_KEY = (*AUTHOR_KEY, "publish_day")
MERGE_LOOKBACK = timedelta(days=30)
FULL_MART_SINCE = datetime(2023, 1, 1)

# Metric weights for the daily and all-time author scores.
DAY_SCORE_WEIGHTS = {
    "total_views": "0.0003",
    "engagement_rate": "0.4",
    "virality_rate": "0.2",
    "unique_tags_count": "0.01",
}
OVERALL_SCORE_WEIGHTS = {
    "total_views": "0.0004",
    "engagement_rate": "0.3",
    "virality_rate": "0.2",
    "unique_tags_count": "0.01",
}

_SUM_COLUMNS = (
    "articles_count",
    "total_views",
    "total_likes",
    "total_shares",
    "total_comments",
)

log = logging.getLogger(__name__)


def author_category_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the all-time totals and engagement of active documents per author and category."""
    mart = aggregate_document_totals(
        read_active_documents(spark, data_dir), author_name(), "category"
    ).select(
        "author_name",
        "category",
        "articles_count",
        "total_views",
        "total_likes",
        _rate_per_100_views("total_likes", 2).alias("engagement_rate"),
    )
    return Store(spark, out_dir).table(AUTHOR_CATEGORY_MART).rebuild(mart)


def author_category_day_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = FULL_MART_SINCE,
) -> DataFrame:
    """Rebuild the full mart of metrics and scores per day, author and category.

    The top five rows by article count are written to a separate table, with the mart's row count.
    """
    viewed_documents = read_active_documents(spark, data_dir, since).filter(
        col("metrics.views") > 0
    )
    store = Store(spark, out_dir)
    mart = store.table(AUTHOR_CATEGORY_DAY_MART).rebuild(
        compute_daily_author_metrics(viewed_documents)
    )
    ranked_df = mart.orderBy(
        desc("articles_count"), "publish_day", "author_name", "category"
    )
    row_count = mart.agg(count("*")).scalar()
    store.table(AUTHOR_CATEGORY_DAY_LEADERS).rebuild(
        ranked_df.limit(5).withColumn("mart_rows", row_count)
    )
    return mart


def compute_daily_author_metrics(documents: DataFrame) -> DataFrame:
    """Compute the full mart's rows, using ``Author_<doc_id>`` for authors without a full name."""
    group_cols = ("publish_day", "author_name", "category")
    keyed_df = documents.withColumns(
        {
            "publish_day": publish_day(),
            "author_name": coalesce(author_name(), concat(lit("Author_"), "doc_id")),
            "category": fill_null("category", "general"),
        }
    )

    def percent_matching(field: str, value: str) -> Column:
        return half_even.percent(count_if(col(field) == value), count("*"), 1)

    extra_aggs = {
        "avg_reading_time": half_even.mean(fill_null("metrics.reading_time", 3), 2),
        "avg_word_count": half_even.mean(fill_null("metadata.word_count", 300), 2),
        "sources_used_count": count_distinct(fill_null("outlet.name", "Unknown")),
        "positive_sentiment_ratio": percent_matching("metadata.sentiment", "positive"),
        "advanced_content_ratio": percent_matching(
            "metadata.reading_level", "advanced"
        ),
    }
    return (
        _with_tag_count(
            aggregate_document_totals(keyed_df, *group_cols, **extra_aggs),
            keyed_df,
            group_cols,
        )
        .select(
            *group_cols,
            *_SUM_COLUMNS,
            "avg_reading_time",
            "avg_word_count",
            "unique_tags_count",
            "sources_used_count",
            "positive_sentiment_ratio",
            "advanced_content_ratio",
            _rate_per_100_views("total_likes", 3).alias("engagement_rate"),
            _rate_per_100_views("total_shares", 3).alias("virality_rate"),
            _rate_per_100_views("total_comments", 3).alias("comment_engagement"),
        )
        .withColumn("author_score", half_even.weighted_sum(DAY_SCORE_WEIGHTS, 2))
    )


def with_overall_score(totals: DataFrame) -> DataFrame:
    """Add rates and a score computed from authors' all-time totals and ``unique_tags_count``."""
    return (
        totals.withColumn("engagement_rate", _rate_per_100_views("total_likes", 3))
        .withColumn("virality_rate", _rate_per_100_views("total_shares", 3))
        .withColumn("author_score", half_even.weighted_sum(OVERALL_SCORE_WEIGHTS, 2))
    )


def author_day_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge the last 30 days of documents into the mart of totals per author and day.

    The lookback window always starts at midnight, so only whole days are replaced.
    """
    as_of = as_of or get_current_time()
    since = datetime.combine(as_of - MERGE_LOOKBACK, time.min)
    documents = read_table(spark, data_dir, "article_docs")
    return merge_author_days(Store(spark, out_dir), documents, since)


def aggregate_author_days(documents: DataFrame, since: datetime) -> DataFrame:
    """Aggregate document totals and ``categories`` per author and day, from ``since`` on."""
    recent_documents = documents.filter(is_published_since(since))
    return aggregate_document_totals(
        recent_documents,
        author_email(),
        author_name(),
        publish_day(),
        categories=collect_categories(),
    )


def merge_author_days(store: Store, documents: DataFrame, since: datetime) -> DataFrame:
    """Upsert the daily totals of the documents from ``since`` on, and return the whole mart.

    Older days are retained, so the mart accumulates history. ``merge_action`` shows what this run
    did to each row: 'inserted', 'replaced' or 'kept'. A rerun replaces the rows it wrote before.
    """
    merge_keys = AUTHOR_DAY_KEY
    run_id = store.version + 1
    daily_totals = aggregate_author_days(documents, since).select(
        *merge_keys,
        "articles_count",
        "total_views",
        "total_likes",
        "total_shares",
        "categories",
        size("categories").cast("bigint").alias("categories_count"),
        half_even.ratio("total_views", "articles_count", 2).alias(
            "avg_views_per_article"
        ),
        lit(run_id).alias("last_run"),
    )
    schema = daily_totals.withColumn("first_run", lit(run_id)).schema
    mart = store.table(AUTHOR_DAY_MART, initial=schema, key=merge_keys)
    updates_df = null_safe_join(
        daily_totals, mart.read().select(*merge_keys, "first_run"), merge_keys
    ).fillna({"first_run": run_id})
    store.commit(mart.upsert(updates_df))
    mart_df = mart.read()
    log.info("%s holds %d rows", AUTHOR_DAY_MART, mart_df.count())
    merge_action = (
        when(col("first_run") == run_id, "inserted")
        .when(col("last_run") == run_id, "replaced")
        .otherwise("kept")
    )
    return mart_df.withColumn("merge_action", merge_action).drop(
        "first_run", "last_run"
    )


def _rate_per_100_views(metric: str, scale: int) -> Column:
    return zero_unless_positive(
        "total_views", half_even.percent(metric, "total_views", scale)
    )


def _with_tag_count(
    totals: DataFrame, documents: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``unique_tags_count``. Tags are exploded to avoid collecting a group into one array."""
    tag_counts = (
        documents.select(*group_cols, explode("metadata.tags").alias("tag"))
        .groupBy(*group_cols)
        .agg(count_distinct("tag").alias("unique_tags_count"))
    )
    return null_safe_join(totals, tag_counts, group_cols).fillna(
        {"unique_tags_count": 0}
    )
