"""Row-level reconciliation of the author-day mart against the current source documents."""

import logging
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, to_date, when

from presslake.functions.times import at
from presslake.marts.authors import (
    AUTHOR_DAY_KEY,
    AUTHOR_DAY_MART,
    aggregate_author_days,
)
from presslake.operators.joins import union_by_name
from presslake.sources.scratch import materialize
from presslake.sources.store import Store
from presslake.sources.tables import read_table

VERDICTS = ("ok", "stale", "missing", "orphaned")

# The metrics to compare, mapped to their columns in the mart.
_METRIC_COLUMNS = {
    "articles": "articles_count",
    "views": "total_views",
    "likes": "total_likes",
    "categories": "categories",
}

log = logging.getLogger(__name__)


def check_author_day_mart(
    spark: SparkSession, data_dir: str, mart_dir: str, since: datetime | None = None
) -> DataFrame:
    """Classify the rows of a stored author-day mart as ok, stale, missing or orphaned.

    Mart and source are compared from ``since`` on: by default from the mart's first day, or over
    all time if it is empty. Neither is modified. A summary of the results is logged.
    """
    mart_df = Store(spark, mart_dir).table(AUTHOR_DAY_MART).read()
    documents = read_table(spark, data_dir, "article_docs")
    if since is None:
        (first_day,) = mart_df.agg(F.min("publish_day")).first()
        since = datetime.combine(first_day, time.min) if first_day else datetime.min
    recent_df = mart_df.filter(col("publish_day") >= to_date(at(since)))
    reconciled_df = materialize(
        reconcile_with_source(recent_df, aggregate_author_days(documents, since))
    )
    summary = summarize_reconciliation(reconciled_df, documents).first()
    log.info("checked %s: %s", AUTHOR_DAY_MART, summary.asDict())
    if summary.mart_is_empty:
        log.warning("%s is empty", AUTHOR_DAY_MART)
    return reconciled_df


def reconcile_with_source(mart_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return one row per key on either side, with the metrics of both and a ``verdict``."""
    cols_by_side = {
        side: [f"{side}_{metric}" for metric in _METRIC_COLUMNS]
        for side in ("mart", "source")
    }
    combined_df = union_by_name(
        df.select(*AUTHOR_DAY_KEY, *_METRIC_COLUMNS.values()).toDF(
            *AUTHOR_DAY_KEY, *cols_by_side[side]
        )
        for side, df in (("mart", mart_df), ("source", source_df))
    )
    verdict = (
        when(isnull("mart_articles"), "missing")
        .when(isnull("source_articles"), "orphaned")
        .when(struct(*cols_by_side["mart"]) == struct(*cols_by_side["source"]), "ok")
        .otherwise("stale")
    )
    metric_aggs = [
        F.max(name).alias(name)
        for side_cols in cols_by_side.values()
        for name in side_cols
    ]
    return (
        combined_df.groupBy(*AUTHOR_DAY_KEY)
        .agg(*metric_aggs)
        .withColumn("verdict", verdict)
    )


def summarize_reconciliation(
    reconciled_df: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return a single row with the counts of mart rows, documents and rows per verdict."""
    return reconciled_df.agg(
        count("mart_articles").alias("mart_rows"),
        (count("mart_articles") == 0).alias("mart_is_empty"),
        *[count_if(col("verdict") == verdict).alias(verdict) for verdict in VERDICTS],
    ).withColumn("documents", documents.agg(count("*")).scalar())
