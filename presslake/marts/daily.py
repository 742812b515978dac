"""Build and query the mart of daily totals per category."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc

from presslake.documents.collection import (
    read_active_documents,
    aggregate_document_totals,
    publish_day,
)
from presslake.sources.store import Store

DAILY_CATEGORY_MART = "daily_category_mart"
DAILY_MART_SINCE = datetime(2024, 1, 1)


def daily_category_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = DAILY_MART_SINCE,
) -> DataFrame:
    """Rebuild the totals of active documents per day and category."""
    totals = aggregate_document_totals(
        read_active_documents(spark, data_dir, since), publish_day(), "category"
    )
    mart = Store(spark, out_dir).table(
        DAILY_CATEGORY_MART, sort_by=["publish_day", "category"]
    )
    return mart.rebuild(totals.drop("total_comments"))


def daily_category_listing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
    category: str | None = None,
    limit: int = 20,
) -> DataFrame:
    """List daily mart rows by latest day, then most views, optionally filtered by day or category.

    The mart is built first if it does not exist.
    """
    mart = Store(spark, out_dir).table(DAILY_CATEGORY_MART)
    mart_df = (
        mart.read() if mart.exists else daily_category_mart(spark, data_dir, out_dir)
    )
    if day is not None:
        mart_df = mart_df.filter(col("publish_day") == day)
    if category is not None:
        mart_df = mart_df.filter(col("category") == category)
    sort_order = [desc("publish_day"), desc("total_views"), asc_nulls_last("category")]
    return mart_df.orderBy(*sort_order).limit(limit)
