"""Monthly management report."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hour, lit

from presslake.functions.columns import total
from presslake.functions.ratios import half_away
from presslake.functions.times import add_months
from presslake.reports.measures import (
    aggregate_article_totals,
    engagement_rate,
    read_news_since,
)
from presslake.site import get_current_time
from presslake.sources.scratch import materialize
from presslake.sources.store import Store
from presslake.sources.tables import read_table

METRIC_LIST = "management_metrics"
DASHBOARD_JSON = "management_dashboard"


def management_summary_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row with the last month's totals, top category and top source.

    Categories are ranked by views and sources by article count. The report is also written as a
    human-readable metric/value table and as a single JSON object for dashboards.
    """
    as_of = as_of or get_current_time()
    summary = materialize(
        summarize(
            read_news_since(spark, data_dir, add_months(as_of, -1)),
            read_table(spark, data_dir, "categories"),
            read_table(spark, data_dir, "sources"),
        )
    )
    string_metrics = summary.select(
        *[col(name).cast("string") for name in summary.columns]
    )
    numeric_metrics = summary.drop("top_category", "top_source")
    store = Store(spark, out_dir)
    store.commit(
        store.table(METRIC_LIST).replace(
            string_metrics.unpivot([], None, "metric", "value")
        ),
        store.table(DASHBOARD_JSON, file_format="json").replace(
            numeric_metrics.select(lit("last_month").alias("period"), "*")
        ),
    )
    return summary


def summarize(news: DataFrame, categories: DataFrame, sources: DataFrame) -> DataFrame:
    """Build the summary row from subtotals by category and source, computed in a single scan."""
    subtotals = materialize(
        aggregate_article_totals(
            news, "category_id", "source_id", hours=F.sum(hour("publish_date"))
        )
    )
    sum_cols = ("total_views", "total_likes", "total_shares")
    return subtotals.agg(
        total("articles_count").alias("total_articles"),
        *[F.sum(name).alias(name) for name in (*sum_cols, "hours")],
    ).select(
        "total_articles",
        *sum_cols,
        half_away.ratio("hours", "total_articles", 1).alias("avg_publish_hour"),
        engagement_rate(2),
        _top_name_by_metric(
            subtotals.join(categories, "category_id"), "category_name", "total_views"
        ).alias("top_category"),
        _top_name_by_metric(
            subtotals.join(sources, "source_id"), "source_name", "articles_count"
        ).alias("top_source"),
    )


def _top_name_by_metric(subtotals: DataFrame, name_col: str, metric_col: str) -> Column:
    totals = subtotals.groupBy(name_col).agg(F.sum(metric_col).alias("figure"))
    return totals.orderBy(desc("figure"), name_col).limit(1).select(name_col).scalar()
