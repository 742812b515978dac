"""Metrics shared by the article reports.

Each task partially aggregates its articles before the shuffle, so hot keys do not cause skew.
The small category and source tables can be joined at any stage; the author table grows over
time, so it is only joined after aggregating to one row per author.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from presslake.functions.columns import ColumnOrName
from presslake.functions.ratios import half_away
from presslake.functions.times import at
from presslake.sources.tables import read_table

# Spark prunes any aggregates that a report does not use.
_TOTAL_EXPRESSIONS = (
    "count(*) AS articles_count",
    "count(views_count) AS articles_with_views",
    "sum(views_count) AS total_views",
    "max(views_count) AS max_views",
    "sum(likes_count) AS total_likes",
    "sum(shares_count) AS total_shares",
)


def read_news_since(spark: SparkSession, data_dir: str, start: datetime) -> DataFrame:
    """Read articles with a publish date at or after ``start``, including scheduled articles."""
    return read_table(spark, data_dir, "news").filter(col("publish_date") >= at(start))


def aggregate_article_totals(
    news: DataFrame, *group_keys: ColumnOrName, **extra_aggs: Column
) -> DataFrame:
    """Compute counts, sums and maximum views per group, plus any ``extra_aggs``."""
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return news.groupBy(*group_keys).agg(*map(expr, _TOTAL_EXPRESSIONS), *aliased_aggs)


def aggregate_by_dimension(
    news: DataFrame, dimension: DataFrame, join_key: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate article totals by ``join_key`` and inner join them to a dimension table."""
    return aggregate_article_totals(news, join_key, **extra_aggs).join(
        dimension, join_key
    )


def read_categorized_news_since(
    spark: SparkSession, data_dir: str, start: datetime, how: str = "inner"
) -> DataFrame:
    """Read articles with ``read_news_since`` and join their ``category_name``."""
    category_names = read_table(spark, data_dir, "categories").select(
        "category_id", "category_name"
    )
    return read_news_since(spark, data_dir, start).join(
        category_names, "category_id", how
    )


def mean_views(scale: int | None = None) -> Column:
    """Compute the mean of non-null view counts from ``aggregate_article_totals`` output."""
    if scale is None:
        return try_divide("total_views", "articles_with_views")
    return half_away.ratio("total_views", "articles_with_views", scale)


def engagement_rate(scale: int) -> Column:
    """Compute likes per 100 views from ``aggregate_article_totals`` output."""
    return half_away.percent("total_likes", "total_views", scale).alias(
        "engagement_rate"
    )


def grand_total(column: str) -> Column:
    """Sum a column over an unpartitioned window.

    Use only on small DataFrames, such as those with one row per hour, category or source.
    """
    return F.sum(column).over(Window.partitionBy())
