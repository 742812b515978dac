"""Reports comparing each article with others by category, author or publish date."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, try_divide

from presslake.functions.ratios import half_away
from presslake.operators.joins import null_safe_join
from presslake.operators.ordered import (
    with_row_number,
    with_lag,
    with_running_sums,
    with_rolling_sums_by_time,
    with_rolling_sums_by_rows,
)
from presslake.reports.authors import read_author_names
from presslake.reports.measures import read_news_since
from presslake.site import get_current_time
from presslake.sources.scratch import materialize
from presslake.sources.tables import read_table


def article_view_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active article's rank within its category and global dense rank, by views.

    Only the distinct view counts are sorted; their ranks are then joined back to the articles.
    """
    articles = (
        read_table(spark, data_dir, "news")
        .filter("is_active")
        .join(read_table(spark, data_dir, "categories"), "category_id")
    )
    views_desc = [desc("views_count")]
    tie_counts = articles.groupBy("category_id", "views_count").agg(
        count("*").alias("tied")
    )
    running_counts = with_running_sums(
        tie_counts, ["category_id"], views_desc, reached=col("tied")
    )
    global_ranks = with_row_number(
        running_counts.select("views_count").distinct(), [], views_desc, "global_rank"
    )
    ranks = null_safe_join(running_counts, global_ranks, ["views_count"])
    return null_safe_join(articles, ranks, ["category_id", "views_count"]).select(
        "news_id",
        "category_name",
        "views_count",
        (col("reached") - col("tied") + 1).alias("rank_in_category"),
        "global_rank",
    )


def article_share_of_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewed article's percentage of its category's total views."""
    viewed_articles = read_table(spark, data_dir, "news").filter(col("views_count") > 0)
    totals = (
        viewed_articles.groupBy("category_id")
        .agg(F.sum("views_count").alias("category_views"))
        .join(read_table(spark, data_dir, "categories"), "category_id")
        .select("category_id", "category_name", "category_views")
    )
    return viewed_articles.join(materialize(totals), "category_id").select(
        "news_id",
        "category_name",
        "views_count",
        "category_views",
        half_away.percent("views_count", "category_views", 2).alias(
            "percent_of_category"
        ),
    )


def author_previous_article_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference in views between each article and its author's previous article."""
    articles = (
        read_table(spark, data_dir, "news")
        .filter(isnotnull("author_id"))
        .select("news_id", "author_id", "publish_date", "views_count")
    )
    return (
        with_lag(
            articles,
            ["author_id"],
            ["publish_date", "news_id"],
            "views_count",
            "prev_views",
        )
        .join(read_author_names(spark, data_dir), "author_id")
        .select(
            "news_id",
            "author_id",
            "author_name",
            "publish_date",
            "views_count",
            "prev_views",
            (col("views_count").cast("bigint") - col("prev_views")).alias("views_diff"),
        )
    )


def views_moving_average(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return 7-row and 7-day moving averages of views for recent articles."""
    as_of = as_of or get_current_time()
    articles = read_news_since(spark, data_dir, as_of - timedelta(days=days)).select(
        "news_id", "publish_date", "views_count"
    )
    views = col("views_count")
    moving_avg = try_divide("views", "known")
    row_window_sums = with_rolling_sums_by_rows(
        articles,
        ["publish_date", "news_id"],
        7,
        views=views,
        known=views.isNotNull().cast("int"),
    )
    time_window_sums = with_rolling_sums_by_time(
        articles.groupBy("publish_date").agg(
            F.sum(views).alias("views"), count(views).alias("known")
        ),
        [],
        ["publish_date"],
        timedelta(days=7),
        views=col("views"),
        known=col("known"),
    )
    return null_safe_join(
        row_window_sums.select(
            *articles.columns, moving_avg.alias("moving_avg_7_rows")
        ),
        time_window_sums.select("publish_date", moving_avg.alias("moving_avg_7_days")),
        ["publish_date"],
    )
