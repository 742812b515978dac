"""Linear trend forecasts of view counts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, year

from presslake.functions.times import add_months, at, month_start
from presslake.reports.measures import read_categorized_news_since
from presslake.site import get_current_time
from presslake.sources.tables import read_table


def category_views_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, months: int = 12
) -> DataFrame:
    """Fit a least-squares trend to each category's views over full months; forecast the next month.

    The month index is centered on 0, so the fit needs only two integer sums per category. Empty
    months contribute to neither sum, and constant monthly views give a slope of exactly 0.
    """
    as_of = as_of or get_current_time()
    if months < 2:
        raise ValueError("a trend needs at least two months")
    end = month_start(as_of)
    start = add_months(end, -months)
    month_index = (
        (year("publish_date") - start.year) * 12 + month("publish_date") - start.month
    )
    doubled_centered_index = 2 * month_index - (months - 1)
    regression_sums = (
        read_categorized_news_since(spark, data_dir, start)
        .filter(col("publish_date") < at(end))
        .groupBy("category_name")
        .agg(
            F.sum("views_count").alias("total_views"),
            F.sum(doubled_centered_index.cast("bigint") * col("views_count")).alias(
                "moment"
            ),
        )
    )
    slope = col("moment") / (months * (months**2 - 1) // 6)
    forecast_views = (col("total_views") * (months - 1) + 3 * col("moment")) / (
        months**2 - months
    )
    return (
        read_table(spark, data_dir, "categories")
        .select("category_name")
        .distinct()
        .join(regression_sums, "category_name", "left")
        .fillna(0, ["total_views", "moment"])
        .select(
            "category_name",
            "total_views",
            slope.alias("monthly_trend"),
            forecast_views.alias("forecast_views"),
        )
    )
