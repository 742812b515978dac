"""Inventory of the batch marts and reconciliation against the source documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, when

from presslake.documents.collection import publish_day, is_published_since
from presslake.functions.columns import matching_condition_names, total
from presslake.marts import authors, daily
from presslake.operators.joins import union_by_name
from presslake.sources.store import Store
from presslake.sources.tables import read_table

_MART_BUILDERS = {
    authors.AUTHOR_CATEGORY_MART: authors.author_category_mart,
    authors.AUTHOR_CATEGORY_DAY_MART: authors.author_category_day_mart,
    authors.AUTHOR_DAY_MART: authors.author_day_mart_refresh,
    daily.DAILY_CATEGORY_MART: daily.daily_category_mart,
}


def mart_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build any missing marts, then count each mart's rows, documents and views."""
    store = _build_all_marts(spark, data_dir, out_dir)
    return union_by_name(
        store.table(name)
        .read()
        .agg(
            lit(name).alias("mart_name"),
            count("*").alias("row_count"),
            total("articles_count").alias("articles_count"),
            total("total_views").alias("total_views"),
        )
        for name in _MART_BUILDERS
    )


def mart_totals_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each mart's daily document and view counts with its source.

    Missing marts are built first. The all-time mart gets a single row with a null day, and the
    incremental mart is checked from its first day on. ``matches`` is false where a mart is stale
    or corrupt. The documents are read once for all marts.
    """
    store = _build_all_marts(spark, data_dir, out_dir)
    marts_df = union_by_name(
        store.table(name).read().withColumn("mart_name", lit(name))
        for name in _MART_BUILDERS
    ).withColumnsRenamed(
        {"articles_count": "mart_articles", "total_views": "mart_views"}
    )

    is_active = col("metadata.is_active")
    is_active_with_views = is_active & (col("metrics.views") > 0)
    (first_day,) = (
        store.table(authors.AUTHOR_DAY_MART).read().agg(F.min("publish_day")).first()
    )
    source_filters = {
        authors.AUTHOR_CATEGORY_MART: is_active,
        authors.AUTHOR_CATEGORY_DAY_MART: is_active_with_views
        & is_published_since(authors.FULL_MART_SINCE),
        authors.AUTHOR_DAY_MART: publish_day() >= lit(first_day),
        daily.DAILY_CATEGORY_MART: is_active
        & is_published_since(daily.DAILY_MART_SINCE),
    }
    has_daily_grain = col("mart_name") != authors.AUTHOR_CATEGORY_MART
    source_df = (
        read_table(spark, data_dir, "article_docs")
        .withColumn("mart_name", explode(matching_condition_names(source_filters)))
        .select(
            "mart_name",
            when(has_daily_grain, publish_day()).alias("publish_day"),
            lit(1).alias("source_articles"),
            col("metrics.views").alias("source_views"),
        )
    )
    metric_cols = ("mart_articles", "source_articles", "mart_views", "source_views")
    return (
        union_by_name([marts_df, source_df])
        .groupBy("mart_name", "publish_day")
        .agg(*[total(name).alias(name) for name in metric_cols])
        .withColumn(
            "matches",
            expr("mart_articles = source_articles AND mart_views = source_views"),
        )
        .orderBy("matches", "mart_name", "publish_day")
    )


def _build_all_marts(spark: SparkSession, data_dir: str, out_dir: str | None) -> Store:
    store = Store(spark, out_dir)
    for name, build in _MART_BUILDERS.items():
        if not store.table(name).exists:
            build(spark, data_dir, store.folder.uri)
    store.refresh()
    return store
