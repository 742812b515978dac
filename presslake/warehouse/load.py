"""Load the raw relational exports into warehouse tables, enforcing their constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnotnull, length, lit, size

from presslake.functions.columns import matching_condition_names
from presslake.operators.joins import null_safe_join, with_membership_flag
from presslake.sources.exports import read_validated_export
from presslake.sources.scratch import materialize
from presslake.sources.store import Store

ARTICLES = "news"
QUARANTINE = "news_quarantine"
DIMENSIONS = ("categories", "sources", "authors")

# Column length limits and defaults from the warehouse's article schema.
MAX_TITLE_LENGTH = 255
MAX_URL_LENGTH = 500
DEFAULTS = {"views_count": 0, "likes_count": 0, "shares_count": 0, "is_active": True}


def news_warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load categories, sources, authors and then articles; return each article's load status.

    An export whose columns do not match its schema fails the load before anything is written.
    Articles that fail validation go to a quarantine table with their rejection reasons. Every run
    replaces the tables, so the load is idempotent.
    """
    exports = {
        name: read_validated_export(spark, data_dir, name)
        for name in (*DIMENSIONS, "news")
    }
    store = Store(spark, out_dir)
    store.commit(*[store.table(name).replace(exports[name]) for name in DIMENSIONS])

    news = exports["news"].fillna(DEFAULTS)
    rejected = find_rejected_articles(
        news, *[store.table(name).read() for name in DIMENSIONS]
    )
    articles = store.table(ARTICLES)
    quarantine = store.table(QUARANTINE)
    store.commit(
        articles.replace(news.join(rejected, "news_id", "left_anti")),
        quarantine.replace(news.join(rejected, "news_id")),
    )
    accepted = articles.read().withColumn("reasons", array().cast("array<string>"))
    return accepted.unionByName(quarantine.read()).select(
        "news_id", (size("reasons") == 0).alias("loaded"), "reasons", *DEFAULTS
    )


def find_rejected_articles(
    news: DataFrame, categories: DataFrame, sources: DataFrame, authors: DataFrame
) -> DataFrame:
    """Return ``news_id`` and ``reasons`` for the articles that fail validation.

    Among otherwise valid articles sharing a URL, the lowest id is loaded. Validation carries only
    ids and URLs, and the result is materialized so that Spark knows its size: as long as few
    articles are rejected, the article bodies are loaded without a shuffle.
    """
    flagged = news
    for key, dimension in (
        ("category_id", categories),
        ("source_id", sources),
        ("author_id", authors),
    ):
        flagged = with_membership_flag(flagged, dimension, key, f"known_{key}")
    rule_violations = matching_condition_names(
        {
            "title_too_long": length("title") > MAX_TITLE_LENGTH,
            "url_too_long": length("url") > MAX_URL_LENGTH,
            "unknown_category": _violates_foreign_key("category_id"),
            "unknown_source": _violates_foreign_key("source_id"),
            "unknown_author": _violates_foreign_key("author_id"),
        }
    )
    checked = materialize(
        flagged.select("news_id", "url", rule_violations.alias("reasons"))
    )
    valid_with_url = checked.filter((size("reasons") == 0) & isnotnull("url"))
    duplicate_urls = (
        valid_with_url.groupBy("url")
        .agg(F.min("news_id").alias("holder"), count("*").alias("claims"))
        .filter(col("claims") > 1)
    )
    duplicate_articles = (
        null_safe_join(valid_with_url, duplicate_urls, ["url"], "inner")
        .filter(col("news_id") != col("holder"))
        .select("news_id", lit(["duplicate_url"]).alias("reasons"))
    )
    return materialize(
        checked.filter(size("reasons") > 0).drop("url").unionByName(duplicate_articles)
    )


def _violates_foreign_key(key: str) -> Column:
    return isnotnull(key) & ~col(f"known_{key}")
