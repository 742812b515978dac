"""Export articles for a key-value cache."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    desc,
    from_json,
    isnotnull,
    lit,
    struct,
    substring_index,
    to_json,
)

from presslake.functions.columns import fill_null
from presslake.functions.times import at, format_iso_timestamp
from presslake.operators.joins import union_by_name
from presslake.operators.top import top_n
from presslake.site import CACHE_KEY_PREFIX, CACHE_TTL, get_current_time
from presslake.sources.store import Store
from presslake.sources.tables import read_table

ENTRIES = "cache_entries"
LEADERBOARD = "top_articles"

_ARTICLE_JSON = (
    "id bigint, title string, category string, published_at string, views bigint"
)
_VIEWS_SUFFIX = ":views"


def article_cache_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Store a new cache snapshot and return each article as a cache client would see it.

    Each article gets a JSON entry with a one-hour TTL, a view counter that never expires,
    and a score on the leaderboard. The snapshot fully replaces the previous one.
    """
    as_of = as_of or get_current_time()
    store = Store(spark, out_dir)
    _take_snapshot(store, data_dir, as_of)
    article_entries = store.table(ENTRIES).read().filter(isnotnull("expires_at"))
    return article_entries.withColumn(
        "article", from_json("value", _ARTICLE_JSON)
    ).select(
        col("article.id").alias("news_id"),
        col("key").alias("article_key"),
        concat("key", lit(_VIEWS_SUFFIX)).alias("views_key"),
        "article.views",
        "expires_at",
        col("value").alias("article_json"),
        "article.title",
        "article.category",
        "article.published_at",
    )


def cache_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the cached leaderboard's top articles with their JSON entries (null if expired).

    A snapshot is taken first if the store has none.
    """
    as_of = as_of or get_current_time()
    store = Store(spark, out_dir)
    if not store.table(LEADERBOARD).exists:
        _take_snapshot(store, data_dir, as_of)
    leaders = top_n(store.table(LEADERBOARD).read(), [desc("views"), "news_id"], limit)
    keyed_leaders = leaders.withColumn("key", concat(lit(CACHE_KEY_PREFIX), "news_id"))
    entries = read_unexpired_entries(store, as_of).join(
        broadcast(keyed_leaders), "key", "left_semi"
    )
    return keyed_leaders.join(entries, "key", "left").select(
        "place", "news_id", "views", col("value").alias("article_json")
    )


def read_unexpired_entries(store: Store, as_of: datetime) -> DataFrame:
    """Return the cache entries that have not expired at ``as_of``."""
    return (
        store.table(ENTRIES)
        .read()
        .filter(fill_null(col("expires_at") > at(as_of), True))
    )


def _take_snapshot(store: Store, data_dir: str, as_of: datetime) -> None:
    news = read_table(store.spark, data_dir, "news")
    scores = news.withColumn("views", fill_null("views_count", 0).cast("bigint"))
    key = concat(lit(CACHE_KEY_PREFIX), "news_id")
    article = struct(
        col("news_id").alias("id"),
        "title",
        col("category_name").alias("category"),
        substring_index(format_iso_timestamp("publish_date"), ".", 1).alias(
            "published_at"
        ),
        "views",
    )
    categories = read_table(store.spark, data_dir, "categories")
    article_entries = scores.join(categories, "category_id", "left").select(
        key.alias("key"),
        to_json(article, {"ignoreNullFields": "false"}).alias("value"),
        at(as_of + CACHE_TTL).alias("expires_at"),
    )
    counter_entries = scores.select(
        concat(key, lit(_VIEWS_SUFFIX)).alias("key"),
        col("views").cast("string").alias("value"),
    )
    store.commit(
        store.table(ENTRIES).replace(union_by_name([article_entries, counter_entries])),
        store.table(LEADERBOARD).replace(scores.select("news_id", "views")),
    )
