"""Top-N reports for articles and comments.

Each report selects its top rows before joining tags and comments, so the bridge and comment
tables are scanned but never shuffled, and there is no join fan-out between them.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc,
    avg,
    col,
    collect_set,
    count,
    desc,
    length,
    sort_array,
)

from presslake.functions.ratios import half_away
from presslake.functions.times import add_months, at
from presslake.operators.top import top_n_filtered
from presslake.reports.authors import read_author_names
from presslake.reports.measures import read_news_since
from presslake.site import get_current_time
from presslake.sources.scratch import materialize
from presslake.sources.tables import read_table

_HEADLINE_COLUMNS = ("news_id", "title", "publish_date")
_COUNT_COLUMNS = ("views_count", "likes_count", "shares_count")
_NAME_COLUMNS = ("category_name", "source_name", "author_name")


def most_viewed_articles(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most viewed active articles of all time, with their category if they have one."""
    active_news = read_table(spark, data_dir, "news").filter("is_active")
    top_articles = active_news.orderBy(_order_by_most_viewed()).limit(limit)
    with_category = top_articles.join(
        read_table(spark, data_dir, "categories"), "category_id", "left"
    )
    result = with_category.select(
        *_HEADLINE_COLUMNS, "views_count", "likes_count", "category_name"
    )
    return result.orderBy(_order_by_most_viewed()).limit(limit)


def top_articles_of_week(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, limit: int = 20
) -> DataFrame:
    """Return the most viewed categorized articles from the last seven days."""
    as_of = as_of or get_current_time()
    news = read_news_since(spark, data_dir, as_of - timedelta(days=7))
    categorized = news.join(read_table(spark, data_dir, "categories"), "category_id")
    top_articles = categorized.orderBy(_order_by_most_viewed()).limit(limit)
    return top_articles.select(*_HEADLINE_COLUMNS, "views_count", "category_name")


def top_articles_of_month(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    views_above: int = 1000,
    limit: int = 10,
) -> DataFrame:
    """Return the last month's top articles by views, with category, source and engagement rate."""
    as_of = as_of or get_current_time()
    news = read_news_since(spark, data_dir, add_months(as_of, -1))
    popular_news = _join_category_and_source(
        spark, data_dir, news.filter(col("views_count") > views_above)
    )
    top_articles = popular_news.orderBy(_order_by_most_viewed()).limit(limit)
    return top_articles.select(
        "news_id",
        "title",
        "category_name",
        "source_name",
        "publish_date",
        "views_count",
        "likes_count",
        "shares_count",
        half_away.percent("likes_count", "views_count", 2).alias("engagement_rate"),
    )


def latest_bylines(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return the latest articles from the last month with their author and category."""
    as_of = as_of or get_current_time()
    categorized = (
        read_news_since(spark, data_dir, add_months(as_of, -1))
        .join(read_table(spark, data_dir, "categories"), "category_id")
        .select(*_HEADLINE_COLUMNS, "category_name", "author_id")
    )
    latest_articles = top_n_filtered(
        categorized,
        _order_by_newest(),
        limit,
        partial(_join_author_names, spark, data_dir),
    )
    return latest_articles.select(*_HEADLINE_COLUMNS, "author_name", "category_name")


def latest_articles_feed(
    spark: SparkSession, data_dir: str, limit: int = 15
) -> DataFrame:
    """Return the front page's latest active articles with category, source, author and tags."""
    active_news = _join_category_and_source(
        spark, data_dir, read_table(spark, data_dir, "news").filter("is_active")
    )
    latest_articles = materialize(active_news.orderBy(_order_by_newest()).limit(limit))
    authors = _filter_by_articles(
        read_author_names(spark, data_dir), latest_articles, "author_id"
    )
    return (
        _with_tag_list(spark, data_dir, latest_articles)
        .join(authors, "author_id", "left")
        .select(*_HEADLINE_COLUMNS, *_NAME_COLUMNS, "tag_list")
        .orderBy(_order_by_newest())
        .limit(limit)
    )


def latest_tagged_articles(
    spark: SparkSession, data_dir: str, limit: int = 15
) -> DataFrame:
    """Return the latest categorized articles that have at least one tag, with their tags."""
    categorized = (
        read_table(spark, data_dir, "news")
        .join(read_table(spark, data_dir, "categories"), "category_id")
        .select(*_HEADLINE_COLUMNS, "category_name")
    )

    def join_tags(articles: DataFrame) -> DataFrame:
        return articles.join(_aggregate_tag_lists(spark, data_dir, articles), "news_id")

    return top_n_filtered(categorized, _order_by_newest(), limit, join_tags)


def top_recent_article_cards(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    days: int = 30,
    limit: int = 10,
) -> DataFrame:
    """Return cards with category, source, author and tags for the most viewed recent articles."""
    as_of = as_of or get_current_time()
    news = _join_category_and_source(
        spark, data_dir, read_news_since(spark, data_dir, as_of - timedelta(days=days))
    )
    top_articles = top_n_filtered(
        news,
        _order_by_most_viewed(),
        limit,
        partial(_join_author_names, spark, data_dir),
    )
    cards = _with_tag_list(
        spark,
        data_dir,
        top_articles.select(*_HEADLINE_COLUMNS, "views_count", *_NAME_COLUMNS),
    )
    return cards.orderBy(_order_by_most_viewed()).limit(limit)


def top_commented_article_cards(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2023, 1, 1),
    as_of: datetime | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return full cards with comment statistics for the most viewed articles that have comments."""
    as_of = as_of or get_current_time()
    news = read_news_since(spark, data_dir, since).filter(
        col("publish_date") <= at(as_of)
    )

    def join_author_and_comment_stats(articles: DataFrame) -> DataFrame:
        comment_stats = (
            _filter_by_articles(
                read_table(spark, data_dir, "news_comments"), articles, "news_id"
            )
            .groupBy("news_id")
            .agg(
                count("*").alias("comments_count"),
                avg(length("body")).alias("avg_comment_length"),
            )
        )
        return _join_author_names(spark, data_dir, articles).join(
            comment_stats, "news_id"
        )

    enriched_news = _join_category_and_source(spark, data_dir, news)
    top_articles = top_n_filtered(
        enriched_news, _order_by_most_viewed(), limit, join_author_and_comment_stats
    )
    cards = (
        _with_tag_list(spark, data_dir, top_articles)
        .orderBy(_order_by_most_viewed())
        .limit(limit)
    )
    return cards.select(
        *_HEADLINE_COLUMNS,
        "views_count",
        "likes_count",
        *_NAME_COLUMNS,
        "tag_list",
        "comments_count",
        "avg_comment_length",
    )


def latest_approved_comments(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the latest approved comments on existing articles, with the article titles."""
    titles = read_table(spark, data_dir, "news").select("news_id", "title")
    approved_comments = (
        read_table(spark, data_dir, "news_comments")
        .filter("is_approved")
        .select("comment_id", "news_id", "user_name", "body", "created_at")
    )
    order_by = [desc("created_at"), "comment_id"]
    latest_comments = top_n_filtered(
        approved_comments, order_by, limit, lambda df: df.join(titles, "news_id")
    )
    return latest_comments.select(
        "comment_id", "news_id", "title", "user_name", "body", "created_at"
    )


def _order_by_newest() -> list[Column]:
    return [desc("publish_date"), asc("news_id")]


def _order_by_most_viewed() -> list[Column]:
    return [desc("views_count"), asc("news_id")]


def _join_category_and_source(
    spark: SparkSession, data_dir: str, news: DataFrame
) -> DataFrame:
    """Return articles with their counts and category and source names, dropping unmatched rows."""
    categories = read_table(spark, data_dir, "categories")
    sources = read_table(spark, data_dir, "sources")
    return (
        news.join(categories, "category_id")
        .join(sources, "source_id")
        .select(
            *_HEADLINE_COLUMNS,
            *_COUNT_COLUMNS,
            "category_name",
            "source_name",
            "author_id",
        )
    )


def _join_author_names(
    spark: SparkSession, data_dir: str, articles: DataFrame
) -> DataFrame:
    return articles.join(read_author_names(spark, data_dir), "author_id")


def _filter_by_articles(df: DataFrame, articles: DataFrame, join_key: str) -> DataFrame:
    return df.join(articles.select(join_key), join_key, "left_semi")


def _aggregate_tag_lists(
    spark: SparkSession, data_dir: str, articles: DataFrame
) -> DataFrame:
    return (
        _filter_by_articles(
            read_table(spark, data_dir, "news_tags"), articles, "news_id"
        )
        .join(read_table(spark, data_dir, "tags"), "tag_id")
        .groupBy("news_id")
        .agg(array_join(sort_array(collect_set("tag_name")), ", ").alias("tag_list"))
    )


def _with_tag_list(
    spark: SparkSession, data_dir: str, top_articles: DataFrame
) -> DataFrame:
    return top_articles.join(
        _aggregate_tag_lists(spark, data_dir, top_articles), "news_id", "left"
    )
