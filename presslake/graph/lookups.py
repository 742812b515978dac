"""Graph queries over a node's direct neighbors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    lit,
    sort_array,
    when,
)

from presslake.functions.columns import (
    ColumnOrName,
    nan_to_null,
    as_column,
    fill_null,
    total,
)
from presslake.functions.ratios import half_away
from presslake.graph.model import NODE_KEYS
from presslake.graph.stored import open_graph
from presslake.operators.joins import union_by_name
from presslake.sources.scratch import materialize


def graph_pattern_lookups(
    spark: SparkSession,
    data_dir: str,
    category: str = "technology",
    tag: str = "ai",
    source: str = "Ovrelun Wire",
) -> DataFrame:
    """Run the standard one-hop queries, returning a node key, caption and metric per match."""
    graph = open_graph(spark, data_dir)
    article_cols = ("news_id", "title", "views_count")
    categorized = graph.articles_with("Category")
    in_category = categorized.filter(col("category_name") == category)
    in_source = graph.articles_with("Source").filter(col("source_name") == source)
    with_tag = graph.articles.join(
        graph.tag_links.filter(col("tag_name") == tag).distinct(), "news_id"
    )
    rated_authors = graph.authors.filter(
        (col("country") == "USA") & (nan_to_null("rating") > 8)
    )
    uk_edges = graph.works_for.join(
        graph.sources.filter(col("country") == "UK"), "source_name"
    )
    uk_staff = graph.authors.join(uk_edges, "author_email")
    reliable_sources = graph.sources.filter(col("reliability") == 9)
    popular_categories = (
        categorized.groupBy("category_name")
        .agg(
            F.sum("views_count").alias("views"), count("views_count").alias("articles")
        )
        .filter(col("views") > col("articles") * 20000)
    )
    mean_views = half_away.whole("views", "articles")
    return union_by_name(
        [
            _format_lookup_result("in_category", in_category, *article_cols),
            _format_lookup_result("with_tag", with_tag, *article_cols),
            _format_lookup_result("in_source", in_source, *article_cols),
            _format_lookup_result(
                "rated_authors", rated_authors, "author_email", "author_name", "rating"
            ),
            _format_lookup_result(
                "uk_staff", uk_staff, "author_email", "source_name", "rating"
            ),
            _format_lookup_result(
                "reliable_sources",
                reliable_sources,
                "source_name",
                "country",
                "reliability",
            ),
            _format_lookup_result(
                "busy_categories",
                popular_categories,
                "category_name",
                lit(None),
                mean_views,
            ),
        ]
    )


def _format_lookup_result(
    lookup_name: str,
    nodes: DataFrame,
    key_col: str,
    caption: ColumnOrName,
    metric: ColumnOrName,
) -> DataFrame:
    return nodes.select(
        lit(lookup_name).alias("lookup_name"),
        col(key_col).cast("string").alias("node_key"),
        as_column(caption).alias("caption"),
        as_column(metric).cast("double").alias("figure"),
    )


def source_staff_ratings(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the sources with the highest average author rating.

    Averages are compared at nine decimal places so that float summation order cannot break ties.
    """
    graph = open_graph(spark, data_dir)
    finite_rating = when(F.abs("rating") < float("inf"), col("rating"))
    return (
        graph.works_for.join(graph.authors, "author_email")
        .groupBy("source_name")
        .agg(count("*").alias("authors_count"), avg(finite_rating).alias("avg_rating"))
        .orderBy(F.round("avg_rating", 9).desc(), "source_name")
        .limit(limit)
    )


def top_sources_of_rated_authors(
    spark: SparkSession,
    data_dir: str,
    rating_threshold: float = 7.0,
    views_threshold: int = 15000,
    limit: int = 5,
) -> DataFrame:
    """Rank sources by the average views of popular articles by highly rated authors.

    Both thresholds are exclusive. Qualifying authors' names are collected only for the top sources.
    """
    graph = open_graph(spark, data_dir)
    author_stats = materialize(
        graph.articles_with("Source", "Author")
        .filter(col("views_count") > views_threshold)
        .groupBy("source_name", "author_email")
        .agg(count("*").alias("articles"), F.sum("views_count").alias("views"))
        .join(
            graph.authors.filter(nan_to_null("rating") > rating_threshold),
            "author_email",
        )
        .select("source_name", "author_name", "articles", "views")
    )
    top_sources = (
        author_stats.groupBy("source_name")
        .agg(
            F.sum("articles").alias("articles_count"),
            (F.sum("views") / F.sum("articles")).alias("avg_views"),
        )
        .orderBy(desc("avg_views"), "source_name")
        .limit(limit)
    )
    return (
        author_stats.join(broadcast(top_sources), "source_name")
        .groupBy(*top_sources.columns)
        .agg(sort_array(collect_set("author_name")).alias("author_names"))
        .orderBy(desc("avg_views"), "source_name")
        .limit(limit)
    )


def graph_busiest_authors(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top authors by article count across registrations, then by average views."""
    graph = open_graph(spark, data_dir)
    sort_order = [desc("articles_count"), desc("avg_views"), "author_email"]
    top_authors = (
        graph.articles_with("Author")
        .groupBy("author_email")
        .agg(count("*").alias("articles_count"), avg("views_count").alias("avg_views"))
        .orderBy(*sort_order)
        .limit(limit)
    )
    enriched = (
        graph.authors.join(broadcast(top_authors), "author_email")
        .orderBy(*sort_order)
        .limit(limit)
    )
    return enriched.select("author_email", "author_name", "articles_count", "avg_views")


def graph_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article count and total views per category and source node."""
    graph = open_graph(spark, data_dir)
    return union_by_name(
        graph.articles_with(label)
        .groupBy(lit(label).alias("label"), col(NODE_KEYS[label]).alias("node_key"))
        .agg(
            count("*").alias("articles_count"),
            total("views_count").alias("total_views"),
        )
        for label in ("Category", "Source")
    )


def graph_latest_articles(
    spark: SparkSession, data_dir: str, limit: int = 15
) -> DataFrame:
    """Return the latest articles with both a category and a source, including inactive ones."""
    return (
        open_graph(spark, data_dir)
        .articles_with("Category", "Source")
        .select("news_id", "title", "category_name", "source_name", "publish_date")
        .orderBy(desc("publish_date"), "news_id")
        .limit(limit)
    )


def graph_article_cards(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most viewed articles that have an author, category and source, with any tags."""
    graph = open_graph(spark, data_dir)
    top_articles = materialize(
        graph.articles_with("Category", "Source", "Author")
        .orderBy(desc("views_count"), "news_id")
        .limit(limit)
    )
    tags = (
        graph.tag_links.join(broadcast(top_articles), "news_id", "left_semi")
        .groupBy("news_id")
        .agg(sort_array(collect_set("tag_name")).alias("tags"))
    )
    return (
        graph.authors.join(broadcast(top_articles), "author_email")
        .join(broadcast(tags), "news_id", "left")
        .select(
            "news_id",
            "title",
            "views_count",
            "category_name",
            "source_name",
            "author_name",
            fill_null("tags", []).alias("tags"),
        )
        .orderBy(desc("views_count"), "news_id")
        .limit(limit)
    )
