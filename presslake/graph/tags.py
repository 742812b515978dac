"""Graph queries on how tags connect articles and authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_distinct, desc

from presslake.graph.model import EDGE_TYPES, NewsGraph
from presslake.graph.stored import open_graph
from presslake.operators.joins import null_safe_join
from presslake.operators.overlap import top_overlapping_pairs
from presslake.operators.paths import count_paths
from presslake.sources.scratch import materialize


def count_author_tag_usage(graph: NewsGraph) -> DataFrame:
    """Count distinct articles per author and tag as ``own_articles``."""
    return (
        graph.articles_with("Author")
        .join(graph.tag_links, "news_id")
        .groupBy("author_email", "tag_name")
        .agg(count_distinct("news_id").alias("own_articles"))
    )


def authors_linked_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's shared tags with the number of other authors using each tag.

    Two authors are linked by a tag if both have a row for it. One row per author and tag captures
    every link, whereas listing the pairs would be quadratic in the number of authors per tag.
    """
    usage = materialize(count_author_tag_usage(open_graph(spark, data_dir)))
    shared_tags = (
        usage.groupBy("tag_name")
        .agg((count("*") - 1).alias("linked_authors"))
        .filter(col("linked_authors") > 0)
    )
    return null_safe_join(usage, materialize(shared_tags), ["tag_name"], "inner")


def author_pairs_by_common_tags(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the ordered author pairs with the most tags in common, using exact counts."""
    usage = count_author_tag_usage(open_graph(spark, data_dir)).select(
        col("author_email").alias("owner"), col("tag_name").alias("item")
    )
    return top_overlapping_pairs(usage, limit).toDF("author1", "author2", "common_tags")


def author_tag_paths(
    spark: SparkSession, data_dir: str, min_length: int = 2, max_length: int = 4
) -> DataFrame:
    """Count the directed paths of each length from every author to every tag."""
    edges = open_graph(spark, data_dir).edges()
    paths = count_paths(
        edges, "Author", "Tag", min_length, max_length, EDGE_TYPES.values()
    )
    return paths.withColumnsRenamed({"from_key": "author_email", "to_key": "tag_name"})


def top_tag_article_lists(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top tags by article count, with one row per tag and article."""
    graph = open_graph(spark, data_dir)
    article_tags = materialize(graph.has_tag)
    top_tags = (
        article_tags.groupBy("tag_name")
        .agg(count("*").alias("articles_count"))
        .orderBy(desc("articles_count"), "tag_name")
        .limit(limit)
    )
    return (
        article_tags.join(broadcast(top_tags), "tag_name")
        .join(graph.articles, "news_id")
        .select("tag_name", "news_id", "title", "articles_count")
    )
