"""Reconcile the stored graph with its relational source tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, sort_array, struct

from presslake.functions.columns import fill_null
from presslake.functions.text import full_name
from presslake.graph.load import graph_load
from presslake.graph.model import NODE_KEYS, NewsGraph
from presslake.graph.stored import StoredGraph, edge_table
from presslake.operators.joins import null_safe_join, salted_join, union_by_name
from presslake.sources.scratch import materialize
from presslake.sources.store import Store
from presslake.sources.tables import read_table

_COMPARED_COLUMNS = ("category_name", "source_name", "author_name", "tags")
_ARTICLE_EDGE_TYPES = ("IN_CATEGORY", "PUBLISHED_IN", "WROTE", "HAS_TAG")

log = logging.getLogger(__name__)


def stored_graph_crosscheck(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each article's attributes in the stored graph and whether they match the tables.

    The graph is loaded first if ``out_dir`` has none. An existing graph is checked as is, so a
    missing edge or article is reported as a mismatch. So is an article whose author was merged
    with a later registration under a different name. Match and mismatch counts are logged.
    """
    store = Store(spark, out_dir)
    if not edge_table(store).exists:
        graph_load(spark, data_dir, store.folder.uri)
    graph_articles = get_articles_from_graph(StoredGraph(spark, store.folder.uri))
    is_match = struct(*_COMPARED_COLUMNS) == struct(
        *[f"table_{name}" for name in _COMPARED_COLUMNS]
    )
    joined = graph_articles.join(
        _get_articles_from_tables(spark, data_dir), "news_id", "full"
    )
    comparison = materialize(
        joined.select(
            *graph_articles.columns, "table_author_name", is_match.alias("agrees")
        )
    )
    counts = comparison.agg(count_if("agrees"), count_if(~col("agrees"))).first()
    log.info("%d articles agree with the tables and %d disagree", *counts)
    return comparison


def get_articles_from_graph(graph: StoredGraph) -> DataFrame:
    """Return each article node with its neighbors and its author's name and employer."""
    to_one_keys = [NODE_KEYS[label] for label in ("Category", "Source", "Author")]
    neighbors = (
        union_by_name(map(graph.links, _ARTICLE_EDGE_TYPES))
        .groupBy("news_id")
        .agg(*[F.max(name).alias(name) for name in to_one_keys], _collect_tags())
    )
    articles = materialize(
        graph.articles.select("news_id", "title").join(neighbors, "news_id", "left")
    )
    authors = graph.authors.join(graph.works_for, "author_email", "left").select(
        "author_email", "author_name", col("source_name").alias("employer_name")
    )
    return salted_join(articles, authors, ["author_email"]).select(
        "news_id",
        "title",
        *to_one_keys,
        "author_name",
        "employer_name",
        fill_null("tags", []).alias("tags"),
    )


def _get_articles_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    news, categories, sources, authors = (
        read_table(spark, data_dir, name)
        for name in ("news", "categories", "sources", "authors")
    )
    articles = news.select("news_id", "category_id", "source_id", "author_id")
    author_names = authors.select("author_id", full_name().alias("author_name"))
    enriched = salted_join(articles, author_names, ["author_id"])
    enriched = null_safe_join(
        enriched, categories.select("category_id", "category_name"), ["category_id"]
    )
    enriched = null_safe_join(
        enriched, sources.select("source_id", "source_name"), ["source_id"]
    )
    tags = NewsGraph(spark, data_dir).tag_links.groupBy("news_id").agg(_collect_tags())
    tagged = enriched.join(tags, "news_id", "left").withColumn(
        "tags", fill_null("tags", [])
    )
    return tagged.select(
        "news_id", *[col(name).alias(f"table_{name}") for name in _COMPARED_COLUMNS]
    )


def _collect_tags() -> Column:
    return sort_array(collect_set("tag_name")).alias("tags")
