"""Searches that scan the documents without using the index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    substring,
)

from presslake.documents.collection import read_active_documents
from presslake.functions.columns import total
from presslake.functions.ratios import half_even
from presslake.operators.joins import null_safe_join
from presslake.operators.top import top_n, top_n_per_group
from presslake.search.scoring import (
    EDITORIAL_WEIGHTS,
    SITE_WEIGHTS,
    SearchQuery,
    find_search_hits,
)
from presslake.sources.scratch import materialize
from presslake.sources.tables import read_table

SNIPPET_LENGTH = 200

SAVED_SEARCHES = {
    "phrase": SearchQuery.from_text('"revolutionary technology"'),
    "exclusion": SearchQuery.from_text("technology -politics"),
    "tagged": SearchQuery.from_text("sports football", tags=["sports", "football"]),
}


def search_ranked_terms(
    spark: SparkSession,
    data_dir: str,
    text: str = "technology AI breakthrough",
    limit: int = 3,
) -> DataFrame:
    """Return the highest-scoring documents matching any query term."""
    matches = _search_with_editorial_weights(spark, data_dir, text).select(
        "doc_id", "title", "category", "score"
    )
    return top_n(matches, [desc("score"), "doc_id"], limit).select(
        "place", *matches.columns
    )


def search_with_operators(
    spark: SparkSession,
    data_dir: str,
    text: str | None = None,
    tags: Sequence[str] = (),
) -> DataFrame:
    """Return all matches for a query that may contain quoted phrases and excluded terms.

    If ``tags`` is given, only documents with at least one of those tags are searched.
    If ``text`` is None, all saved searches are run.
    """
    documents = read_table(spark, data_dir, "article_docs")
    if tags:
        documents = documents.filter(arrays_overlap("metadata.tags", lit(list(tags))))
    queries = SAVED_SEARCHES if text is None else {text: SearchQuery.from_text(text)}
    matches = find_search_hits(documents, queries, EDITORIAL_WEIGHTS)
    return matches.select("search_name", "doc_id", "title", "category", "score")


def search_category_summary(
    spark: SparkSession,
    data_dir: str,
    text: str = "technology innovation",
    limit: int = 3,
) -> DataFrame:
    """Aggregate search hits by category, including each category's highest-scoring articles."""
    matches = materialize(
        _search_with_editorial_weights(spark, data_dir, text).select(
            "category", "doc_id", "title", "score", "metrics.views", "metrics.likes"
        )
    )
    totals = matches.groupBy("category").agg(
        count("*").alias("total_articles"),
        half_even.mean("score", 3).alias("avg_score"),
        total("views").alias("total_views"),
        total("likes").alias("total_likes"),
        half_even.percent(total("likes"), total("views"), 2).alias("engagement_rate"),
    )
    ranked_article = struct(
        "place", struct("doc_id", "title", "score", "views").alias("article")
    )
    top_articles = (
        top_n_per_group(matches, ["category"], [desc("score"), "doc_id"], limit)
        .groupBy("category")
        .agg(sort_array(collect_list(ranked_article))["article"].alias("top_articles"))
    )
    return null_safe_join(totals, top_articles, ["category"])


def search_results_page(
    spark: SparkSession,
    data_dir: str,
    term: str | None = "technology",
    category: str | None = None,
    source: str | None = None,
    page: int = 2,
    page_size: int = 10,
) -> DataFrame:
    """Return one page of site search results, most viewed first, with total hit and page counts.

    Only active documents are searched. If ``term`` is None or empty, every document that passes
    the filters is a hit with score 0.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    documents = read_active_documents(spark, data_dir)
    if category is not None:
        documents = documents.filter(col("category") == category)
    if source is not None:
        documents = documents.filter(col("outlet.name") == source)
    snippet = substring("body", 1, SNIPPET_LENGTH).alias("snippet")
    output_cols = ["doc_id", "title", "category", "metrics.views", "score", snippet]
    if term:
        scored = find_search_hits(
            documents, {term: SearchQuery.from_text(term)}, SITE_WEIGHTS
        )
        matches = materialize(scored.select(output_cols))
    else:
        matches = documents.withColumn("score", lit(0).cast("bigint")).select(
            output_cols
        )

    order_by = [desc("views"), "doc_id"]
    offset = (page - 1) * page_size
    rank = row_number().over(Window.orderBy(*order_by)).cast("bigint") + offset
    return (
        matches.orderBy(*order_by)
        .offset(offset)
        .limit(page_size)
        .select(
            rank.alias("place"),
            "*",
            matches.agg(count("*")).scalar().alias("total_hits"),
        )
        .withColumn("total_pages", ceil(col("total_hits") / page_size))
    )


def _search_with_editorial_weights(
    spark: SparkSession, data_dir: str, text: str
) -> DataFrame:
    documents = read_table(spark, data_dir, "article_docs")
    return find_search_hits(
        documents, {text: SearchQuery.from_text(text)}, EDITORIAL_WEIGHTS
    )
