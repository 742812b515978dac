"""Author statistics and the category catalogue derived from the article collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    min_by,
    sort_array,
    when,
)

from presslake.documents import requests
from presslake.documents.collection import (
    author_email,
    collect_categories,
    aggregate_document_totals,
    open_collection,
)
from presslake.functions.columns import fill_null, total
from presslake.functions.ratios import half_away
from presslake.operators.joins import filter_new_rows
from presslake.operators.top import first_per_group
from presslake.sources.scratch import materialize
from presslake.sources.store import Store
from presslake.sources.tables import read_table

AUTHOR_STATS = "author_stats"
AUTHOR_DOCUMENTS = "author_documents"
AUTHOR_TOTALS = "author_totals"
CATEGORY_CATALOG = "category_catalogue"


def author_stats_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each author's totals, categories and document ids, and the category catalogue.

    Document ids are stored one per row, so there is no limit per author. They are collected into
    an array only in the returned DataFrame, and only if that column is read.
    """
    store = Store(spark, out_dir)
    documents = open_collection(store, data_dir).read()
    doc_id_if_named = when(isnotnull("author.name"), col("doc_id"))
    stats = aggregate_document_totals(
        _filter_with_author_email(documents),
        author_email(),
        author_name=min_by("author.name", doc_id_if_named),
        categories=collect_categories(),
    ).select(
        "author_email",
        "author_name",
        col("articles_count").alias("total_articles"),
        "total_views",
        "total_likes",
        "total_shares",
        half_away.whole("total_views", "articles_count").alias("avg_views_per_article"),
        half_away.percent("total_likes", "total_views", 2).alias("avg_engagement_rate"),
        "categories",
    )
    author_docs = store.table(AUTHOR_DOCUMENTS)
    store.commit(
        store.table(AUTHOR_STATS).replace(stats),
        author_docs.replace(
            _filter_with_author_email(documents).select(author_email(), "doc_id")
        ),
        store.table(CATEGORY_CATALOG).replace(_build_category_catalog(documents)),
    )
    doc_ids = sort_array(collect_list("doc_id")).alias("doc_ids")
    doc_ids_by_author = author_docs.read().groupBy("author_email").agg(doc_ids)
    return (
        store.table(AUTHOR_STATS).read().join(doc_ids_by_author, "author_email", "left")
    )


def category_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in each category."""
    return _build_category_catalog(read_table(spark, data_dir, "article_docs"))


def article_publish_author_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish new articles and upsert their authors' totals in a single commit.

    Returns every author's totals and the number of articles published in this run. Only articles
    whose id is not already in the collection are published, so reruns are idempotent.
    """
    store = Store(spark, out_dir)
    collection = open_collection(store, data_dir)
    totals = store.table(AUTHOR_TOTALS, key=["author_email"])
    if not totals.exists:
        totals.rebuild(
            _aggregate_author_totals(
                _filter_with_author_email(collection.read()), "metadata.publish_date"
            )
        )

    inserts = read_table(spark, data_dir, "doc_writes").filter(col("op") == "insert")
    candidates = requests.parse_requests(
        filter_new_rows(inserts, collection.read(), "doc_id")
    ).select("write_id", "received_at", *requests.request_document_columns())
    published = materialize(
        first_per_group(_filter_with_author_email(candidates), ["doc_id"], ["write_id"])
    )
    batch_totals = _aggregate_author_totals(published, "received_at")
    existing_totals = totals.matching(batch_totals).withColumn(
        "last_article_date", lit(None)
    )
    updated_totals = (
        batch_totals.unionByName(existing_totals)
        .groupBy("author_email")
        .agg(
            F.sum("total_articles").alias("total_articles"),
            F.sum("total_views").alias("total_views"),
            F.max("last_article_date").alias("last_article_date"),
        )
    )
    store.commit(
        collection.append(published.drop("write_id", "received_at")),
        totals.upsert(updated_totals),
    )
    published_counts = batch_totals.select(
        "author_email", col("total_articles").alias("published")
    )
    return (
        totals.read()
        .join(published_counts, "author_email", "left")
        .select(
            *batch_totals.columns, fill_null("published", 0).alias("published_articles")
        )
    )


def _filter_with_author_email(documents: DataFrame) -> DataFrame:
    return documents.filter(isnotnull("author.email"))


def _build_category_catalog(documents: DataFrame) -> DataFrame:
    return documents.groupBy("category").agg(count("*").alias("articles_count"))


def _aggregate_author_totals(documents: DataFrame, date_col: str) -> DataFrame:
    return documents.groupBy(author_email()).agg(
        count("*").alias("total_articles"),
        total("metrics.views").alias("total_views"),
        F.max(date_col).alias("last_article_date"),
    )
