"""Duplicate article statistics, grouping and deduplication, without pairwise comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnotnull,
    length,
    lit,
    posexplode,
    sort_array,
    substring,
    when,
)

from presslake.documents.collection import open_collection
from presslake.functions.columns import fill_null, total
from presslake.functions.ratios import half_even
from presslake.functions.text import normalize_title
from presslake.operators.forest import connected_components
from presslake.operators.joins import null_safe_join, union_by_name
from presslake.sources.scratch import materialize
from presslake.sources.store import Store
from presslake.sources.tables import read_table

DUPLICATE_GROUPS = "duplicate_groups"


def duplication_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the collection's duplication statistics by content hash and by title hash."""
    documents = read_table(spark, data_dir, "article_docs")
    return union_by_name(
        _compute_duplicate_stats(documents, hash_col)
        for hash_col in ("content_hash", "title_hash")
    )


def _compute_duplicate_stats(documents: DataFrame, hash_col: str) -> DataFrame:
    group_size = when(isnotnull(hash_col), col("count"))
    hashed_count = total(group_size)
    unique_count = count(group_size)
    return (
        documents.groupBy(hash_col)
        .count()
        .agg(
            lit(hash_col).alias("hash_column"),
            (total("count") - hashed_count).alias("missing_hashes"),
            hashed_count.alias("total_articles"),
            unique_count.alias("unique_articles"),
            half_even.percent(hashed_count - unique_count, hashed_count, 2).alias(
                "duplication_rate"
            ),
            count_if(group_size > 1).alias("duplicate_groups"),
            total(group_size * (group_size - 1)).alias("duplicate_pairs"),
        )
    )


def duplicate_hash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview deduplication by listing every document with a duplicate content hash."""
    return find_duplicate_groups(read_table(spark, data_dir, "article_docs"))


def find_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return each document with a duplicate content hash, its group size and the id to keep."""
    hashed_docs = documents.filter(isnotnull("content_hash")).select(
        "content_hash", "doc_id", "title"
    )
    return null_safe_join(
        hashed_docs, _find_duplicate_hashes(documents), ["content_hash"], "inner"
    )


def _find_duplicate_hashes(documents: DataFrame) -> DataFrame:
    return (
        documents.filter(isnotnull("content_hash"))
        .groupBy("content_hash")
        .agg(count("*").alias("group_size"), F.min("doc_id").alias("kept_doc_id"))
        .filter(col("group_size") > 1)
    )


def duplicate_article_removal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate documents by content hash, keeping the lowest ``doc_id``.

    Returns the remaining documents with the ids of their removed duplicates. Groups are stored
    with one row per member, so they can be any size. Only the returned DataFrame collects a
    group's ids into an array, and only if that column is read.
    """
    store = Store(spark, out_dir)
    collection = open_collection(store, data_dir)
    documents = collection.read()
    groups = materialize(find_duplicate_groups(documents))
    duplicates = groups.filter(col("doc_id") != col("kept_doc_id"))
    deduplicated = documents.join(duplicates, "doc_id", "left_anti")
    if not _find_duplicate_hashes(deduplicated).isEmpty():
        raise ValueError("a content hash would be left twice: doc_id is not unique")
    store.commit(
        collection.replace(deduplicated), store.table(DUPLICATE_GROUPS).append(groups)
    )

    removal_summary = duplicates.groupBy("kept_doc_id").agg(
        count("*").alias("copies"), sort_array(collect_list("doc_id")).alias("ids")
    )
    return (
        collection.read()
        .join(
            removal_summary.withColumnRenamed("kept_doc_id", "doc_id"), "doc_id", "left"
        )
        .select(
            "doc_id",
            "content_hash",
            "title",
            fill_null("copies", 0).alias("removed_count"),
            fill_null("ids", []).alias("removed_ids"),
        )
    )


def content_lookalike_groups(
    spark: SparkSession, data_dir: str, length_threshold: int = 100, limit: int = 5
) -> DataFrame:
    """Return likely duplicates: the largest groups with the same body length and word count."""
    group_keys = ["content_length", "word_count"]
    documents = (
        read_table(spark, data_dir, "article_docs")
        .select(
            "doc_id",
            length("body").alias("content_length"),
            "metadata.word_count",
            "title",
            substring("body", 1, 100).alias("preview"),
        )
        .filter(col("content_length") > length_threshold)
    )
    largest_groups = (
        documents.groupBy(*group_keys)
        .agg(count("*").alias("group_size"))
        .filter(col("group_size") > 1)
        .orderBy(desc("group_size"), "content_length", asc_nulls_last("word_count"))
        .limit(limit)
    )
    return null_safe_join(
        documents, broadcast(largest_groups), group_keys, "inner"
    ).select("doc_id", *group_keys, "group_size", "title", "preview")


def duplicate_article_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that match, directly or transitively, on content hash, URL or title.

    Each document gets an edge only to the lowest ``doc_id`` with the same value, so n documents
    sharing a value are connected by n - 1 edges. A cluster's id is its lowest ``doc_id``.
    """
    documents = read_table(spark, data_dir, "article_docs")
    match_keys = array("content_hash", "url", normalize_title("title"))
    doc_keys = documents.select(
        "doc_id", posexplode(match_keys).alias("kind", "value")
    ).filter(col("value") != "")
    duplicate_keys = (
        doc_keys.groupBy("kind", "value")
        .agg(F.min("doc_id").alias("first_doc_id"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = null_safe_join(doc_keys, duplicate_keys, ["kind", "value"], "inner").select(
        "doc_id", "first_doc_id"
    )
    components = connected_components(edges).toDF("doc_id", "cluster_id")
    clustered = documents.join(components, "doc_id", "left").select(
        "doc_id", coalesce("cluster_id", "doc_id").alias("cluster_id")
    )
    return null_safe_join(
        clustered, components.groupBy("cluster_id").count(), ["cluster_id"]
    ).select("doc_id", "cluster_id", (fill_null("count", 0) + 1).alias("cluster_size"))
