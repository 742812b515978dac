"""Incrementally maintain the author score mart from the document change feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, isnotnull, lit, struct

from presslake.documents.changes import extract_document_versions
from presslake.documents.collection import author_email, author_name, is_published_since
from presslake.functions.columns import fill_null, total
from presslake.functions.times import now
from presslake.marts.authors import AUTHOR_KEY, with_overall_score
from presslake.operators.joins import null_safe_join, union_by_name
from presslake.operators.top import first_per_group
from presslake.sources.exports import stream_export
from presslake.sources.scratch import materialize
from presslake.sources.store import Change, Store
from presslake.sources.tables import read_table
from presslake.streaming import runner

AUTHOR_SCORE_MART = "author_score_mart"
DOCUMENT_VERSIONS = "author_score_documents"
AUTHOR_TAGS = "author_score_tags"

SCORED_SINCE = datetime(2024, 1, 1)

_TAG_KEY = (*AUTHOR_KEY, "tag")
_SUMMED_METRICS = {
    "total_views": "views",
    "total_likes": "likes",
    "total_shares": "shares",
    "total_comments": "comments_count",
}


def author_mart_change_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Build the mart of totals and scores per author, then apply document changes incrementally.

    Two state tables hold the latest version of each document (only the columns the mart needs)
    and the document count per author and tag. Each micro-batch retracts its documents' previous
    versions from the aggregates and adds the new ones, without reading the authors' other
    documents. Versions carry their ``change_id`` and deletes are retained as tombstones, so
    duplicate and late changes are safe.
    """
    store = Store(spark, out_dir)
    versions = store.table(DOCUMENT_VERSIONS, key=["doc_id"])
    tags = store.table(AUTHOR_TAGS, key=_TAG_KEY)
    mart = store.table(AUTHOR_SCORE_MART, key=AUTHOR_KEY)
    if not mart.exists:
        documents = read_table(spark, data_dir, "article_docs")
        initial_versions = _to_document_versions(
            documents, lit(None).cast("bigint")
        ).filter("is_scored")
        initial_tags = materialize(
            _compute_tag_deltas(_scored_versions_with_sign(initial_versions, 1))
        )
        initial_mart = _build_mart_rows(
            _compute_metric_deltas(_scored_versions_with_sign(initial_versions, 1)),
            initial_tags.withColumn("unique_tags_count", lit(1)),
        )
        store.commit(
            versions.replace(initial_versions),
            tags.replace(initial_tags),
            mart.replace(initial_mart),
        )

    def process_batch(batch: DataFrame, _: str) -> list[Change]:
        changes = materialize(batch)
        previous = materialize(versions.matching(changes))
        latest = materialize(
            first_per_group(
                changes.unionByName(previous), ["doc_id"], [desc("change_id")]
            )
        )
        signed_versions = _scored_versions_with_sign(latest, 1).unionByName(
            _scored_versions_with_sign(previous, -1)
        )
        tag_deltas = materialize(_compute_tag_deltas(signed_versions))
        tag_counts = materialize(
            _apply_tag_deltas(tag_deltas, tags.matching(tag_deltas))
        )
        mart_rows = materialize(
            _build_mart_rows(
                _compute_metric_deltas(signed_versions),
                tag_counts,
                mart.matching(signed_versions),
            )
        )
        return [
            versions.upsert(latest),
            tags.upsert(
                tag_counts.filter("uses > 0").drop("unique_tags_count"),
                deleted=tag_counts,
            ),
            mart.upsert(mart_rows.filter("articles_count > 0"), deleted=mart_rows),
        ]

    feed = extract_document_versions(stream_export(spark, data_dir, "doc_changes"))
    runner.run(
        _to_document_versions(feed, col("change_id")),
        store,
        AUTHOR_SCORE_MART,
        process_batch,
        every,
    )
    return mart.read().drop("unique_tags_count", "refreshed_at")


def _to_document_versions(documents: DataFrame, change_id: Column) -> DataFrame:
    is_scored = col("metadata.is_active") & is_published_since(SCORED_SINCE)
    return documents.select(
        "doc_id",
        change_id.alias("change_id"),
        fill_null(is_scored, False).alias("is_scored"),
        author_email(),
        author_name(),
        "metrics",
        struct("metadata.tags").alias("metadata"),
    )


def _scored_versions_with_sign(versions: DataFrame, sign: int) -> DataFrame:
    return versions.filter("is_scored").withColumn("sign", lit(sign))


def _compute_metric_deltas(signed_versions: DataFrame) -> DataFrame:
    """Compute each version's signed contribution to its author's totals."""
    sign = col("sign")
    deltas = [
        (sign * col("metrics")[field]).alias(name)
        for name, field in _SUMMED_METRICS.items()
    ]
    return signed_versions.select(*AUTHOR_KEY, sign.alias("articles_count"), *deltas)


def _compute_tag_deltas(signed_versions: DataFrame) -> DataFrame:
    exploded_tags = signed_versions.withColumn("tag", explode("metadata.tags")).filter(
        isnotnull("tag")
    )
    return (
        exploded_tags.groupBy(*_TAG_KEY)
        .agg(F.sum("sign").alias("uses"))
        .filter("uses <> 0")
    )


def _apply_tag_deltas(deltas: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Return each tag's updated ``uses`` and its delta to the author's ``unique_tags_count``."""
    old_count = fill_null("before", 0)
    new_count = old_count + col("uses")
    unique_tags_delta = (
        (new_count > 0).cast("int") - (old_count > 0).cast("int")
    ).alias("unique_tags_count")
    joined = null_safe_join(
        deltas, stored_counts.withColumnRenamed("uses", "before"), _TAG_KEY
    )
    return joined.select(*_TAG_KEY, unique_tags_delta, new_count.alias("uses"))


def _build_mart_rows(*partial_totals: DataFrame) -> DataFrame:
    columns = ("articles_count", *_SUMMED_METRICS, "unique_tags_count")
    totals = (
        union_by_name(partial_totals)
        .groupBy(*AUTHOR_KEY)
        .agg(*[total(name).alias(name) for name in columns])
    )
    return with_overall_score(totals).withColumn("refreshed_at", now())
