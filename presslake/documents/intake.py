"""Article ingestion: validation, and inserts with unique constraints on id and content hash."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    when,
)

from presslake.documents import requests
from presslake.documents.collection import open_collection
from presslake.functions.columns import matching_condition_names
from presslake.operators.joins import (
    null_safe_join,
    lookup_by_batch_keys,
    union_by_name,
    filter_new_rows,
)
from presslake.sources.scratch import materialize
from presslake.sources.store import Store
from presslake.sources.tables import read_table

ACCEPTED = "validated_articles"
REJECTED = "rejected_articles"
REJECTIONS_PER_RULE = "rejections_per_rule"
INSERT_OUTCOMES = "insert_outcomes"
REFUSED_INSERTS = "refused_inserts"

_OUTCOME_SCHEMA = "write_id bigint, doc_id bigint, outcome string, holder_doc_id bigint"


def article_schema_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate incoming articles against the collection's rules and list each one's violations.

    Accepted articles are stored as typed documents and rejected ones with their raw text and
    rejection reasons. Rejection counts per rule are also stored.
    """
    writes = requests.select_distinct_writes(
        read_table(spark, data_dir, "doc_writes"), "insert", "replace"
    )
    validation_results = materialize(validate_writes(writes))
    documents = requests.parse_requests(validation_results.filter("accepted"))
    rejected = validation_results.filter(~col("accepted")).drop("accepted")
    violations = rejected.select(explode("reasons").alias("rule"))
    store = Store(spark, out_dir)
    store.commit(
        store.table(ACCEPTED).replace(
            documents.select("write_id", *requests.request_document_columns())
        ),
        store.table(REJECTED).replace(rejected),
        store.table(REJECTIONS_PER_RULE).replace(
            violations.groupBy("rule").agg(count("*").alias("rejections"))
        ),
    )
    return validation_results.select("write_id", "doc_id", "accepted", "reasons")


def validate_writes(writes: DataFrame) -> DataFrame:
    """Add ``reasons``, the rules that each request violates, and an ``accepted`` flag."""
    reasons = when(
        requests.is_well_formed(), matching_condition_names(requests.rule_violations())
    )
    return (
        requests.parse_requests(writes)
        .select(
            *writes.columns, reasons.otherwise(lit(["unreadable"])).alias("reasons")
        )
        .withColumn("accepted", size("reasons") == 0)
    )


def article_ingest_unique_hash(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert valid articles with an unused id and content hash; return each request's outcome.

    Rejected requests are quarantined. Outcomes are committed with the new documents, and
    requests that already have an outcome are skipped, so rerunning a batch is idempotent.
    """
    store = Store(spark, out_dir)
    collection = open_collection(store, data_dir)
    outcome_table = store.table(INSERT_OUTCOMES, initial=_OUTCOME_SCHEMA)
    pending_writes = filter_new_rows(
        read_table(spark, data_dir, "doc_writes"), outcome_table.read(), "write_id"
    )

    reserved_ids = outcome_table.read().filter(col("outcome") != "invalid")
    outcomes = materialize(
        resolve_insert_outcomes(pending_writes, collection.read(), reserved_ids)
    )
    resolved = requests.select_distinct_writes(pending_writes, "insert").join(
        outcomes.drop("doc_id"), "write_id"
    )
    is_inserted = col("outcome") == "inserted"
    documents = requests.parse_requests(resolved.filter(is_inserted)).select(
        *requests.request_document_columns()
    )
    store.commit(
        collection.append(documents),
        outcome_table.append(outcomes),
        store.table(REFUSED_INSERTS).append(resolved.filter(~is_inserted)),
    )
    return outcome_table.read()


def resolve_insert_outcomes(
    writes: DataFrame, documents: DataFrame, reserved_ids: DataFrame
) -> DataFrame:
    """Resolve each insert's outcome as if the inserts ran sequentially in ``write_id`` order.

    The first valid request for an id reserves it, even if it is then rejected for a duplicate
    hash. ``reserved_ids`` holds the ``doc_id`` values reserved by earlier batches.
    """
    is_invalid = reduce(or_, requests.required_field_violations().values()).alias(
        "invalid"
    )
    inserts = materialize(
        requests.parse_requests(writes.filter(col("op") == "insert"))
        .select(
            "write_id", "doc_id", requests.request_field("content_hash"), is_invalid
        )
        .distinct()
    )
    valid_inserts = inserts.filter(~col("invalid"))
    existing_ids = documents.select("doc_id").unionByName(reserved_ids.select("doc_id"))
    id_reservations = (
        union_by_name(
            [
                valid_inserts,
                lookup_by_batch_keys(existing_ids, valid_inserts, "doc_id").withColumn(
                    "is_old", lit(True)
                ),
            ]
        )
        .groupBy("doc_id")
        .agg(F.min("write_id").alias("first_claim"), bool_or("is_old").alias("is_old"))
    )
    existing_hashes = (
        lookup_by_batch_keys(documents, valid_inserts, "content_hash")
        .groupBy("content_hash")
        .agg(F.min("doc_id").alias("stored_holder"))
    )
    joined = null_safe_join(
        null_safe_join(inserts, id_reservations, ["doc_id"]),
        existing_hashes,
        ["content_hash"],
    )
    rejection_reason = (
        when(col("invalid"), "invalid")
        .when(col("is_old") | (col("write_id") > col("first_claim")), "id_taken")
        .when(isnotnull("stored_holder"), "known_hash")
    )
    checked_inserts = materialize(joined.withColumn("refusal", rejection_reason))

    first_doc_per_hash = (
        checked_inserts.filter(isnull("refusal") & isnotnull("content_hash"))
        .groupBy("content_hash")
        .agg(min_by("doc_id", "write_id").alias("winner"))
    )
    dedup_outcome = when(col("winner") != col("doc_id"), "repeated_hash").otherwise(
        "inserted"
    )
    outcome = coalesce("refusal", dedup_outcome)
    conflicting_doc_id = when(outcome == "known_hash", col("stored_holder")).when(
        outcome == "repeated_hash", col("winner")
    )
    return null_safe_join(checked_inserts, first_doc_per_hash, ["content_hash"]).select(
        "write_id",
        "doc_id",
        outcome.alias("outcome"),
        conflicting_doc_id.alias("holder_doc_id"),
    )
