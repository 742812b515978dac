"""Writes that append to or update the array fields of documents."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from presslake.documents import requests
from presslake.documents.collection import open_collection
from presslake.functions.columns import fill_null, with_fields
from presslake.operators.joins import (
    null_safe_join,
    lookup_by_batch_keys,
    union_by_name,
    filter_new_rows,
)
from presslake.sources.schemas import MEDIA, METADATA, READER_COMMENT
from presslake.sources.scratch import materialize
from presslake.sources.store import Store
from presslake.sources.tables import read_table

APPLIED_EDITS = "applied_list_edits"

_LABELS = ("tag", "topic", "image")
_EDITABLE_FIELDS = ("likes", "is_approved")


def article_label_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append tags, gallery images and topics not yet present; return every document's arrays."""
    documents = _apply_edits_idempotently(
        Store(spark, out_dir), data_dir, ["add_labels"], with_labels
    )
    return documents.select(
        "doc_id", "metadata.tags", "metadata.topics", "media.gallery"
    )


def embedded_comment_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new comments and apply moderators' edits; return every document's comments."""
    operations = ["add_comment", "edit_comment"]
    documents = _apply_edits_idempotently(
        Store(spark, out_dir), data_dir, operations, with_comment_edits
    )
    comments = documents.select(
        "doc_id", posexplode("reader_comments").alias("index", "entry")
    )
    return comments.select(
        "doc_id", (col("index") + 1).alias("list_position"), "entry.*"
    )


def _apply_edits_idempotently(
    store: Store,
    data_dir: str,
    operations: Sequence[str],
    apply_edits: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Commit the edited documents with the applied write ids, so a retry skips those writes."""
    collection = open_collection(store, data_dir)
    applied_edits_table = store.table(APPLIED_EDITS, initial="write_id bigint")
    writes = read_table(store.spark, data_dir, "doc_writes").filter(
        col("op").isin(*operations)
    )
    pending_writes = filter_new_rows(writes, applied_edits_table.read(), "write_id")
    store.commit(
        collection.upsert(apply_edits(collection.read(), pending_writes)),
        applied_edits_table.append(pending_writes.select("write_id").distinct()),
    )
    return collection.read()


def with_labels(documents: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply ``add_labels`` writes and return only the affected documents."""
    label_structs = [
        struct(lit(kind).alias("kind"), requests.request_field(kind).alias("label"))
        for kind in _LABELS
    ]
    kind = col("kind")
    # Deduplicate tags and images per write, and topics across writes, keeping the earliest.
    labels = (
        requests.parse_requests(writes)
        .select("doc_id", "write_id", inline(array(*label_structs)))
        .filter(isnotnull("label"))
        .groupBy("doc_id", "kind", "label", when(kind != "topic", col("write_id")))
        .agg(F.min("write_id").alias("write_id"))
    )
    sortable_label = struct("write_id", "label")
    additions = labels.groupBy("doc_id").agg(
        *[
            sort_array(collect_list(when(kind == name, sortable_label)))["label"].alias(
                f"new_{name}s"
            )
            for name in _LABELS
        ]
    )
    new_topics = array_except("new_topics", fill_null("metadata.topics", []))
    updated_columns = {
        "metadata": _append_to_array_fields(
            "metadata", METADATA, tags=col("new_tags"), topics=new_topics
        ),
        "media": _append_to_array_fields("media", MEDIA, gallery=col("new_images")),
    }
    return (
        documents.join(additions, "doc_id")
        .withColumns(updated_columns)
        .select(*documents.columns)
    )


def _append_to_array_fields(
    struct_col: str, schema: StructType, **additions: Column
) -> Column:
    """Append elements to a struct's array fields.

    An array or struct with nothing to append is left unchanged, even if it is null.
    """
    updated_fields = {}
    for name, elements in additions.items():
        existing = col(f"{struct_col}.{name}")
        appended = concat(fill_null(existing, []), elements)
        updated_fields[name] = when(size(elements) > 0, appended).otherwise(existing)
    has_additions = size(concat(*additions.values())) > 0
    return when(
        has_additions, with_fields(struct_col, schema, **updated_fields)
    ).otherwise(col(struct_col))


def with_comment_edits(documents: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply ``add_comment`` and ``edit_comment`` writes and return only the affected documents.

    Only the latest edit per field and comment number is used. It applies to every comment with
    that number that existed before the edit.
    """
    comment_fields = [
        (
            col("received_at").alias(field.name)
            if field.name == "created_at"
            else requests.request_field(field.name, field.dataType)
        )
        for field in READER_COMMENT
    ]
    well_formed_writes = requests.parse_requests(writes).filter(
        requests.is_well_formed()
    )
    comment_writes = materialize(
        well_formed_writes.select(
            "doc_id", "write_id", "op", *comment_fields
        ).distinct()
    )
    affected_docs = lookup_by_batch_keys(documents, comment_writes, "doc_id")

    existing_comments = affected_docs.select(
        "doc_id", posexplode("reader_comments").alias("index", "entry")
    )
    new_comments = comment_writes.filter(col("op") == "add_comment").select(
        "doc_id", "write_id", struct(*READER_COMMENT.names).alias("entry")
    )
    latest_edits = (
        comment_writes.filter((col("op") == "edit_comment") & isnotnull("comment_no"))
        .groupBy("doc_id", "comment_no")
        .agg(
            *[
                F.max(when(isnotnull(name), struct("write_id", name))).alias(
                    f"last_{name}"
                )
                for name in _EDITABLE_FIELDS
            ]
        )
    )
    comments = union_by_name([existing_comments, new_comments]).withColumn(
        "comment_no", col("entry.comment_no")
    )
    edited_comment = col("entry")
    for name in _EDITABLE_FIELDS:
        edit = col(f"last_{name}")
        is_edit_newer = isnull("write_id") | (edit["write_id"] > col("write_id"))
        edited_comment = edited_comment.withField(
            name, coalesce(when(is_edit_newer, edit[name]), f"entry.{name}")
        )
    # Existing comments have a null write_id, so they sort before new ones.
    sorted_comments = sort_array(
        collect_list(struct("write_id", "index", edited_comment.alias("entry")))
    )
    comment_arrays = (
        null_safe_join(comments, latest_edits, ["doc_id", "comment_no"])
        .groupBy("doc_id")
        .agg(sorted_comments["entry"].alias("reader_comments"))
    )
    return (
        affected_docs.drop("reader_comments")
        .join(comment_arrays, "doc_id")
        .select(*documents.columns)
    )
