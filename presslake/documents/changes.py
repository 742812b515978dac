"""Change data capture (CDC) helpers for the document change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, when

from presslake.operators.joins import union_by_name, anti_join
from presslake.operators.top import first_per_group

DELETE = "delete"

_UPSERT_OPERATIONS = ("insert", "update", "replace")


def extract_document_versions(changes: DataFrame) -> DataFrame:
    """Return deletes and full-document upserts with their document fields (null for deletes)."""
    operation = col("operation_type")
    is_upsert = operation.isin(*_UPSERT_OPERATIONS) & isnotnull("full_document")
    return (
        changes.filter(is_upsert | (operation == DELETE))
        .withColumn("document", when(is_upsert, col("full_document")))
        .select("doc_id", "change_id", "operation_type", "changed_at", "document.*")
    )


def apply_changes(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change to each document. Fields missing from the change become null."""
    versions = extract_document_versions(changes)
    latest = first_per_group(versions, ["doc_id"], [desc("change_id")])
    unchanged = anti_join(documents, versions.select("doc_id").distinct(), ["doc_id"])
    upserts = latest.filter(col("operation_type") != DELETE)
    return union_by_name([unchanged, upserts]).select(*documents.columns)
