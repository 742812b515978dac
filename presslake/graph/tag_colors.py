"""Import tag colors from CSV into the tag node table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from presslake.graph.stored import node_table
from presslake.operators.joins import with_membership_flag
from presslake.sources.scratch import materialize
from presslake.sources.store import Store

# RFC 4180 with a header: quotes are escaped by doubling; whitespace and line breaks are preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_tag_colors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``tag_name`` and ``color`` from a CSV file or directory with the header name,color.

    Records without a name are skipped and empty colors become null. Records are deduplicated by
    name, keeping the last one. Files in a directory are ordered by file name.
    """
    records = spark.read.csv(
        path, schema="name string, color string", enforceSchema=False, **CSV_OPTIONS
    )
    # In multiLine mode each file is read by a single task, so the ids increase in record order.
    position = struct("_metadata.file_path", monotonically_increasing_id())
    return (
        records.select("name", "color", position.alias("position"))
        .filter(col("name") != "")
        .groupBy(col("name").alias("tag_name"))
        .agg(nullif(max_by("color", "position"), lit("")).alias("color"))
    )


def import_tag_colors(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert tag colors from CSV and return every stored tag with its import outcome."""
    store = Store(spark, out_dir)
    imported = materialize(read_tag_colors(spark, path))
    tag_table = node_table(store, "Tag")
    existing = tag_table.read() if tag_table.exists else imported.limit(0)
    store.commit(tag_table.upsert(imported))

    flagged = with_membership_flag(tag_table.read(), existing, "tag_name", "was_stored")
    flagged = with_membership_flag(flagged, imported, "tag_name", "was_imported")
    outcome = (
        when(~col("was_stored"), "created")
        .when(col("was_imported"), "updated")
        .otherwise("untouched")
    )
    return flagged.select("tag_name", "color", outcome.alias("outcome"))
