"""A replica of the article collection with full version history (SCD Type 2).

The latest version of each document is stored in a keyed table. Earlier versions are stored in a
second table, partitioned by the hour of ``valid_to``, with the superseding change in ``ended_by``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
)

from presslake.documents.changes import DELETE, extract_document_versions
from presslake.functions.columns import fill_null
from presslake.functions.times import at
from presslake.operators.joins import null_safe_join, union_by_name, anti_join
from presslake.operators.ordered import with_row_number, with_lag
from presslake.operators.top import first_per_group
from presslake.sources.exports import stream_export
from presslake.sources.schemas import ARTICLE_DOCUMENT
from presslake.sources.scratch import materialize
from presslake.sources.store import Change, Store, Table
from presslake.sources.tables import read_table
from presslake.streaming import runner
from presslake.streaming.history import (
    HOUR_COLUMN,
    get_hour_partitions_between,
    collect_hour_partitions,
    with_hour,
)

LAST_VERSIONS = "document_last_versions"
EARLIER_VERSIONS = "document_earlier_versions"

_VERSION_KEY = ("doc_id", "change_id")
_HISTORY_COLUMNS = ("version_no", "valid_to", "ended_by")


def document_history_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Snapshot the collection, apply its change feed, and return every version of every document.

    Versions are ordered by ``change_id``, after the snapshot. An in-order change closes its
    document's latest version. A late-arriving change is inserted among the earlier versions, and
    subsequent versions are renumbered. A duplicate change has no effect.
    """
    store = Store(spark, out_dir)
    latest_table = store.table(LAST_VERSIONS, key=["doc_id"])
    if not latest_table.exists:
        latest_table.rebuild(
            _to_snapshot_versions(read_table(spark, data_dir, "article_docs"))
        )
    history_table = _open_earlier_versions_table(store)

    def process_batch(batch: DataFrame, _: str) -> list[Change]:
        changes = materialize(batch)
        latest_versions = materialize(latest_table.matching(changes))
        affected_versions = _find_affected_versions(
            history_table, latest_versions, changes
        )
        versions = _sequence_versions(
            union_by_name(
                [latest_versions, affected_versions.drop(HOUR_COLUMN), changes]
            )
        )
        closed_versions = with_hour(versions.filter(isnotnull("ended_by")), "valid_to")
        affected_partitions = collect_hour_partitions(
            affected_versions, closed_versions
        )
        unchanged_versions = anti_join(
            history_table.read(affected_partitions), affected_versions, _VERSION_KEY
        )
        return [
            latest_table.upsert(versions.filter(isnull("ended_by"))),
            history_table.replace_partitions(
                unchanged_versions.unionByName(closed_versions),
                drop=affected_partitions,
            ),
        ]

    change_feed = extract_document_versions(
        stream_export(spark, data_dir, "doc_changes")
    )
    stream = change_feed.withColumnRenamed("changed_at", "valid_from")
    runner.run(stream, store, "document_history", process_batch, every)
    return union_by_name([latest_table.read(), history_table.read()]).select(
        "doc_id",
        "version_no",
        "change_id",
        "operation_type",
        "valid_from",
        "valid_to",
        (isnull("ended_by") & (col("operation_type") != DELETE)).alias("is_current"),
        "title",
        "category",
        col("author.email").alias("author_email"),
        "metrics.views",
        "metadata.is_active",
    )


def replicated_collection(
    spark: SparkSession, history_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the current documents of the replica in ``history_dir``, or their state at ``as_of``.

    If change timestamps are out of order, the highest version created by ``as_of`` is used.
    """
    store = Store(spark, history_dir)
    versions = store.table(LAST_VERSIONS).read()
    if as_of:
        history_table = _open_earlier_versions_table(store)
        has_started = fill_null(col("valid_from") <= at(as_of), True)
        has_not_ended = fill_null(col("valid_to") > at(as_of), True)
        valid_versions = union_by_name(
            [
                versions,
                history_table.read(get_hour_partitions_between(history_table, as_of)),
            ]
        ).filter(has_started & has_not_ended)
        versions = first_per_group(valid_versions, ["doc_id"], [desc("version_no")])
    return versions.filter(col("operation_type") != DELETE).select(
        *ARTICLE_DOCUMENT.names
    )


def _to_snapshot_versions(documents: DataFrame) -> DataFrame:
    null_id = lit(None).cast("bigint")
    null_timestamp = lit(None).cast("timestamp_ntz")
    return documents.withColumns(
        {
            "version_no": lit(1).cast("bigint"),
            "change_id": null_id,
            "operation_type": lit("snapshot"),
            "valid_from": null_timestamp,
            "valid_to": null_timestamp,
            "ended_by": null_id,
        }
    )


def _open_earlier_versions_table(store: Store) -> Table:
    schema = with_hour(store.table(LAST_VERSIONS).read(), "valid_to").schema
    return store.table(
        EARLIER_VERSIONS, initial=schema, partition_by=HOUR_COLUMN, sort_by=["ended_by"]
    )


def _find_affected_versions(
    history_table: Table, latest_versions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the earlier versions affected by late changes, from each change's predecessor on."""
    first_changes = changes.groupBy("doc_id").agg(
        F.min("change_id").alias("first_change")
    )
    late_changes = first_changes.join(
        latest_versions.select(*_VERSION_KEY), "doc_id"
    ).filter("first_change < change_id")
    (min_change_id,) = late_changes.agg(F.min("first_change")).first()
    if min_change_id is None:
        return history_table.read(set())
    # The literal predicate is pushed down to the scan, which uses statistics to skip older files.
    recent_versions = history_table.read().filter(col("ended_by") > min_change_id)
    affected_versions = null_safe_join(
        recent_versions, late_changes.drop("change_id"), ["doc_id"], "inner"
    )
    return materialize(
        affected_versions.filter("ended_by > first_change").drop("first_change")
    )


def _sequence_versions(candidates: DataFrame) -> DataFrame:
    """Deduplicate versions and recompute their ``version_no``, ``valid_to`` and ``ended_by``.

    ``candidates`` holds each document's most recent stored versions and its new ones. Only keys
    and timestamps pass through the windows, which spread a skewed document over many tasks.
    """
    versions = materialize(
        first_per_group(candidates, _VERSION_KEY, [asc_nulls_last("version_no")])
    )
    version_offsets = versions.groupBy("doc_id").agg(
        fill_null(F.min("version_no") - 1, 0).alias("before")
    )
    window_input = versions.select(
        *_VERSION_KEY,
        isnull("change_id").alias("is_snapshot"),
        bitwise_not("change_id").alias("age"),
        struct("change_id", "valid_from").alias("start"),
    )
    with_next_version = with_lag(
        window_input, ["doc_id"], ["is_snapshot", "age"], "start", "next"
    )
    numbered = with_row_number(
        with_next_version.select(*_VERSION_KEY, "next"),
        ["doc_id"],
        ["change_id"],
        "place",
    )
    version_metadata = null_safe_join(numbered, version_offsets, ["doc_id"]).select(
        *_VERSION_KEY,
        (col("before") + col("place")).alias("version_no"),
        col("next.valid_from").alias("valid_to"),
        col("next.change_id").alias("ended_by"),
    )
    return materialize(
        null_safe_join(versions.drop(*_HISTORY_COLUMNS), version_metadata, _VERSION_KEY)
    )
