"""Apply a batch of mixed write operations without replaying each document's writes sequentially.

Whether a write takes effect depends only on whether its document exists at that point, which is
determined by the most recent preceding insert, upsert or delete. A document's final state is its
latest full version plus the aggregate of all later patches. Both steps use plain window functions
and aggregations, so even a hot key that receives a third of all writes is not a bottleneck.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from presslake.documents import requests
from presslake.documents.collection import open_collection
from presslake.functions.columns import increment_counter, fill_null, with_fields
from presslake.operators.counters import WIDE_DECIMAL_TYPE, find_overflowing_steps
from presslake.operators.joins import (
    null_safe_join,
    union_by_name,
    filter_new_rows,
    with_membership_flag,
)
from presslake.operators.ordered import with_previous_non_null
from presslake.sources.schemas import BIGINT, METRICS
from presslake.sources.scratch import materialize
from presslake.sources.store import Store, Table
from presslake.sources.tables import read_table

OPERATIONS = ("insert", "replace", "increment", "upsert", "delete")
WRITE_OUTCOMES = "bulk_write_outcomes"
WRITE_COUNTS = "bulk_write_counts"
FAILED_WRITES = "bulk_write_failures"

_ERROR_OUTCOMES = ("unreadable_request", "duplicate_id", "counter_overflow")
_TEXT_FIELDS = ("title", "category")
_COUNTER_FIELDS = ("views", "likes")
_RESET_OUTCOMES = ("inserted", "upserted", "replaced", "deleted")


def article_bulk_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply inserts, replacements, increments, upserts and deletes; return the collection.

    Failed writes are recorded with their error and do not abort the batch. Each run also stores
    its outcome counts. Processed writes are committed with the documents and never reapplied.
    """
    store = Store(spark, out_dir)
    collection = open_collection(store, data_dir)
    write_log = store.table(
        WRITE_OUTCOMES, initial="write_id bigint, doc_id bigint, outcome string"
    )
    pending = filter_new_rows(
        read_table(spark, data_dir, "doc_writes"), write_log.read(), "write_id"
    )

    outcomes = resolve_write_outcomes(pending, collection)
    net_changes = materialize(_compute_net_changes(outcomes))
    failed = outcomes.filter(col("outcome").isin(*_ERROR_OUTCOMES))
    store.commit(
        collection.upsert(
            _build_changed_documents(collection, pending, net_changes),
            deleted=net_changes.filter(col("start") == "deleted"),
        ),
        write_log.append(outcomes.select("write_id", "doc_id", "outcome")),
        store.table(WRITE_COUNTS).append(count_write_outcomes(outcomes)),
        store.table(FAILED_WRITES).append(
            failed.select("write_id", "op", "doc_id", col("outcome").alias("error"))
        ),
    )
    return collection.read().select(
        "doc_id", "title", "category", "metrics.views", "metrics.likes"
    )


def resolve_write_outcomes(doc_writes: DataFrame, collection: Table) -> DataFrame:
    """Return deduplicated writes with their ``outcome``, patched fields and previous values."""
    writes = materialize(
        _with_previous_values(
            _with_existence_outcome(_parse_writes(doc_writes), collection)
        )
    )
    increments = writes.filter(
        (col("op") == "increment") & (col("outcome") == "patched")
    )
    overflows = find_overflowing_steps(
        increments, ["doc_id", "run_id"], "write_id", _COUNTER_FIELDS
    )
    outcome = when(col("overflows"), "counter_overflow").otherwise(col("outcome"))
    flagged = with_membership_flag(writes, overflows, "write_id", "overflows")
    return flagged.withColumn("outcome", outcome)


def _parse_writes(doc_writes: DataFrame) -> DataFrame:
    op = col("op")
    is_full_write = op.isin("insert", "replace")
    sets_text_fields = op.isin("insert", "replace", "upsert")
    fields = {
        f"new_{name}": when(sets_text_fields, requests.request_field(name))
        for name in _TEXT_FIELDS
    }
    for name in _COUNTER_FIELDS:
        fields[f"new_{name}"] = when(
            is_full_write, requests.request_field(f"metrics.{name}", BIGINT)
        )
        fields[f"added_{name}"] = when(
            op == "increment", requests.request_field(name, BIGINT)
        )
    fields["readable"] = requests.is_well_formed() | (op == "delete")
    writes = requests.parse_requests(
        doc_writes.filter(op.isin(*OPERATIONS))
    ).withColumns(fields)
    return materialize(writes.select("write_id", "doc_id", "op", *fields).distinct())


def _with_existence_outcome(writes: DataFrame, collection: Table) -> DataFrame:
    """Add the ``stored`` values and an ``outcome`` based on whether the document exists."""
    op = col("op")
    exists_after_write = when(op == "delete", False).when(
        col("readable") & op.isin("insert", "upsert"), True
    )
    with_existence = with_previous_non_null(
        writes, ["doc_id"], ["write_id"], left_in_place=exists_after_write
    )
    stored_values = struct(
        *_TEXT_FIELDS, *[f"metrics.{name}" for name in _COUNTER_FIELDS]
    ).alias("stored")
    exists = coalesce("left_in_place", isnotnull("stored"))
    outcome = (
        when(~col("readable"), "unreadable_request")
        .when(op == "insert", when(exists, "duplicate_id").otherwise("inserted"))
        .when(~exists, when(op == "upsert", "upserted").otherwise("unmatched"))
        .when(op == "delete", "deleted")
        .when(op == "replace", "replaced")
        .otherwise("patched")
    )
    stored_docs = collection.matching(writes).select("doc_id", stored_values)
    return null_safe_join(with_existence, stored_docs, ["doc_id"]).withColumn(
        "outcome", outcome
    )


def _with_previous_values(outcomes: DataFrame) -> DataFrame:
    """Add previous text values (``old_*``), ``run_id`` and starting counters (``start_*``).

    A run is the sequence of patches since the document was last created, replaced or deleted.
    """
    is_reset = col("outcome").isin(*_RESET_OUTCOMES)
    is_patch = col("outcome") == "patched"
    assignments = {
        f"set_{name}": when(
            is_reset | (is_patch & isnotnull(f"new_{name}")), array(f"new_{name}")
        )
        for name in _TEXT_FIELDS + _COUNTER_FIELDS
    }
    run_id = when(is_reset, array("write_id"))
    with_previous = with_previous_non_null(
        outcomes, ["doc_id"], ["write_id"], run_id=run_id, **assignments
    )
    previous_values = {
        f"{prefix}_{name}": coalesce(f"set_{name}", array(f"stored.{name}"))[0]
        for prefix, names in (("old", _TEXT_FIELDS), ("start", _COUNTER_FIELDS))
        for name in names
    }
    return with_previous.withColumns(
        previous_values | {"run_id": fill_null("run_id", [])}
    ).drop("stored", *assignments)


def count_write_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return a single row of outcome counts.

    Replacements always count as modified; patches count only if they change a value.
    """
    outcome = col("outcome")
    has_changes = greatest(
        *[
            isnotnull(f"new_{name}") & ~equal_null(f"new_{name}", f"old_{name}")
            for name in _TEXT_FIELDS
        ],
        *[col(f"added_{name}") != 0 for name in _COUNTER_FIELDS],
    )
    conditions = {
        "inserted": outcome == "inserted",
        "matched": outcome.isin("replaced", "patched"),
        "modified": (outcome == "replaced") | ((outcome == "patched") & has_changes),
        "deleted": outcome == "deleted",
        "upserted": outcome == "upserted",
        "unmatched": outcome == "unmatched",
        "failed": outcome.isin(*_ERROR_OUTCOMES),
    }
    return outcomes.agg(
        *[count_if(cond).alias(name) for name, cond in conditions.items()]
    )


def _compute_net_changes(outcomes: DataFrame) -> DataFrame:
    """Find each changed document's last create, replace or delete and aggregate later patches."""
    write_id = col("write_id")
    latest_resets = (
        outcomes.filter(col("outcome").isin(*_RESET_OUTCOMES))
        .groupBy("doc_id")
        .agg(
            F.max(write_id).alias("start_id"),
            max_by("outcome", write_id).alias("start"),
        )
    )
    applied = outcomes.filter(col("outcome").isin("patched", *_RESET_OUTCOMES))
    return (
        null_safe_join(applied, latest_resets, ["doc_id"])
        .filter(isnull("start_id") | (write_id >= col("start_id")))
        .groupBy("doc_id", "start_id", "start")
        .agg(
            *[
                max_by(name, when(isnotnull(name), write_id)).alias(name)
                for name in ("new_title", "new_category")
            ],
            *[
                F.sum(col(name).cast(WIDE_DECIMAL_TYPE)).alias(name)
                for name in ("added_views", "added_likes")
            ],
        )
    )


def _build_changed_documents(
    collection: Table, writes: DataFrame, net_changes: DataFrame
) -> DataFrame:
    reset_outcome = col("start")
    full_doc_changes = net_changes.filter(reset_outcome.isin("inserted", "replaced"))
    full_writes = writes.join(
        full_doc_changes.select(col("start_id").alias("write_id")), "write_id"
    )
    base_versions = union_by_name(
        [
            collection.matching(net_changes.filter(reset_outcome.isNull())),
            requests.parse_requests(full_writes.distinct()).select(
                *requests.request_document_columns()
            ),
            net_changes.filter(reset_outcome == "upserted").select("doc_id"),
        ]
    )
    updated_metrics = with_fields(
        "metrics",
        METRICS,
        views=increment_counter("metrics.views", "added_views").cast("bigint"),
        likes=increment_counter("metrics.likes", "added_likes").cast("bigint"),
    )
    has_increments = coalesce("added_views", "added_likes").isNotNull()
    patches = {
        "title": coalesce("new_title", "title"),
        "category": coalesce("new_category", "category"),
        "metrics": when(has_increments, updated_metrics).otherwise(col("metrics")),
    }
    return (
        base_versions.join(net_changes, "doc_id")
        .withColumns(patches)
        .select(*collection.read().columns)
    )
