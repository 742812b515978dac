"""Connectors between topics and tables: the view totals sink and incremental counter export."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, when

from presslake.functions import strict_json
from presslake.functions.times import at, format_iso_timestamp
from presslake.sources.schemas import BIGINT, STRING, TIMESTAMP_NTZ, struct_type
from presslake.sources.scratch import materialize
from presslake.sources.store import Change, Store
from presslake.sources.topics import Feed, to_json_messages
from presslake.streaming import runner
from presslake.streaming.consumers import COUNTER_SCHEMA, open_counter_table
from presslake.streaming.history import MergeOnReadTable
from presslake.streaming.views import VIEW_TOTALS_TOPIC

EXPORTED_COUNTERS_TOPIC = "db.article_counters"

VIEW_TOTALS_SINK = "article_view_counts"
REJECTED_TOTALS = "rejected_view_totals"
LAST_EXPORT = "last_counter_export"

VIEW_TOTAL_SCHEMA = struct_type(
    articleId=STRING, totalViews=BIGINT, updatedAt=TIMESTAMP_NTZ
)

_ARTICLE_ID_PATTERN = r"\A[1-9][0-9]{0,17}\z"
_EXPORT_MARKER = "counter_export"
_PENDING_DELIVERY_MARKER = "undelivered_counter_export"


def sink_view_totals(
    spark: SparkSession,
    feeds: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each article's latest total from the view totals topic at ``feeds`` into a table.

    Totals never decrease, so the highest is the latest, and duplicate or out-of-order records are
    safe. Records without a numeric article id or without a total are quarantined.
    """
    store = Store(spark, out_dir)
    latest_aggregates = {
        name: max_by(name, "view_count")
        for name in ("view_count", "like_count", "updated_at")
    }
    table = MergeOnReadTable(
        store, VIEW_TOTALS_SINK, COUNTER_SCHEMA, ["article_id"], **latest_aggregates
    )

    def process_batch(batch: DataFrame, _: str) -> list[Change]:
        batch = materialize(batch)
        is_valid = isnotnull("article_id") & isnotnull("view_count")
        records = table.combined(batch.filter(is_valid).drop("msg_key", "msg_value"))
        rejected = batch.filter(~is_valid).select("msg_key", "msg_value")
        return [table.upsert(records), store.table(REJECTED_TOTALS).append(rejected)]

    stream = _parse_counter_rows(
        runner.open_output_feed(store, VIEW_TOTALS_TOPIC, feeds).stream()
    )
    runner.run(stream, store, VIEW_TOTALS_SINK, process_batch, every)
    return table.read()


def _parse_counter_rows(messages: DataFrame) -> DataFrame:
    article_id, total_views, updated_at = [
        strict_json.get_json_field("record", field.name, field.dataType)
        for field in VIEW_TOTAL_SCHEMA
    ]
    return strict_json.with_json_object(messages, "msg_value", "record").select(
        when(
            article_id.rlike(_ARTICLE_ID_PATTERN), article_id.try_cast("bigint")
        ).alias("article_id"),
        total_views.alias("view_count"),
        lit(0).cast("bigint").alias("like_count"),
        updated_at.alias("updated_at"),
        "msg_key",
        "msg_value",
    )


def export_changed_counters(
    spark: SparkSession,
    counters_dir: str,
    out_dir: str | None = None,
    feeds: str | None = None,
) -> DataFrame:
    """Poll the counters stored in ``counters_dir`` once, and publish those that changed."""
    store = Store(spark, out_dir)
    counters = open_counter_table(Store(spark, counters_dir)).read()
    feed = runner.open_output_feed(store, EXPORTED_COUNTERS_TOPIC, feeds)
    return export_changes(counters, store, feed)


def export_changes(
    df: DataFrame, store: Store, feed: Feed, key: str = "article_id"
) -> DataFrame:
    """Publish and return the rows whose ``updated_at`` is later than the high-water mark.

    ``df`` may come from any source; for JDBC, the filter is pushed down to the database. The rows
    and the new high-water mark are committed before publishing. If a poll is interrupted in
    between, the next one delivers the pending rows before checking for new ones.
    """
    _deliver_last_export(store, feed, key)
    last_export = store.marks.get(_EXPORT_MARKER, {"poll_no": 0, "high_water": None})
    poll_no = last_export["poll_no"] + 1
    high_water_mark = last_export["high_water"]
    if high_water_mark:
        df = df.filter(col("updated_at") > at(datetime.fromisoformat(high_water_mark)))
    changed_rows = materialize(df.select(lit(poll_no).alias("poll_no"), "*"))
    if max_updated_at := changed_rows.agg(F.max("updated_at")).first()[0]:
        high_water_mark = max_updated_at.isoformat()
    outbox = store.table(LAST_EXPORT)
    store.commit(
        outbox.replace(changed_rows),
        marks={
            _EXPORT_MARKER: {"poll_no": poll_no, "high_water": high_water_mark},
            _PENDING_DELIVERY_MARKER: uuid4().hex,
        },
    )
    _deliver_last_export(store, feed, key)
    return outbox.read()


def _deliver_last_export(store: Store, feed: Feed, key: str) -> None:
    if delivery_id := store.marks.get(_PENDING_DELIVERY_MARKER):
        pending_rows = (
            store.table(LAST_EXPORT)
            .read()
            .withColumn("updated_at", format_iso_timestamp("updated_at"))
        )
        fields = {name: col(name) for name in pending_rows.columns}
        feed.publish(to_json_messages(pending_rows, col(key), **fields), delivery_id)
        store.commit(marks={_PENDING_DELIVERY_MARKER: None})
