"""Helpers for writing a stream to a store with exactly-once micro-batch commits."""

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from presslake.sources.scratch import materialize, short_lived_scratch
from presslake.sources.store import Change, Store
from presslake.sources.topics import Feed, open_feed

# Maximum attempts per micro-batch before the stream fails, and the initial retry delay.
WRITE_ATTEMPTS = 3
FIRST_RETRY_SECONDS = 2.0

# Takes a micro-batch and its label, and returns the changes to commit. The label is unique across
# all streams and stays the same when the batch is replayed. A handler that reads the batch more
# than once should materialize it first.
BatchHandler = Callable[[DataFrame, str], Sequence[Change]]

log = logging.getLogger(__name__)


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits each micro-batch's changes together with its batch id.

    Spark checkpoints its progress only after that commit. If it stops in between, it replays the
    batch, and the stored batch id prevents a second commit. ``every`` is the trigger interval,
    such as "30 seconds". If set, the query runs until stopped; otherwise it ends after processing
    all available input.
    """

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        store.refresh()
        if batch_id <= store.marks.get(name, -1):
            # Spark saves its own state for this batch only if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with short_lived_scratch():
            store.commit(
                *handler(batch, f"{query_id}-{batch_id}"), marks={name: batch_id}
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (store.folder / f"_checkpoints/{name}").uri)
        .foreachBatch(
            lambda batch, batch_id: with_retries(lambda: commit_once(batch, batch_id))
        )
        .trigger(**trigger)
        .start()
    )


def run(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Like ``start``, but block until the query terminates."""
    start(stream, store, name, handler, every, output_mode).awaitTermination()


def run_with_state(
    stream: DataFrame,
    state: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame, DataFrame, str], Sequence[Change]],
    every: str | None = None,
) -> None:
    """Like ``run``, with a running aggregate of the stream kept in Spark's state store.

    ``handler`` receives a batch, the updated state of its keys, and its label. Both DataFrames are
    materialized and may be read repeatedly. The state gives a batch what it needs without scanning
    the stream's history, and there is no watermark, so keys are never evicted.
    """
    input_rows = stream.select(struct("*").alias("row"))
    state_updates = state.select(struct("*").alias("state"))

    def process_batch(batch: DataFrame, batch_label: str) -> Sequence[Change]:
        combined = materialize(batch)
        batch_rows, batch_state = (
            combined.filter(isnotnull(column)).select(f"{column}.*")
            for column in combined.columns
        )
        return handler(batch_rows, batch_state, batch_label)

    run(
        input_rows.unionByName(state_updates, allowMissingColumns=True),
        store,
        name,
        process_batch,
        every,
        "update",
    )


def await_any_termination(*queries: StreamingQuery) -> None:
    """Block until any of the long-running queries stops or fails, then stop the others."""
    try:
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def with_retries(write: Callable[[], None]) -> None:
    """Run an idempotent write, retrying failures with exponential backoff."""
    for attempt in range(1, WRITE_ATTEMPTS):
        try:
            return write()
        except Exception:
            log.warning(
                "write attempt %d of %d failed", attempt, WRITE_ATTEMPTS, exc_info=True
            )
            time.sleep(FIRST_RETRY_SECONDS * 2 ** (attempt - 1))
    return write()


def open_output_feed(store: Store, topic: str, address: str | None = None) -> Feed:
    """Open an output topic at ``address``, defaulting to the store's ``feeds`` folder."""
    return open_feed(store.spark, address or (store.folder / "feeds").uri, topic)
