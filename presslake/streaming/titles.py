"""Deduplicate incoming articles by normalized title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, when

from presslake.documents import requests
from presslake.functions.hashing import title_hash
from presslake.operators.joins import null_safe_join, union_by_name, semi_join
from presslake.sources.exports import stream_export
from presslake.sources.scratch import materialize
from presslake.sources.store import Change, Store
from presslake.sources.tables import read_table
from presslake.streaming import runner
from presslake.streaming.history import aggregate_with_state

STORED_TITLES = "stored_titles"
ACCEPTED_ARTICLES = "admitted_articles"
REJECTED_ARTICLES = "refused_articles"
TITLE_OUTCOMES = "title_outcomes"

_OUTCOME_SCHEMA = "write_id bigint, doc_id bigint, title_hash string, outcome string"


def title_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Accept each inserted article unless its normalized title is stored or was seen before.

    Returns the outcome of every request. Spark's state store holds the request ids and the hashes
    of all existing and requested titles. The state never expires and survives restarts, and each
    batch looks up only its own keys.
    """
    store = Store(spark, out_dir)
    outcomes = store.table(TITLE_OUTCOMES, initial=_OUTCOME_SCHEMA)

    def process_batch(batch: DataFrame, state: DataFrame, _: str) -> list[Change]:
        batch_outcomes = materialize(
            _with_outcome(batch.drop("request").distinct(), state)
        )
        is_accepted = col("outcome") == "admitted"
        payloads = batch.select("write_id", "request").dropDuplicates(["write_id"])
        documents = requests.parse_requests(
            batch_outcomes.filter(is_accepted).join(payloads, "write_id")
        ).select("write_id", *requests.request_document_columns())
        return [
            outcomes.append(batch_outcomes),
            store.table(ACCEPTED_ARTICLES).append(
                documents.withColumn("title_hash", title_hash("title"))
            ),
            store.table(REJECTED_ARTICLES).append(
                batch_outcomes.filter(~is_accepted).join(payloads, "write_id")
            ),
        ]

    inserts = stream_export(spark, data_dir, "doc_writes").filter(col("op") == "insert")
    title = requests.request_field("title")
    stream = (
        requests.parse_requests(inserts)
        .filter(title.isNotNull())
        .select("write_id", "doc_id", title_hash(title).alias("title_hash"), "request")
    )
    # Each state row is keyed by either a title hash or a request id; the other key is null.
    state_inputs = [
        stream.select("title_hash", col("write_id").alias("asked_by")),
        stream.select("write_id", col("write_id").alias("asked_by")),
        _stream_stored_titles(store, data_dir).withColumn("is_stored", lit(True)),
    ]
    dedup_state = aggregate_with_state(
        union_by_name(state_inputs),
        ["title_hash", "write_id"],
        is_stored=bool_or("is_stored"),
        first_write=F.min("asked_by"),
    )
    requested_state = dedup_state.filter(isnotnull("first_write"))
    runner.run_with_state(
        stream, requested_state, store, "title_dedup", process_batch, every
    )
    return outcomes.read()


def _stream_stored_titles(store: Store, data_dir: str) -> DataFrame:
    """Snapshot the collection's title hashes on the first run and stream them as one batch."""
    documents = read_table(store.spark, data_dir, "article_docs")
    hashes = documents.select(title_hash("title").alias("title_hash")).dropna()
    snapshot_dir = (store.folder / STORED_TITLES).write_once("hashes", hashes)
    return store.spark.readStream.schema(hashes.schema).parquet(snapshot_dir.uri)


def _with_outcome(inserts: DataFrame, state: DataFrame) -> DataFrame:
    """Classify new requests using one state row per title, however many requests share it."""
    new_requests = semi_join(
        inserts, state.filter(isnull("title_hash") & col("is_new")), ["write_id"]
    )
    title_state = state.filter(isnotnull("title_hash")).drop("write_id")
    outcome = (
        when(col("is_stored"), "stored_before")
        .when(col("is_new") & (col("write_id") == col("first_write")), "admitted")
        .otherwise("seen_before")
    )
    return null_safe_join(new_requests, title_state, ["title_hash"]).select(
        *inserts.columns, outcome.alias("outcome")
    )
