"""Corpus table schemas and helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from presslake.operators.joins import null_safe_join
from presslake.sources.scratch import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

_SAMPLE_RESOLUTION = 1 << 48


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def row_key(id_col: str, *hash_cols: str) -> Column:
    """Build a key that sorts by ``id`` and distinguishes duplicate ids by content hash ``tag``."""
    return struct(
        col(id_col).cast("bigint").alias("id"), xxhash64(*hash_cols).alias("tag")
    )


def join_decisions(
    df: DataFrame,
    key: Column,
    decisions: DataFrame,
    how: str = "left",
    often_few: bool = False,
) -> DataFrame:
    """Join wide rows, each wrapped in a ``row`` struct, to a narrow decisions table on ``key``.

    By default, a shuffle hash join shuffles the wide rows once without sorting them. Decisions
    that cover a fraction of all rows grow with the corpus and are never broadcast. With
    ``often_few``, they are broadcast if their materialized size is within the session's broadcast
    threshold, which avoids shuffling the wide rows.
    """
    decisions = materialize(decisions)
    if not (often_few and _fits_broadcast(decisions)):
        decisions = decisions.hint("shuffle_hash")
    keyed_df = df.select(struct("*").alias("row"), key.alias("key"))
    return null_safe_join(keyed_df, decisions, ["key"], how)


def _fits_broadcast(materialized_df: DataFrame) -> bool:
    size_bytes = (
        materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    conf = materialized_df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_bytes)) <= conf.autoBroadcastJoinThreshold()


def bounded_sample(df: DataFrame, size: int, key: str) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, selected by hashing ``key``.

    Rows are prefiltered to about twice that number before any are gathered in a single task.
    """
    fraction = min(1.0, 2 * size / max(df.count(), 1))
    key_hash = pmod(xxhash64(key), lit(_SAMPLE_RESOLUTION))
    return (
        df.filter(key_hash < int(fraction * _SAMPLE_RESOLUTION))
        .orderBy(key_hash)
        .limit(size)
    )
