"""Inverted index for full-text search, stored as one posting per term, document and field."""

import zlib
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, crc32, sort_array

from presslake.functions.text import split_words, with_word_counts
from presslake.search.scoring import SITE_WEIGHTS, extract_field_texts
from presslake.sources.store import Store
from presslake.sources.tables import read_table

TEXT_INDEX = "text_index"

_BUCKET_COLUMN = "term_bucket"
_BUCKET_COUNT_MARKER = "text_index_buckets"


def text_index_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buckets: int = 16
) -> DataFrame:
    """Rebuild the inverted index of term frequencies per document and weighted field.

    Terms are hashed into ``buckets`` partitions and sorted within each file, so a term lookup
    reads a single partition and skips most of its row groups. Use about one bucket per 100 GB
    of text; a bucket containing a very common term is written by many tasks.
    """
    store = Store(spark, out_dir)
    postings = build_postings(read_table(spark, data_dir, "article_docs"), SITE_WEIGHTS)
    index = store.table(
        TEXT_INDEX, partition_by=_BUCKET_COLUMN, sort_by=["term", "doc_id"]
    )
    bucketed = postings.withColumn(_BUCKET_COLUMN, crc32("term") % buckets)
    store.commit(index.replace(bucketed), marks={_BUCKET_COUNT_MARKER: buckets})
    return index.read().drop(_BUCKET_COLUMN)


def indexed_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    text: str = "technology innovation",
) -> DataFrame:
    """Score documents matching any query term, using the index instead of a document scan.

    The index is built first if it does not exist.
    """
    store = Store(spark, out_dir)
    if not store.table(TEXT_INDEX).exists:
        text_index_build(spark, data_dir, store.folder.uri)
        store.refresh()
    return (
        look_up_terms(store, split_words(text))
        .groupBy("doc_id")
        .agg(
            F.sum(col("weight") * col("occurrences")).alias("score"),
            sort_array(collect_set("term")).alias("matched_terms"),
        )
    )


def look_up_terms(store: Store, terms: Collection[str]) -> DataFrame:
    """Read the postings for ``terms``, using partition pruning to scan only their buckets."""
    buckets = {
        zlib.crc32(term.encode()) % store.marks[_BUCKET_COUNT_MARKER] for term in terms
    }
    index = store.table(TEXT_INDEX).read()
    return index.filter(
        col(_BUCKET_COLUMN).isin(*buckets) & col("term").isin(*terms)
    ).drop(_BUCKET_COLUMN)


def build_postings(documents: DataFrame, weights: Mapping[str, int]) -> DataFrame:
    """Build the index postings for ``documents`` without a shuffle."""
    term_counts = with_word_counts(extract_field_texts(documents, weights), "text")
    return term_counts.select("term", "doc_id", "field", "weight", "occurrences")
