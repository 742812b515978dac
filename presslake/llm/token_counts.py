"""Cached token counting, which avoids encoding a text twice with the same tokenizer.

The cache is a Parquet table of ``content_digest`` and ``n_tokens``, partitioned by
``tokenizer_version``. Each row is valid on its own, so the cache stays correct after an
interrupted run or when two runs append the same text.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, regexp_replace, sha2, struct, unhex

from presslake.llm.corpus import text_or_empty, join_decisions
from presslake.llm.tasks import Batches, map_batches, slice_batches
from presslake.llm.vocabularies import TOKEN_ID_DTYPE, Vocabulary, library_encoder
from presslake.operators.joins import salted_join, union_by_name
from presslake.sources.files import HadoopPath
from presslake.sources.scratch import materialize, create_scratch_folder

_CACHE_SCHEMA = "content_digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, cache_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` per (``doc_id``, ``text``) row.

    Counts are looked up by the digest of the normalised text. Each distinct cache miss is encoded
    once and its count is appended to the cache; ``cached`` is false for those rows. Without
    ``cache_dir``, the cache starts empty and lasts only as long as the application.

    Null text is treated as empty and has no tokens. Long texts are not truncated. Rows with a null
    or duplicate id each produce an output row, other columns are ignored, and empty input yields
    an empty result.
    """
    spark = docs.sparkSession
    cache_root = (
        HadoopPath(spark, cache_dir) if cache_dir else create_scratch_folder(spark)
    )
    cache_path = cache_root / f"tokenizer_version={vocabulary.version}"
    cache_path.make_folder()

    contents = docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        _normalize_text(text_or_empty(), vocabulary).alias("content"),
    ).withColumn("content_digest", unhex(sha2("content", 256)))
    digests = materialize(contents.drop("content"))
    distinct_digests = materialize(
        digests.groupBy("content_digest").agg(F.min("doc_id").alias("doc_id"))
    )
    # As long as the distinct digests fit in a broadcast, the cache is scanned but not shuffled.
    cached_counts = spark.read.schema(_CACHE_SCHEMA).parquet(cache_path.uri)
    hits = materialize(
        _deduplicate_by_digest(
            cached_counts.join(distinct_digests, "content_digest", "left_semi")
        )
    )

    misses = distinct_digests.join(hits, "content_digest", "left_anti")
    new_counts = materialize(_count_uncached_tokens(contents, misses, vocabulary))
    if not new_counts.isEmpty():
        new_counts.write.mode("append").parquet(cache_path.uri)

    counts = union_by_name(
        df.withColumn("cached", lit(df is hits)) for df in (hits, new_counts)
    )
    doc_counts = salted_join(digests, counts, ["content_digest"])
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "cached")


def _normalize_text(text: Column, vocabulary: Vocabulary) -> Column:
    """Collapse whitespace only if the tokenizer does too, so that token counts are unaffected."""
    return regexp_replace(text, r"\s+", " ") if vocabulary.squeezes_blanks else text


def _count_uncached_tokens(
    contents: DataFrame, misses: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count tokens for each cache miss, fetching its text by id to avoid skew from duplicates."""
    key = struct("doc_id", "content_digest")
    miss_keys = misses.select(key.alias("key"))
    uncached_rows = join_decisions(
        contents, key, miss_keys, "left_semi", often_few=True
    )
    texts = uncached_rows.select("row.content_digest", "row.content")
    return _deduplicate_by_digest(
        map_batches(texts, partial(_count_tokens_in_batches, vocabulary), _CACHE_SCHEMA)
    )


def _deduplicate_by_digest(counts: DataFrame) -> DataFrame:
    return counts.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))


def _count_tokens_in_batches(vocabulary: Vocabulary, batches: Batches) -> Batches:
    encoder = library_encoder(vocabulary)
    for batch in slice_batches(batches, "content"):
        sizes = pc.binary_length(encoder.packed_ids(batch["content"])).cast(pa.int64())
        counts = pc.divide(sizes, TOKEN_ID_DTYPE.itemsize)
        yield pa.record_batch(
            {"content_digest": batch["content_digest"], "n_tokens": counts}
        )
