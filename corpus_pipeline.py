"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory.
Every stage except the last preserves its input columns.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from presslake.llm.corpus import read_corpus_table
from presslake.llm.expressions import WORD_PATTERN
from presslake.llm.jobs import (
    build_abusive_lexicon,
    build_packing_plan,
    get_pseudonym_secret,
)
from presslake.llm.line_dedup import remove_repeated_blocks
from presslake.llm.pii import pseudonymise
from presslake.llm.quality import filter_by_quality
from presslake.llm.simhash import without_near_duplicates
from presslake.sources.scratch import create_scratch_folder, short_lived_scratch

_log = logging.getLogger(__name__)


def drop_low_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter documents by the current quality policy, dropping null and empty texts.

    If the data directory has a ``labels`` table, it is used to extend the abusive-word lexicon.
    The quality ledger covers all documents and is written to ``out_dir`` or a scratch directory.
    """
    return filter_by_quality(
        docs, abusive_words=build_abusive_lexicon(docs, sf_dir), out_dir=out_dir
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text blocks that appear in earlier documents and update ``n_chars``.

    Documents that lose all their words are dropped. Documents with no removed lines, including
    those with null or empty text, pass through unchanged.
    """
    deduplicated = remove_repeated_blocks(_nest_input_columns(docs))
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("original.n_chars")).otherwise(length("text"))
    return _restore_input_columns(
        deduplicated.filter(is_unchanged | col("text").rlike(WORD_PATTERN)),
        n_chars=n_chars,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates and duplicate rows, keeping the smallest id in each group."""
    return without_near_duplicates(docs, shingle_words=4, max_distance=4)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise PII in every document, preserving text length."""
    return _restore_input_columns(
        pseudonymise(_nest_input_columns(docs), get_pseudonym_secret(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing plan for 1024-token sequences. A null or empty text counts as one token."""
    return build_packing_plan(docs, "byte_bpe_50k.json", end_id=2, sequence_tokens=1024)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result.

    Each stage is checkpointed to shared storage as Parquet, so losing an executor only reruns its
    tasks for the current stage. At most two copies of the corpus are stored there at a time.

    The quality ledger is kept in ``out_dir`` for auditing rejections and trying other policies.
    The default is a scratch directory, which is logged and exists until the application ends.
    """
    out_dir = out_dir or create_scratch_folder(spark).uri
    _log.info("the quality ledger goes to %s", out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        if stage is drop_low_quality:
            stage = partial(stage, out_dir=out_dir)
        stage_dir = create_scratch_folder(spark)
        with short_lived_scratch():
            result = stage(spark, docs, sf_dir)
            result.write.parquet((stage_dir / name).uri)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet((stage_dir / name).uri)
        previous_dir = stage_dir
    return docs


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the input columns to avoid collisions with operator output."""
    original = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", original.alias("original"))


def _restore_input_columns(df: DataFrame, **overrides: Column) -> DataFrame:
    restored = col("original").withField("text", col("text"))
    for name, value in overrides.items():
        restored = restored.withField(name, value)
    return df.select(restored.alias("row")).select("row.*")
