"""Jobs that run each corpus operator on the tables in a data directory, with default parameters."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from presslake.llm import bpe, lexicon, packing, quality, secret_scan, warc
from presslake.llm.corpus import read_corpus_table
from presslake.llm.embedding_dedup import find_near_duplicate_vectors
from presslake.llm.line_dedup import remove_repeated_blocks
from presslake.llm.markov import RandomnessModel
from presslake.llm.pii import pseudonymise
from presslake.llm.recall import measure_recall
from presslake.llm.simhash import find_near_duplicate_groups
from presslake.llm.token_counts import count_tokens
from presslake.llm.vocabularies import Vocabulary
from presslake.sources.files import HadoopPath
from presslake.sources.scratch import create_scratch_folder
from presslake.sources.store import Store

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.presslake.pii.secret"
_DEMO_SECRET = "not a secret"

_log = logging.getLogger(__name__)


def simhash_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and report what was removed."""
    deduplicated = remove_repeated_blocks(_read_documents(spark, data_dir))
    return deduplicated.withColumn("n_chars", length("text").cast("bigint"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms."""
    return pseudonymise(_read_documents(spark, data_dir), get_pseudonym_secret(spark))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymisation secret, falling back to a public demo-only secret."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret
    _log.warning("%s is not set, so anyone can undo the pseudonyms", SECRET_CONFIG_KEY)
    return _DEMO_SECRET


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a new indexed WARC archive and read back the record metadata."""
    archive_dir = out_dir or create_scratch_folder(spark).uri
    index = warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_records(index, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, sample_documents: int = 2000
) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches.

    A known pattern's span covers the whole match, so for an assignment it runs from the keyword to
    the end of the value. The model that detects the other spans is trained on samples generated
    from ``sample_documents`` documents.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = _read_documents(spark, data_dir)
    model = RandomnessModel.fit(
        secret_scan.generate_training_samples(docs, sample_documents)
    )
    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: str = quality.CURRENT_POLICY,
) -> DataFrame:
    """Write the quality ledger and return each document's metrics and verdict.

    ``base_failed`` indicates whether even the most lenient policy rejects the document.
    """
    ledger = _rebuild_ledger(spark, data_dir, Store(spark, out_dir))
    base_failed = ~quality.POLICIES[quality.BASE_POLICY].keeps(col("failure_bits"))
    verdicts = quality.apply_policy(ledger, policy).withColumn(
        "base_failed", base_failed
    )
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select(
        *dict.fromkeys([*first_cols, "base_failed", "kept", *verdicts.columns])
    )


def quality_ablations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: str = quality.CURRENT_POLICY,
) -> DataFrame:
    """Count the documents and words each quality rule removes, reusing any stored ledger."""
    store = Store(spark, out_dir)
    table = store.table(quality.LEDGER)
    ledger = table.read() if table.exists else _rebuild_ledger(spark, data_dir, store)
    return quality.compute_ablations(ledger, policy)


def build_abusive_lexicon(docs: DataFrame, data_dir: str) -> list[str]:
    """Return the built-in abusive words, plus words learned from ``labels`` if the table exists."""
    spark = docs.sparkSession
    if not (HadoopPath(spark, data_dir) / "labels.parquet").exists():
        return lexicon.ABUSIVE_WORDS
    learned_words = lexicon.learn_abusive_words(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return sorted({*lexicon.ABUSIVE_WORDS, *learned_words})


def embedding_groups(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the lowest id in its group."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine
    )


def embedding_recall(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.98, query_every: int = 50
) -> DataFrame:
    """Measure near-duplicate search recall against a brute-force search on a sample of vectors."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    groups = find_near_duplicate_vectors(embeddings, min_cosine)
    return measure_recall(embeddings, groups, min_cosine, query_every)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(
        _read_documents(spark, data_dir), Vocabulary.load(tokenizer), cache_dir
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 2,
    sequence_tokens: int = 1024,
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum."""
    return build_packing_plan(
        _read_documents(spark, data_dir), tokenizer, end_id, sequence_tokens
    )


def build_packing_plan(
    docs: DataFrame, tokenizer: str, end_id: int, sequence_tokens: int
) -> DataFrame:
    """Split and pack documents into sequences, shuffling checksums instead of the token ids."""
    capacity = packing.SequenceCapacity(tokens=sequence_tokens)
    vocabulary = Vocabulary.load(tokenizer)
    pieces = packing.split_into_pieces(docs, vocabulary, end_id, capacity.longest_piece)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json"
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), Vocabulary.load(tokenizer)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _rebuild_ledger(spark: SparkSession, data_dir: str, store: Store) -> DataFrame:
    docs = _read_documents(spark, data_dir)
    ledger = quality.build_ledger(docs, build_abusive_lexicon(docs, data_dir))
    return store.table(quality.LEDGER).rebuild(ledger)


JOBS = (
    quality_verdicts,
    quality_ablations,
    deduplicated_lines,
    simhash_groups,
    embedding_groups,
    embedding_recall,
    pseudonymised_documents,
    secret_findings,
    archived_pages,
    document_token_counts,
    bpe_round_trip,
    packed_documents,
)
