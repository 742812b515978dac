"""Near-duplicate document detection using SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when
from xxhash import xxh64_intdigest

from presslake.llm.corpus import row_key, text_or_empty, join_decisions
from presslake.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_links
from presslake.llm.tasks import Batches, map_batches
from presslake.operators.forest import connected_components
from presslake.operators.joins import salted_join
from presslake.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each (``doc_id``, ``text``) row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. The
    search is exact. Each distinct fingerprint is searched once, however many documents share it.

    Null, empty or blank text has fingerprint 0 and is linked like any other. Long texts are not
    truncated. Rows that share an id each produce an output row based on their own text. Rows with
    a null id are never linked and have a null component. Other columns are ignored, and empty
    input yields an empty result.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    All columns are preserved. Exactly one row is kept per group, even if its id is duplicated.
    Rows with a null id belong to no group and are all kept.
    """
    key = row_key("doc_id", "text")
    grouped = _assign_groups(docs, shingle_words, max_distance).filter(
        isnotnull("first")
    )
    key_counts = grouped.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicates = materialize(key_counts.filter(~col("stays") | (col("count") > 1)))
    passthrough_rows = join_decisions(docs, key, duplicates.select("key"), "left_anti")
    repeated_canonical_keys = duplicates.filter("stays").select("key")
    repeated_rows = join_decisions(
        docs, key, repeated_canonical_keys, "left_semi", often_few=True
    )
    return passthrough_rows.unionByName(repeated_rows.dropDuplicates(["key"])).select(
        "row.*"
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. The text is split on
    ASCII whitespace and only A-Z are lowercased. A text with fewer than ``shingle_words`` words is
    treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "little", signed=True)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its group's canonical key as ``first``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(
        row_key("doc_id", "text").alias("key"),
        text_or_empty().cast("binary").alias("text"),
    )
    schema = "key struct<id: bigint, tag: bigint>, fingerprint bigint"
    fingerprints = materialize(
        map_batches(texts, partial(_fingerprint_batches, shingle_words), schema)
    )
    rows_with_id = fingerprints.filter(isnotnull("key.id"))
    nodes = materialize(
        rows_with_id.groupBy("fingerprint").agg(F.min("key").alias("node"))
    )
    components = connected_components(find_hamming_links(nodes, max_distance))
    canonical_keys = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("first")
    )
    grouped = salted_join(fingerprints, canonical_keys, ["fingerprint"])
    return grouped.withColumn("first", when(isnotnull("key.id"), col("first")))


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        values = [
            compute_fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(values, pa.int64())}
        )
