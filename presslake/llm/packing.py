"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: token count, document count (each document needs a slot in
the kernel's segment boundary table) and attention cost, the sum of its squared piece lengths.
Pieces are placed longest first. Among the sequences where a piece fits all three limits, it is
assigned to the one whose remaining capacity after placement has the smallest weighted norm.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from presslake.llm.corpus import text_or_empty
from presslake.llm.tasks import (
    Batches,
    unflatten_bytes,
    flatten_bytes,
    map_batches,
    send_package,
    slice_batches,
)
from presslake.llm.vocabularies import TOKEN_ID_DTYPE, Vocabulary, library_encoder
from presslake.operators.joins import null_safe_join, find_skewed_keys
from presslake.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PIECE_KEY = ["doc_id", "piece"]


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, and the weight of each unused fraction in the best-fit score.

    ``attention`` defaults to the cost of a single piece that fills the sequence. The default
    ``weights`` (tokens, documents, attention) favour fewer sequences over balanced ones.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.0001, 0.0001)

    def __post_init__(self) -> None:
        if self.limits.min() < 1:
            raise ValueError("every capacity must be positive")

    @property
    def limits(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention], np.int64)

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.tokens, isqrt(self.limits[2]))


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, piece_length: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``piece_length`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and packed ``ids``. ``end_id`` is appended
    to every document, so a null or empty text yields one token. Only documents longer than
    ``piece_length`` are split, and every piece except the first has exactly that length.
    Rows with null or duplicate ids are processed independently; other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return map_batches(
        texts,
        partial(_tokenize_and_split, vocabulary, end_id, piece_length),
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pieces_per_shard: int = 16_384,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard`` rows, each with a
    representative length distribution, and shards are packed independently. Equal-length pieces
    are ordered by id, and ties between sequences go to the oldest. Other columns are carried
    through the shuffle, so drop ``ids`` first if only the packing plan is needed. Existing
    ``sequence_id`` and ``offset`` columns are overwritten.

    Duplicate rows are placed separately, and empty input gives empty output. A null length is
    treated as 0. A piece too long for an empty sequence raises an error.
    """
    spark = pieces.sparkSession
    wrapped = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), monotonically_increasing_id().alias("row_no")
    )
    materialized = materialize(wrapped).select(
        "*", "row.doc_id", "row.piece", "row.length"
    )
    num_shards = max(1, ceil(materialized.count() / pieces_per_shard))
    # Only skewed keys are salted with the row number, which depends on the physical layout.
    with_salts = null_safe_join(
        materialized, find_skewed_keys(materialized, _PIECE_KEY), _PIECE_KEY
    )
    shard_hash = xxhash64(*_PIECE_KEY, when(isnotnull("_salts"), col("row_no")))
    sharded = with_salts.select(
        "row",
        *_PIECE_KEY,
        "length",
        pmod(shard_hash, lit(num_shards)).cast("int").alias("shard"),
    )
    num_partitions = min(
        num_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    output_schema = (
        f"{sharded.select('row').schema.toDDL()}, sequence_id bigint, offset bigint"
    )
    send_package(spark.sparkContext)
    by_shard = sharded.repartitionById(num_partitions, "shard").groupBy("shard")
    packed = by_shard.applyInArrow(
        lambda shard: _pack_shard(shard, capacity), output_schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into packed ``ids``, ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: list[int], capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in input order and return the sequence index and offset of each."""
    if max(lengths, default=0) > capacity.longest_piece:
        raise ValueError(f"a piece of {max(lengths)} tokens fits no sequence")
    limits = capacity.limits[:, None]
    weights = np.array(capacity.weights) / capacity.limits.astype(float) ** 2
    remaining = np.repeat(limits, len(lengths), axis=1)
    assignments, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths):
        required = np.array([[length], [1], [length * length]])
        candidates = np.flatnonzero(remaining[0, :num_sequences] >= length)
        slack = remaining.take(candidates, axis=1) - required
        fits = slack.min(axis=0) >= 0
        if fits.any():
            norms = weights @ np.square(slack, dtype=float)
            sequence = candidates[np.where(fits, norms, np.inf).argmin()]
        else:
            sequence = num_sequences
            num_sequences = num_sequences + 1
        assignments[i], offsets[i] = sequence, capacity.tokens - remaining[0, sequence]
        remaining[:, sequence] -= required[:, 0]
    return assignments, offsets


def _pack_shard(shard: pa.Table, capacity: SequenceCapacity) -> pa.Table:
    shard = shard.sort_by(
        [("length", "descending"), *((key, "ascending") for key in _PIECE_KEY)]
    )
    assignments, offsets = best_fit(shard["length"].fill_null(0).to_pylist(), capacity)
    base_id = shard["shard"][0].as_py() << 32
    return pa.table(
        {"row": shard["row"], "sequence_id": base_id + assignments, "offset": offsets}
    )


def _tokenize_and_split(
    vocabulary: Vocabulary, end_id: int, piece_length: int, batches: Batches
) -> Batches:
    encoder = library_encoder(vocabulary)
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    for batch in slice_batches(batches, "text"):
        terminated_ids = pc.binary_join_element_wise(
            encoder.packed_ids(batch["text"]), end_bytes, b""
        )
        content, offsets = flatten_bytes(terminated_ids)
        token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
        piece_counts = -(-token_counts // piece_length)
        doc_index = np.repeat(np.arange(len(batch)), piece_counts)
        piece_index = (
            np.arange(len(doc_index))
            - (np.cumsum(piece_counts) - piece_counts)[doc_index]
        )
        stop = (
            token_counts[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * piece_length
        )
        start = np.maximum(stop - piece_length, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": unflatten_bytes(
                    content,
                    np.append(0, offsets[doc_index] + stop * TOKEN_ID_DTYPE.itemsize),
                ),
            }
        )
