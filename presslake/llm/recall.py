"""Measure the recall of the near-duplicate vector search on a given table.

The hash codes are sized using synthetic pairs. This module validates them on real data by
comparing a sample of rows against all rows with the same label, tile by tile. Tasks emit only
link counts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    struct,
    try_divide,
)

from presslake.functions.columns import total
from presslake.llm.embedding_dedup import is_linkable
from presslake.llm.itq import l2_normalize
from presslake.llm.tasks import Batches, map_batches
from presslake.llm.tiles import TILE_SIDE, build_tiles
from presslake.operators.joins import union_by_name
from presslake.sources.scratch import materialize

# Floating-point rounding can put a vector's cosine similarity with itself just below 1.
_SELF_MATCH_COSINE = 1 - 1e-12


def measure_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    min_cosine: float = 0.98,
    query_every: int = 50,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return one row with ``queries``, ``true_links``, ``found_links`` and ``recall``.

    ``groups`` is the output of ``find_near_duplicate_vectors`` for the same rows and cosine
    threshold, and edge cases are handled as in that function. Queries are the rows whose id is
    divisible by ``query_every``, and the cost is O(queries * rows). Recall is null if there are
    no true links.
    """
    is_query = col("vec_id") % query_every == 0
    distinct_vectors = materialize(
        embeddings.filter(is_linkable())
        .groupBy("label", "embedding")
        .agg(count("*").alias("copies"), count_if(is_query).alias("queries"))
    )
    probe_flags = array_distinct(array(lit(False), col("queries") > 0))
    entries = distinct_vectors.select(
        struct("label", size("embedding").alias("length")).alias("bucket"),
        explode(probe_flags).alias("is_probe"),
        struct("embedding", "copies", "queries").alias("item"),
    )
    count_pairs = partial(_count_close_pairs, min(min_cosine, _SELF_MATCH_COSINE))
    pair_counts = map_batches(
        build_tiles(entries, tile_side), count_pairs, "true_links bigint"
    )
    self_match_correction = distinct_vectors.select(
        (-col("queries")).alias("true_links")
    )
    found_links = groups.filter(is_query).select(col("n_links").alias("found_links"))
    totals = union_by_name([pair_counts, self_match_correction, found_links]).agg(
        count("found_links").alias("queries"),
        total("true_links").alias("true_links"),
        total("found_links").alias("found_links"),
    )
    return totals.withColumn("recall", try_divide("found_links", "true_links"))


def _count_close_pairs(min_cosine: float, batches: Batches) -> Batches:
    def to_unit_vectors(items: pa.StructArray) -> np.ndarray:
        return l2_normalize(
            items.field("embedding").flatten().to_numpy().reshape(len(items), -1)
        )

    def count_tile_pairs(indexed: pa.StructArray, probes: pa.StructArray) -> int:
        is_similar = to_unit_vectors(indexed) @ to_unit_vectors(probes).T >= min_cosine
        return (
            indexed.field("copies").to_numpy()
            @ is_similar
            @ probes.field("queries").to_numpy()
        )

    for batch in batches:
        counts = [
            count_tile_pairs(a.values, b.values)
            for a, b in zip(batch["indexed"], batch["probing"])
        ]
        yield pa.record_batch({"true_links": pa.array(counts, pa.int64())})
