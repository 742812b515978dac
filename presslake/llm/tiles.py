"""Cogroup probes and index entries by bucket into size-bounded tiles.

A plain join would send a skewed bucket to a single task and emit a row for every pair. Instead,
each bucket becomes one row that holds its entries in two arrays, and a skewed bucket is split into
a grid of such rows distributed across the cluster. Pairs are generated only inside a task, in
bounded chunks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from presslake.llm.tasks import chunk_by_size
from presslake.operators.joins import null_safe_join
from presslake.sources.scratch import materialize

TILE_SIDE = 1024

_PAIRS_PER_BATCH = 1 << 18


def build_tiles(entries: DataFrame, side: int = TILE_SIDE) -> DataFrame:
    """Group (``bucket``, ``is_probe``, ``item``) rows into (``tile``, ``indexed``, ``probing``).

    Every (probe, indexed item) pair within a bucket appears in exactly one tile. Each of a tile's
    two arrays holds at most roughly ``side`` items. ``entries`` is scanned twice.
    """
    is_probe = col("is_probe")
    grid_sizes = entries.groupBy("bucket").agg(
        ceil(count_if(~is_probe) / side).alias("height"),
        ceil(count_if(is_probe) / side).alias("width"),
    )
    skewed_buckets = materialize(grid_sizes.filter(greatest("height", "width") > 1))
    height = greatest("height", lit(1))
    width = greatest("width", lit(1))

    def choose_by_role(probe_value: Column, indexed_value: Column) -> Column:
        return when(is_probe, probe_value).otherwise(indexed_value)

    replicated = null_safe_join(entries, skewed_buckets, ["bucket"]).select(
        "bucket",
        "is_probe",
        "item",
        pmod(xxhash64("item"), choose_by_role(width, height)).alias("own"),
        explode(sequence(lit(0), choose_by_role(height, width) - 1)).alias("other"),
    )
    salt, replica = col("own"), col("other")
    assigned = replicated.withColumns(
        {"row": choose_by_role(replica, salt), "column": choose_by_role(salt, replica)}
    )
    tile_keys = ["bucket", "row", "column"]
    # Map-side aggregation does not shrink lists, so collect them once, after the shuffle.
    tiles = (
        assigned.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_list(when(~is_probe, col("item"))).alias("indexed"),
            collect_list(when(is_probe, col("item"))).alias("probing"),
        )
    )
    tiles_with_pairs = tiles.filter((size("indexed") > 0) & (size("probing") > 0))
    return tiles_with_pairs.select(
        struct(*tile_keys).alias("tile"), "indexed", "probing"
    )


def iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs in a batch of tiles as indices into its two flattened arrays."""
    heights = batch["indexed"].value_lengths().to_numpy().astype(np.int64)
    widths = batch["probing"].value_lengths().to_numpy()
    candidate_counts = np.repeat(heights, widths)
    candidate_offsets = np.repeat(np.cumsum(heights) - heights, widths)
    for start, end in chunk_by_size(candidate_counts, _PAIRS_PER_BATCH):
        counts = candidate_counts[start:end]
        shift = np.repeat(
            candidate_offsets[start:end] - (np.cumsum(counts) - counts), counts
        )
        yield np.arange(len(shift)) + shift, np.repeat(np.arange(start, end), counts)


def build_spanning_links(
    nodes: pa.StructArray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce pairs of indices into ``nodes`` to a spanning forest of (``node``, ``linked``) edges.

    Each node is linked to the node with the lowest ``id`` in its connected component, so a task
    emits O(n) links for a clique of n nodes instead of every pair.
    """
    endpoints = np.flatnonzero(
        np.bincount(np.concatenate([left, right]), minlength=len(nodes))
    )
    endpoints = endpoints[
        np.argsort(nodes.field("id").to_numpy()[endpoints], kind="stable")
    ]
    rank = np.empty(len(nodes), np.int64)
    rank[endpoints] = parent = np.arange(len(endpoints))
    left, right = rank[left], rank[right]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    is_non_root = parent != np.arange(len(endpoints))
    return pa.record_batch(
        {
            "node": nodes.take(endpoints[is_non_root]),
            "linked": nodes.take(endpoints[parent[is_non_root]]),
        }
    )
