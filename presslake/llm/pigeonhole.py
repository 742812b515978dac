"""Link 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

Split the bits into partitions and give partition i a threshold t(i) >= -1. If the sum of all
t(i) + 1 exceeds the distance, two fingerprints within that distance differ in at most t(i) bits
of some partition i. Any such allocation gives exact results, so each fingerprint uses the one
with the lowest estimated cost: it probes a wide radius in partitions where it has few neighbours
and skips (-1) those where its buckets are dense. See Qin et al., "GPH: Similarity Search in
Hamming Space", ICDE 2018.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from presslake.llm.tasks import Batches, chunk_by_size, map_batches
from presslake.llm.tiles import (
    TILE_SIDE,
    iter_candidate_pairs,
    build_spanning_links,
    build_tiles,
)

FINGERPRINT_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
# Histograms are built per segment of at most this many bits, which bounds their size.
_SEGMENT_BITS = 16
_PROBES_PER_BATCH = 1 << 16
_NODE_SCHEMA = "struct<id: bigint, tag: bigint>"


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with statistics on the distribution of their values.

    ``nearby[s][d, v]`` is the fraction of all ``count`` fingerprints whose segment s is at
    Hamming distance exactly d from the value v.
    """

    bits: list[int]
    nearby: list[np.ndarray]
    count: int

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate probe plus verification cost per threshold (from -1 up) and fingerprint."""
        shares, *other_shares = (
            table[:, _project_bits(fingerprints, segment)]
            for segment, table in zip(
                _split_into_segments(self.bits), self.nearby, strict=True
            )
        )
        distances = range(len(shares))
        for other in other_shares:
            shares = np.array(
                [(shares[: d + 1] * other[d::-1]).sum(axis=0) for d in distances]
            )
        probe_counts = np.array([[comb(len(self.bits), d)] for d in distances])
        cumulative_costs = np.cumsum(
            _PROBE_COST * probe_counts + self.count * shares, axis=0
        )
        return np.vstack([np.zeros(len(fingerprints)), cumulative_costs])


def find_hamming_links(
    distinct_fingerprints: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return edges (``node``, ``linked``) connecting all fingerprints within ``max_distance`` bits.

    ``distinct_fingerprints`` must be a materialized, deduplicated table of ``node`` and
    ``fingerprint``. The result has the same connected components as the full set of matching
    pairs, with far fewer edges.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be between 0 and {FINGERPRINT_BITS - 1}")
    partitions = fit_partitions(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    broadcast_partitions = distinct_fingerprints.sparkSession.sparkContext.broadcast(
        partitions
    )
    entries = map_batches(
        distinct_fingerprints.select(struct("node", "fingerprint").alias("item")),
        partial(_index_and_probe, broadcast_partitions),
        f"bucket bigint, is_probe boolean, item struct<node: {_NODE_SCHEMA}, fingerprint: bigint>",
    )
    return map_batches(
        build_tiles(entries, tile_side),
        partial(_verify_candidates, max_distance),
        f"node {_NODE_SCHEMA}, linked {_NODE_SCHEMA}",
    )


def fit_partitions(fingerprints: DataFrame, max_distance: int) -> list[BitPartition]:
    """Fit bit partitions and their statistics with two fixed-size aggregations over the input."""
    count = fingerprints.count()
    pair_counts = _sum_batch_counts(
        fingerprints, _bit_pair_counts, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    groups = group_correlated_bits(pair_counts / max(count, 1), partition_count(count))
    segments = [segment for bits in groups for segment in _split_into_segments(bits)]
    value_counts = _sum_batch_counts(
        fingerprints, partial(_value_counts, segments), len(segments) << _SEGMENT_BITS
    )
    shares = iter(value_counts.reshape(len(segments), -1) / max(count, 1))
    return [
        BitPartition(
            bits,
            [
                _build_distance_table(next(shares), max_distance)
                for _ in _split_into_segments(bits)
            ],
            count,
        )
        for bits in groups
    ]


def partition_count(fingerprints: int) -> int:
    """Use four partitions, or fewer, wider ones once verifying a bucket costs more than a probe."""
    return next(
        (
            parts
            for parts in (4, 3)
            if fingerprints >> (FINGERPRINT_BITS // parts) < _PROBE_COST
        ),
        2,
    )


def group_correlated_bits(cooccurrence: np.ndarray, parts: int) -> list[list[int]]:
    """Cluster correlated bits into evenly sized groups, given their pairwise co-occurrence rates.

    This concentrates skew in a few partitions, which threshold allocation can then avoid.
    """
    bit_means = np.diag(cooccurrence)
    stddev = np.sqrt(bit_means * (1 - bit_means)) + 1e-12
    affinity = np.abs(cooccurrence - np.outer(bit_means, bit_means)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(affinity, 0)
    unassigned = list(range(len(bit_means)))
    groups = []
    for remaining_groups in range(parts, 0, -1):
        width = len(unassigned) // remaining_groups
        group = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def optimize_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and fingerprint by dynamic programming.

    ``costs[i][u]`` is the cost of allocating u units (threshold u - 1) to partition i. The units
    across all partitions must sum to the maximum u.
    """
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_costs[units::-1] for units in range(len(cost))
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining_units = np.full(min_costs.shape[1], len(min_costs) - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining_units, np.arange(len(remaining_units))])
        remaining_units = remaining_units - allocations[-1]
    return np.array([remaining_units, *reversed(allocations)]) - 1


def _split_into_segments(bits: list[int]) -> list[list[int]]:
    return [
        bits[start : start + _SEGMENT_BITS]
        for start in range(0, len(bits), _SEGMENT_BITS)
    ]


def _project_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    )


def _sum_batch_counts(
    fingerprints: DataFrame, count_fn: Callable, size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch and sum the resulting count vectors."""

    def compute_partial_sums(batches: Batches) -> Batches:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(batch["fingerprint"].to_numpy())
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    partial_sums = map_batches(
        fingerprints, compute_partial_sums, "cell bigint, n bigint"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["n"].to_numpy(), size)


def _bit_pair_counts(fingerprints: np.ndarray) -> np.ndarray:
    bits = ((fingerprints[:, None] >> np.arange(FINGERPRINT_BITS)) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _value_counts(segments: list[list[int]], fingerprints: np.ndarray) -> np.ndarray:
    values = (_project_bits(fingerprints, segment) for segment in segments)
    return np.concatenate(
        [np.bincount(value, minlength=1 << _SEGMENT_BITS) for value in values]
    )


def _build_distance_table(shares: np.ndarray, max_distance: int) -> np.ndarray:
    table = np.zeros((max_distance + 1, len(shares)), np.float32)
    table[0] = shares
    for bit in range(_SEGMENT_BITS):
        table[1:] += table[:-1, np.arange(len(shares)) ^ (1 << bit)]
    return table


@cache
def _build_flip_masks(width: int, threshold: int) -> np.ndarray:
    bit_subsets = (
        bits
        for size in range(threshold + 1)
        for bits in combinations(range(width), size)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_subsets], np.int64)


def _index_and_probe(shared: Broadcast, batches: Batches) -> Batches:
    partitions: list[BitPartition] = shared.value
    for batch in batches:
        items = batch["item"]
        fingerprints = items.field("fingerprint").to_numpy()
        thresholds = optimize_thresholds(
            [partition.costs(fingerprints) for partition in partitions]
        )
        for i, partition in enumerate(partitions):
            index_buckets = (i << (FINGERPRINT_BITS // 2)) | _project_bits(
                fingerprints, partition.bits
            )
            yield _build_entry_batch(index_buckets, False, items)
            for threshold in range(thresholds[i].max(initial=-1) + 1):
                probe_rows = np.flatnonzero(thresholds[i] == threshold)
                masks = _build_flip_masks(len(partition.bits), threshold)
                for start, end in chunk_by_size(
                    np.full(len(probe_rows), len(masks)), _PROBES_PER_BATCH
                ):
                    chunk = probe_rows[start:end]
                    buckets = (index_buckets[chunk, None] ^ masks).ravel()
                    yield _build_entry_batch(
                        buckets, True, items.take(np.repeat(chunk, len(masks)))
                    )


def _build_entry_batch(
    buckets: np.ndarray, is_probe: bool, items: pa.Array
) -> pa.RecordBatch:
    probe_flags = np.full(len(buckets), is_probe)
    return pa.record_batch({"bucket": buckets, "is_probe": probe_flags, "item": items})


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        indexed, probing = batch["indexed"].flatten(), batch["probing"].flatten()
        nodes = pa.concat_arrays([indexed.field("node"), probing.field("node")])
        index_fingerprints, probe_fingerprints = (
            items.field("fingerprint").to_numpy().view(np.uint64)
            for items in (indexed, probing)
        )
        for left, right in iter_candidate_pairs(batch):
            candidates = index_fingerprints[left]
            queries = probe_fingerprints[right]
            # Every matching pair is found in both directions, so keep only one.
            is_match = (candidates < queries) & (
                np.bitwise_count(candidates ^ queries) <= max_distance
            )
            yield build_spanning_links(
                nodes, left[is_match], len(indexed) + right[is_match]
            )
