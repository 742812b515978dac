"""Tests for SimHash grouping and the underlying pigeonhole search and bucket tiling."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from presslake.llm import jobs, pigeonhole
from presslake.llm.simhash import find_near_duplicate_groups, without_near_duplicates
from presslake.llm.tiles import build_tiles
from presslake.sources.scratch import materialize
from tests.llm.support import (
    collect_multiset,
    make_df,
    connected_component_ids,
    make_edge_case_documents,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    index_pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in index_pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_groups_match_brute_force_comparison(spark, corpus, corpus_dir):
    ids, fingerprints = zip(
        *[(i, reference_fingerprint(text)) for i, text in corpus if i is not None]
    )
    hex_fingerprints = [f"{value:016x}" for value in fingerprints]
    expected = Counter(
        zip(
            ids,
            hex_fingerprints,
            connected_component_ids(ids, find_pairs_within_distance(fingerprints, 4)),
        )
    )
    expected.update(
        (i, f"{reference_fingerprint(t):016x}", None) for i, t in corpus if i is None
    )
    assert collect_multiset(jobs.simhash_groups(spark, corpus_dir)) == expected


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = make_df(spark, make_edge_case_documents())
    deduplicated = without_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    id_counts = Counter(row.doc_id for row in deduplicated.select("doc_id").collect())
    assert [id_counts[doc_id] for doc_id in (0, 1, 2, 3, 4, 40, 41, 42, None)] == [
        1,
        0,
        0,
        0,
        1,
        1,
        2,
        0,
        2,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).collect() == []


@pytest.mark.parametrize(("parts", "distance"), [(4, 4), (3, 5), (2, 4)])
def test_hamming_search_finds_all_components_in_dense_clusters_and_chains(
    spark, monkeypatch, parts, distance
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda count: parts)
    rng = random.Random(parts)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(1, 6)) for _ in range(400)
    ]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(
                rng.choice(fingerprints), rng.choice([distance, distance + 1])
            )
        )
    fingerprints = list(dict.fromkeys(fingerprints))
    rows = [
        ((node_id, 0), value - (value >> 63 << 64))
        for node_id, value in enumerate(fingerprints)
    ]
    df = spark.createDataFrame(
        rows, "node struct<id: bigint, tag: bigint>, fingerprint bigint"
    )
    links = pigeonhole.find_hamming_links(
        materialize(df), distance, tile_side=40
    ).collect()
    node_ids = range(len(fingerprints))
    actual = connected_component_ids(
        node_ids, [(link.node.id, link.linked.id) for link in links]
    )
    assert actual == connected_component_ids(
        node_ids, find_pairs_within_distance(fingerprints, distance)
    )


def test_thresholds_minimize_cost_while_keeping_search_exact():
    marginal_costs = np.random.default_rng(1).exponential(size=(3, 5, 50)) ** 3
    costs = [
        np.vstack([np.zeros(50), np.cumsum(increments, axis=0)])
        for increments in marginal_costs
    ]
    thresholds = pigeonhole.optimize_thresholds(costs)
    assert set(thresholds.sum(axis=0)) == {4 - 3 + 1} and thresholds.min() == -1
    for query in range(50):
        total_costs = {
            allocation: sum(
                cost[units, query] for cost, units in zip(costs, allocation)
            )
            for allocation in product(range(6), repeat=3)
            if sum(allocation) == 5
        }
        assert tuple(thresholds[:, query] + 1) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(2).integers(2, size=(2000, 64)).astype(float)
    bits[:, ::4] = bits[:, [0]]
    groups = pigeonhole.group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(groups[0]) == list(range(0, 64, 4))
    assert sorted(sum(groups, [])) == list(range(64))


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    id_col = col("id")
    entries = spark.range(500).select(
        (id_col < 20).alias("bucket"),
        (id_col % 3 == 0).alias("is_probe"),
        id_col.alias("item"),
    )
    tiles = build_tiles(entries, side=50).collect()
    assert (
        max(len(items) for tile in tiles for items in (tile.indexed, tile.probing)) < 80
    )
    pair_counts = Counter(
        pair for tile in tiles for pair in product(tile.indexed, tile.probing)
    )
    pairs = product(range(500), range(0, 500, 3))
    assert pair_counts == Counter(
        (a, b) for a, b in pairs if a % 3 and (a < 20) == (b < 20)
    )
