"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from presslake.llm import itq
from presslake.llm.embedding_dedup import find_near_duplicate_vectors
from presslake.llm.recall import measure_recall
from tests.llm.support import collect_multiset, make_df, connected_component_ids


def make_vectors_df(spark, rows):
    return make_df(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


def get_actual_and_expected_duplicates(spark, vectors, labels, **options):
    vectors = vectors.astype(np.float32)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    actual = sorted(
        find_near_duplicate_vectors(make_vectors_df(spark, rows), **options).collect()
    )
    adjacency = (itq.l2_normalize(vectors) @ itq.l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return actual, adjacency


def test_link_counts_are_exact_for_dense_cluster_with_identical_vectors(
    spark, many_tasks
):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((200, 48))
    vectors = centroids[np.append(np.zeros(300, int), rng.integers(200, size=500))]
    vectors = vectors + 0.03 * rng.standard_normal(vectors.shape)
    vectors = np.vstack([vectors, vectors[[0] * 100 + [400, 401]]])
    labels = rng.integers(2, size=len(vectors))
    actual, adjacency = get_actual_and_expected_duplicates(
        spark, vectors, labels, tile_side=32
    )
    component_ids = connected_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), min_id, i == min_id)
        for i, min_id in enumerate(component_ids)
    ]
    assert list(map(tuple, actual)) == expected


@pytest.mark.parametrize(("dimensions", "common_offset"), [(64, 0), (200, 1.5)])
def test_recall_near_the_threshold(spark, dimensions, common_offset):
    rng = np.random.default_rng(2)
    centroids = itq.l2_normalize(rng.standard_normal((700, dimensions)) + common_offset)
    noise = itq.l2_normalize(rng.standard_normal((2100, dimensions)))
    vectors = np.repeat(centroids, 3, axis=0) + 0.14 * noise
    actual, adjacency = get_actual_and_expected_duplicates(
        spark, vectors, np.zeros(2100, int), sample_size=500
    )
    link_counts = np.array([row.n_links for row in actual])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.98 * adjacency.sum() > 1000


def test_measure_recall_counts_true_links_and_detects_missing_links(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((20, 16))[rng.integers(20, size=200)]
    vectors = np.tile(vectors + 0.12 * rng.standard_normal(vectors.shape), (2, 1))
    unit_vectors = itq.l2_normalize(vectors.astype(np.float32))
    labels = rng.integers(2, size=400)
    link_counts = (
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    rows = [
        *zip(range(400), vectors.tolist(), labels.tolist()),
        (500, None, 1),
        (None, [1.0], 1),
    ]
    halved_counts = [*enumerate((link_counts // 2).tolist()), (500, 0)]
    groups_df = spark.createDataFrame(halved_counts, "vec_id bigint, n_links bigint")
    recall_df = measure_recall(
        make_vectors_df(spark, rows), groups_df, query_every=5, tile_side=16
    )
    true_links = link_counts[::5].sum()
    found_links = (link_counts[::5] // 2).sum()
    assert recall_df.collect() == [
        (81, true_links, found_links, found_links / true_links)
    ]
    assert measure_recall(make_vectors_df(spark, []), groups_df.limit(0)).collect() == [
        (0, 0, 0, None)
    ]


def test_invalid_or_incompatible_vectors_have_no_links(spark):
    valid_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [np.nan] * 3,
        [np.inf, 2.0, 3.0],
    ]
    rows = [(10 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, valid_vector, None),
        (31, valid_vector, None),
        (32, valid_vector, 2),
        (33, [*valid_vector, 0.0], 1),
    ]
    expected = Counter(
        (vec_id, 0, vec_id, True) for vec_id, _, _ in [*rows, (None, valid_vector, 1)]
    )
    rows += [
        (None, valid_vector, 1),
        (1, valid_vector, 1),
        (1, valid_vector, 1),
        (2, [1e30, 2e30, 3e30], 1),
    ]
    rows += [(40, [5.0], 1), (41, [1e-30], 1)]
    expected.update(
        [(1, 2, 1, True)] * 2
        + [(2, 2, 1, False), (40, 1, 40, True), (41, 1, 40, False)]
    )
    assert (
        collect_multiset(find_near_duplicate_vectors(make_vectors_df(spark, rows)))
        == expected
    )
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).collect() == []


def test_fitted_rotation_balances_bits_and_reduces_quantisation_error():
    rng = np.random.default_rng(3)
    points = rng.standard_normal((2000, 16)) * np.geomspace(3, 0.1, 16)
    rotated = points @ itq.fit_rotation(points, rng)
    assert np.abs((rotated > 0).mean(axis=0) - 0.5).max() < 0.05
    error_before, error_after = (
        np.square(np.sign(x) - x).sum() for x in (points, rotated)
    )
    assert error_after < error_before / 1.5


@pytest.mark.parametrize("sample", [np.ones((1, 1)), np.eye(2), np.eye(64)])
def test_substring_width_grows_with_row_count_for_any_sample(sample):
    small, large = (
        itq.fit_quantiser(sample, num_rows, 0.98, 0.99) for num_rows in (1000, 10**9)
    )
    assert small.width == 16 < large.width
