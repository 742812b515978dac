"""Test the distributed operators against brute-force results, with rows spread over many tasks."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lag,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from presslake.operators import ordered, overlap
from presslake.operators.forest import connected_components, find_roots
from presslake.operators.joins import null_safe_join, filter_new_rows, upsert_rows
from presslake.operators.paths import count_paths
from presslake.operators.top import top_n_per_group, top_n_filtered
from presslake.plans.measure import get_physical_plan
from tests.support.compare import assert_rows_equal
from tests.support.metrics import max_task_shuffle_share, logged_tasks

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def readings():
    """Return (id, key, time, amount) rows with one hot key and many tied timestamps."""
    rng = random.Random(3)
    start = datetime(2025, 3, 9, 2)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", "hot", None, f"cold{rng.randrange(20)}"]),
            start + timedelta(seconds=rng.choice([60, 10 * rng.randrange(30)])),
            rng.choice([None, None, -2, 1, 5]),
        )
        for row_id in range(300)
    ]


@pytest.fixture
def frame(spark, readings):
    return spark.createDataFrame(
        readings, "id int, key string, time timestamp_ntz, amount int"
    )


def test_running_sums_match_window_sum(frame):
    order = [desc("time"), "id"]
    expected = coalesce(
        F.sum("amount").over(Window.partitionBy("key").orderBy(*order)), lit(0)
    )
    actual = ordered.with_running_sums(frame, ["key"], order, total=col("amount"))
    assert_rows_equal(actual, frame.withColumn("total", expected).collect())


def test_row_number_without_partition_keys(frame, readings):
    actual = ordered.with_row_number(frame, [], ["id"], "place")
    assert_rows_equal(actual, [(*reading, reading[0] + 1) for reading in readings])


def test_with_lag_matches_window_lag(frame):
    expected = lag("amount").over(Window.partitionBy("key").orderBy("time", "id"))
    actual = ordered.with_lag(frame, ["key"], ["time", "id"], "amount", "before")
    assert_rows_equal(actual, frame.withColumn("before", expected).collect())


def test_previous_non_null_propagates_across_all_null_partitions(frame, readings):
    sparse_col = when(col("id").isin(5, 250), col("id"))
    actual = ordered.with_previous_non_null(
        frame, [], ["id"], latest=sparse_col
    ).select("id", "latest")
    assert_rows_equal(
        actual, [(n, 250 if n > 250 else 5 if n > 5 else None) for n, *_ in readings]
    )


def test_rolling_sums_by_rows_span_multiple_partitions(frame, readings):
    actual = ordered.with_rolling_sums_by_rows(frame, ["id"], 100, total=col("amount"))
    amounts = [amount or 0 for *_, amount in readings]
    expected = [(n, sum(amounts[max(0, n - 99) : n + 1])) for n in range(len(amounts))]
    assert_rows_equal(actual.select("id", "total"), expected)


def test_rolling_sums_by_time_exclude_window_start(frame, readings):
    minute = timedelta(seconds=60)
    actual = ordered.with_rolling_sums_by_time(
        frame, ["key"], ["time", "id"], minute, total=lit(1)
    )
    expected = [
        (
            n,
            sum(
                k == key and time - t < minute and (t, m) <= (time, n)
                for m, k, t, _ in readings
            ),
        )
        for n, key, time, _ in readings
    ]
    assert_rows_equal(actual.select("id", "total"), expected)


def test_row_number_distributes_hot_key_across_tasks(spark):
    df = spark.range(30_000).withColumn("key", when(col("id") % 3 > 0, col("id")))
    numbered_df = ordered.with_row_number(df, ["key"], ["id"], "place")
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    hot_rows_per_task = Counter(row.task for row in rows if row.key is None)
    assert max(hot_rows_per_task.values()) < hot_rows_per_task.total() == 10_000


def test_join_with_own_aggregate_uses_skew_join(spark, setting):
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.shuffle.partitions", "32")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(90_000, numPartitions=8).withColumns(
        {"key": key, "x": xxhash64("id")}
    )
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"]).selectExpr(
        "max(x % count)"
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_top_n_per_group_limits_rows_before_shuffle(frame):
    assert "Partial" in get_physical_plan(top_n_per_group(frame, ["key"], ["id"], 3))


def test_upsert_and_filter_new_rows_handle_null_keys(spark):
    old = spark.createDataFrame(
        [(None, "old"), (1, "old"), (2, "old")], "key int, age string"
    )
    new = spark.createDataFrame(
        [(None, "new"), (2, "new"), (3, "new")], "key int, age string"
    )
    assert_rows_equal(
        upsert_rows(old, new, ["key"]),
        [(None, "new"), (1, "old"), (2, "new"), (3, "new")],
    )
    assert_rows_equal(filter_new_rows(new, old, "key"), [(None, "new"), (3, "new")])


def test_find_roots_resolves_long_chain_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 1100)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2), (-6, -5)]
    actual = find_roots(
        spark.createDataFrame(chain + cycles, "node bigint, parent bigint")
    )
    assert_rows_equal(actual, [(node, 0, node) for node, _ in chain])


def test_connected_components_avoids_shuffle_skew_on_large_component(
    spark, setting, tmp_path
):
    setting("spark.sql.shuffle.partitions", "16")
    node = col("id")
    parent = when(node % 3 > 0, -node).when(node % 2 == 0, 0).otherwise(6)
    edges_df = spark.range(1, 30_000).select(node.alias("node"), parent.alias("parent"))
    with logged_tasks(spark, tmp_path / "log") as stages:
        assert connected_components(edges_df).filter("component = 0").count() == 9_999
    assert max_task_shuffle_share(stages, least_rows=5_000) < 0.15


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(400), 400)
    groups = [nodes[:250], nodes[250:252], nodes[252:300], nodes[300:]]
    edges = [edge for path in groups[:3] for edge in itertools.pairwise(path)]
    edges += [(max(groups[3]), leaf) for leaf in groups[3]] + edges[:9]
    actual = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert_rows_equal(
        actual, [(node, min(g)) for g in groups for node in g if node != min(g)]
    )


def generate_random_sets(seed, owners, size, vocabulary):
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, vocabulary + 1)]
    return [set(rng.choices(range(vocabulary), weights, k=size)) for _ in range(owners)]


@pytest.mark.parametrize(
    "sets, limit",
    [
        (generate_random_sets(1, owners=200, size=12, vocabulary=60), 10),
        (generate_random_sets(2, owners=200, size=3, vocabulary=5), 7),
        ([{0, -owner} for owner in range(150)], 10),
        ([set(range(10 * n, 10 * n + 10)) for n in range(80)] + [{-1, -2}] * 3, 10),
        ([{1}, {2}], 4),
    ],
    ids=[
        "mixed",
        "many equal sets",
        "one item for all",
        "small sets win",
        "no overlap",
    ],
)
def test_top_overlapping_pairs_match_brute_force(spark, monkeypatch, sets, limit):
    monkeypatch.setattr(overlap, "_SHARD_SIZE", 4)
    monkeypatch.setattr(overlap, "_CANDIDATE_COST", 0)
    monkeypatch.setattr(overlap, "_MOST_WORDS", 2)
    monkeypatch.setattr(overlap, "_PROBED_SETS", 6)
    monkeypatch.setattr(overlap, "_TAILS_IN_FIRST_PASS", 150)
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    actual = overlap.top_overlapping_pairs(
        spark.createDataFrame(rows, "owner int, item int"), limit
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.permutations(range(len(sets)), 2)
    ]
    assert_rows_equal(
        actual, sorted((p for p in pairs if p[2]), key=lambda p: (-p[2], p))[:limit]
    )


def test_oversized_blocks_are_split_without_losing_matching_pairs(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_SHARD_SIZE", 4)
    monkeypatch.setattr(overlap, "_CANDIDATE_COST", 1)
    rng = random.Random(4)
    sets = [[0, *sorted(rng.sample(range(1, 200), 4))] for _ in range(300)]
    suffixes_df = spark.createDataFrame(
        [(owner, 0, items) for owner, items in enumerate(sets)],
        "owner int, item int, tail array<int>",
    )
    blocks = (
        overlap._assign_blocks(suffixes_df, floor=3)
        .groupBy("block")
        .agg(collect_set("owner"))
        .collect()
    )
    candidates = {
        pair
        for _, owners in blocks
        for pair in itertools.combinations(sorted(owners), 2)
    }
    all_pairs = list(itertools.combinations(range(300), 2))
    assert candidates >= {
        (a, b) for a, b in all_pairs if len({*sets[a]} & {*sets[b]}) >= 3
    }
    assert len(candidates) < len(all_pairs) / 10


def test_count_paths_does_not_reuse_edges_in_cyclic_graph(spark):
    rng = random.Random(8)
    nodes = [
        (label, str(key)) for label in ("start", "middle", "end") for key in range(2)
    ]
    edges = {
        (rng.choice("xy"), *rng.choice(nodes), *rng.choice(nodes)) for _ in range(25)
    }
    expected = Counter()

    def walk(origin, node, used_edges):
        if len(used_edges) >= 2 and node[0] == "end":
            expected[origin, node[1], len(used_edges)] += 1
        for edge in edges - used_edges if len(used_edges) < 4 else ():
            if edge[1:3] == node:
                walk(origin, edge[3:], used_edges | {edge})

    for node in nodes[:2]:
        walk(node[1], node, frozenset())
    columns = ["edge_type", "from_label", "from_key", "to_label", "to_key"]
    actual = count_paths(
        spark.createDataFrame(sorted(edges), columns), "start", "end", 2, 4
    )
    assert {length for *_, length in expected} == {2, 3, 4}
    assert_rows_equal(
        actual, [(*path_key, count) for path_key, count in expected.items()]
    )


@pytest.mark.parametrize("every", [1, 150, 5000])
def test_top_n_filtered_is_exact_at_any_selectivity(spark, every):
    def filter_multiples(df):
        return df.filter(col("id") % every == 0)

    actual = top_n_filtered(spark.range(1, 1000), ["id"], 3, filter_multiples)
    assert_rows_equal(actual, [(n,) for n in range(every, 1000, every)][:3])
