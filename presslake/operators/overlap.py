"""Exact top-k set pairs by overlap, pruning sets that cannot reach the top k.

This is a top-k set similarity join with prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE
2006; Xiao, Wang, Lin and Shang, ICDE 2009) and a bitmap filter (Sandes, Teodoro and Melo, 2017).
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from presslake.operators.joins import (
    null_safe_join,
    union_by_name,
    semi_join,
    anti_join,
)
from presslake.operators.ordered import with_row_number
from presslake.operators.top import top_n_per_group
from presslake.sources.scratch import materialize

# Number of largest sets compared to get the initial overlap threshold.
_PROBED_SETS = 64
# Target number of candidate suffixes in the first pass.
_TAILS_IN_FIRST_PASS = 20_000
# Approximate number of candidates per shard within a block.
_SHARD_SIZE = 500
# Approximate cost of shuffling one candidate, measured in comparisons.
_CANDIDATE_COST = 200
# Maximum number of 64-bit words per bitmap. With more, the JVM would no longer compile the join.
_MOST_WORDS = 16


def top_overlapping_pairs(memberships: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` ordered pairs (``first``, ``second``) by positive ``overlap``.

    ``memberships`` must contain distinct, non-null (``owner``, ``item``) rows. Ties are broken by
    ascending ``first``, then ``second``. Each owner's items are collected into one array, so the
    item vocabulary must fit in a row; the number of owners per item is unbounded.
    """
    memberships = materialize(memberships)
    item_counts = materialize(memberships.groupBy("item").count())
    num_words = min(item_counts.count() // 64 + 1, _MOST_WORDS)
    sets = materialize(_encode_sets_by_frequency(memberships, item_counts, num_words))
    floor = _get_overlap_threshold(
        _top_pairs(_compute_largest_set_overlaps(sets), limit), limit
    )
    suffixes = _build_candidate_suffixes(sets, floor, limit)
    # Process long suffixes first to raise the threshold; stop once no shorter suffix can reach it.
    for min_length in _iter_length_thresholds(suffixes):
        min_length = max(min_length, floor)
        pairs = _find_pairs_by_bitmap(
            _assign_blocks(suffixes.filter(col("length") >= min_length), floor),
            sets,
            floor,
        )
        top_pairs = materialize(_top_pairs(_compute_exact_overlaps(pairs, sets), limit))
        floor = max(floor, _get_overlap_threshold(top_pairs, limit))
        if floor >= min_length:
            break
    return top_pairs.orderBy(desc("overlap"), "first", "second")


def _top_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    """Expand each unordered pair into both orders and return the top ``limit`` by overlap."""
    both_orders = (
        "inline(array(struct(first, second), struct(second AS first, first AS second)))"
    )
    return (
        pairs.filter(col("overlap") > 0)
        .selectExpr(both_orders, "overlap")
        .orderBy(desc("overlap"), "first", "second")
        .limit(limit)
    )


def _get_overlap_threshold(top_pairs: DataFrame, limit: int) -> int:
    """Return a lower bound on the overlap needed to rank in the top ``limit`` pairs."""
    overlaps = [pair.overlap for pair in top_pairs.collect()]
    return min(overlaps) if len(overlaps) == limit > 0 else 1


def _encode_sets_by_frequency(
    memberships: DataFrame, item_counts: DataFrame, num_words: int
) -> DataFrame:
    """Encode each owner's ``items`` as integer codes in ascending frequency order and a bitmap."""
    item_codes = with_row_number(item_counts, [], ["count", "item"], "code")
    items = sort_array(collect_list((col("code") - 1).cast("int"))).alias("items")
    bit_mask = "shiftleft(1L, int(code - 1))"
    bitmap = [
        expr(
            f"bit_xor(if((code - 1) div 64 % {num_words} = {word}, {bit_mask}, 0L)) AS word_{word}"
        )
        for word in range(num_words)
    ]
    by_owner = null_safe_join(memberships, item_codes, ["item"]).groupBy("owner")
    return by_owner.agg(items, count("*").alias("size"), *bitmap)


def _compute_largest_set_overlaps(sets: DataFrame) -> DataFrame:
    """Compute pairwise overlaps among the ``_PROBED_SETS`` largest sets."""
    largest_sets = sets.orderBy(desc(size("items")), "owner").limit(_PROBED_SETS)
    memberships = largest_sets.select("owner", explode("items").alias("item"))
    return (
        memberships.toDF("first", "item")
        .join(memberships.toDF("second", "item"), "item")
        .filter(col("first") < col("second"))
        .groupBy("first", "second")
        .agg(count("*").alias("overlap"))
    )


def _build_candidate_suffixes(sets: DataFrame, floor: int, limit: int) -> DataFrame:
    """Build candidate rows of ``owner``, ``item`` and the suffix (``tail``) starting at that item.

    The overlap of two sets equals that of their suffixes from the first shared item. Suffixes
    shorter than ``floor`` can therefore be pruned, excluding small sets and the most frequent
    items. Owners with identical suffixes tie, so only the first ``limit + 1`` are kept.
    """
    prefix = F.slice("items", 1, size("items") - floor + 1)
    suffixes = (
        sets.filter(size("items") >= floor)
        .select("owner", "items", posexplode(prefix).alias("skipped", "item"))
        .select(
            "owner",
            "item",
            F.slice("items", col("skipped") + 1, size("items")).alias("tail"),
        )
    )
    candidates = top_n_per_group(suffixes, ["tail"], ["owner"], limit + 1)
    return materialize(candidates.withColumn("length", size("tail")))


def _iter_length_thresholds(suffixes: DataFrame) -> Iterator[int]:
    """Yield minimum suffix lengths down to 1, each including several times as many suffixes."""
    cumulative_count = 0
    target_count = _TAILS_IN_FIRST_PASS
    # Safe to collect: the number of distinct lengths is bounded by the vocabulary size.
    counts = dict(suffixes.groupBy("length").count().collect())
    for length in sorted(counts, reverse=True):
        cumulative_count += counts[length]
        if target_count <= cumulative_count <= sum(counts.values()) / 3:
            yield length
            target_count = 4 * cumulative_count
    yield 1


def _assign_blocks(suffixes: DataFrame, floor: int) -> DataFrame:
    """Return (``owner``, ``block``) rows such that sets with overlap >= ``floor`` share a block.

    The blocking key is the first items the sets share. An oversized block is split on the next
    shared item as long as ``floor`` guarantees one and splitting lowers the estimated cost.
    """
    owner_count = col("count")
    pair_count = owner_count * (owner_count / 2)
    remaining_items = F.slice("tail", 2, size("tail")).alias("rest")
    candidates = suffixes.select("owner", array("item").alias("block"), remaining_items)
    finalized = []
    for depth in range(1, floor):
        # Only consider a split if comparing the pairs costs more than generating new candidates.
        split_cost = F.sum(size("rest") - (floor - depth) + 1) * _CANDIDATE_COST
        block_stats = candidates.groupBy("block").agg(
            count("*").alias("count"), split_cost.alias("making")
        )
        oversized_blocks = block_stats.filter(
            (owner_count > _SHARD_SIZE) & (col("making") < pair_count)
        )
        if oversized_blocks.isEmpty():
            break
        oversized_blocks = materialize(oversized_blocks)
        costs = (
            _split_candidates(
                semi_join(candidates, oversized_blocks, ["block"]), floor - depth
            )
            .groupBy("block")
            .count()
            .groupBy(F.slice("block", 1, depth).alias("block"))
            .agg(F.sum(pair_count + owner_count * _CANDIDATE_COST).alias("cost"))
        )
        blocks_to_split = materialize(
            oversized_blocks.join(costs, "block").filter(col("cost") < pair_count)
        )
        finalized.append(anti_join(candidates, blocks_to_split, ["block"]))
        candidates = _split_candidates(
            semi_join(candidates, blocks_to_split, ["block"]), floor - depth
        )
    return union_by_name([*finalized, candidates]).select(
        "owner", xxhash64("block").alias("block")
    )


def _split_candidates(candidates: DataFrame, remaining_overlap: int) -> DataFrame:
    """Extend the blocking key with each item from which ``remaining_overlap`` is still possible."""
    prefix = F.slice("rest", 1, size("rest") - remaining_overlap + 1)
    return candidates.select("*", posexplode(prefix).alias("skipped", "item")).select(
        "owner",
        array_append("block", col("item")).alias("block"),
        F.slice("rest", col("skipped") + 2, size("rest")).alias("rest"),
    )


def _find_pairs_by_bitmap(blocks: DataFrame, sets: DataFrame, floor: int) -> DataFrame:
    """Return owner pairs within each block whose bitmaps allow an overlap of at least ``floor``.

    Each differing bit implies an item that is in only one of the two sets. This prunes nearly
    all pairs during the join, before their item arrays are compared.
    """
    shard_counts = blocks.groupBy("block").agg(
        ceil(count("*") / _SHARD_SIZE).alias("shards")
    )
    oversized_blocks = materialize(shard_counts.filter("shards > 1"))
    home_shard = pmod(xxhash64("owner"), coalesce("shards", lit(1))).alias("home")
    bitmaps = sets.drop("items")
    word_cols = sets.drop("items", "owner", "size").columns
    sharded = (
        null_safe_join(blocks, oversized_blocks, ["block"])
        .select("*", home_shard)
        .join(bitmaps, "owner")
    )

    def build_join_side(prefix: str, shard: Column) -> DataFrame:
        # Non-nullable columns keep the generated code short.
        side_cols = [
            col(column).alias(f"{prefix}_{column}") for column in ("home", "owner")
        ]
        side_cols += [
            expr(f"coalesce({column}, 0L) AS {prefix}_{column}")
            for column in ("size", *word_cols)
        ]
        return sharded.select("block", shard.alias("shard"), *side_cols)

    # The join is compute-heavy despite its small input, so avoid broadcasting and coalescing.
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    home_side = build_join_side("a", col("home")).repartition(
        num_partitions, "block", "shard"
    )
    replicated_side = build_join_side("b", explode(sequence(lit(0), "home"))).hint(
        "merge"
    )
    hamming_distance = " + ".join(
        f"bit_count(a_{word} ^ b_{word})" for word in word_cols
    )
    return (
        home_side.join(replicated_side, ["block", "shard"])
        .filter(f"a_size + b_size - ({hamming_distance}) >= {2 * floor}")
        .filter("a_home < b_home OR a_owner < b_owner")
        .selectExpr(
            "least(a_owner, b_owner) AS first", "greatest(a_owner, b_owner) AS second"
        )
    )


def _compute_exact_overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Deduplicate the pairs and compute the exact overlap of each."""
    items = sets.select("owner", "items")
    overlap = size(array_intersect("first_items", "second_items")).cast("bigint")
    return (
        pairs.distinct()
        .join(items.toDF("first", "first_items"), "first")
        .join(items.toDF("second", "second_items"), "second")
        .select("first", "second", overlap.alias("overlap"))
    )
