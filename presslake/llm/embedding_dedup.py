"""Near-duplicate vector detection using learned binary codes and exact cosine verification.

1. Deduplicate identical vectors within each label, keeping their count.
2. Index each distinct code in every hash table, and probe its own bucket and the buckets reached
   by clearing one bit. This shuffles only codes, and finds which have candidates in which tiles.
3. Join the vectors for those codes to those tiles and compute their cosine similarities.

A pair of codes is counted only in the first table where it collides, so each task can count the
links it finds and the full edge list is never materialized.
"""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    exists,
    forall,
    isnotnull,
    posexplode,
    struct,
    when,
    xxhash64,
)

from presslake.functions.columns import fill_null
from presslake.llm.corpus import bounded_sample, row_key
from presslake.llm.itq import Quantiser, fit_quantiser, l2_normalize
from presslake.llm.tasks import Batches, map_batches
from presslake.llm.tiles import (
    TILE_SIDE,
    iter_candidate_pairs,
    build_spanning_links,
    build_tiles,
)
from presslake.operators.forest import connected_components
from presslake.operators.joins import salted_join
from presslake.sources.scratch import materialize

_NODE_SCHEMA = "struct<id: bigint, tag: bigint>"
_SIDES = ("indexed", "probing")
_ROWS_PER_BATCH = 10_000


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.995,
    sample_size: int = 10_000,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Cluster near-duplicate vectors, given rows of ``vec_id``, ``embedding`` and ``label``.

    Vectors with the same label are linked if their double-precision cosine similarity is at least
    ``min_cosine``. The codes are fitted on at most ``sample_size`` vectors and tuned to achieve
    ``recall`` for pairs at that threshold, and higher for closer pairs. All rows are indexed.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.
    ``component_id`` is the smallest id in the connected component, and that vector is kept.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are never linked.
    Duplicate rows count as separate vectors and link to each other. Other columns are ignored,
    and empty input gives empty output.
    """
    vector = col("embedding")
    is_valid = is_linkable()
    content_hash = array(xxhash64("label", vector), xxhash64(vector, "label"))
    key = row_key("vec_id", "label", "embedding")
    distinct_df = materialize(
        embeddings.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
        .select(
            key.alias("node"),
            content_hash.alias("content"),
            "label",
            "copies",
            "embedding",
        )
    )
    links = materialize(
        _find_links(distinct_df, min_cosine, recall, sample_size, tile_side)
    )
    components = connected_components(links.select("node", "linked"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    assignments = (
        distinct_df.join(degrees, "node", "left")
        .join(components, "node", "left")
        .select(
            "content",
            (fill_null("n_links", 0) + col("copies") - 1).alias("n_links"),
            coalesce("component.id", "node.id").alias("component_id"),
        )
    )
    rows = materialize(
        embeddings.select("vec_id", when(is_valid, content_hash).alias("content"))
    )
    component = coalesce("component_id", "vec_id")
    return salted_join(rows, assignments, ["content"]).select(
        "vec_id",
        fill_null("n_links", 0).alias("n_links"),
        component.alias("component_id"),
        equal_null("vec_id", component).alias("kept"),
    )


def is_linkable() -> Column:
    """Check whether a row has an id, a label and a finite, nonzero vector."""
    return (
        isnotnull("vec_id")
        & isnotnull("label")
        & forall(
            "embedding", lambda x: fill_null(F.abs(x) <= sys.float_info.max, False)
        )
        & exists("embedding", lambda x: x != 0)
    )


def _find_links(
    distinct_df: DataFrame,
    min_cosine: float,
    recall: float,
    sample_size: int,
    tile_side: int,
) -> DataFrame:
    """Return edges (``node``, ``linked``), with partial ``n_links`` counts on the self-loops."""
    schema = f"node {_NODE_SCHEMA}, linked {_NODE_SCHEMA}, n_links bigint"
    sample = (
        bounded_sample(distinct_df, sample_size, "node").select("embedding").toArrow()
    )
    if not sample.num_rows:
        return distinct_df.sparkSession.createDataFrame([], schema)
    vectors = sample["embedding"].combine_chunks()
    modal_dim = np.bincount(vectors.value_lengths()).argmax()
    quantiser = fit_quantiser(
        _to_fixed_dimension(vectors, modal_dim), distinct_df.count(), min_cosine, recall
    )

    items = distinct_df.drop("content")
    encoded = materialize(
        map_batches(
            items,
            partial(_encode, quantiser),
            f"{items.schema.toDDL()}, code array<int>",
        )
    )
    tiles = build_tiles(
        _build_hash_table_entries(
            encoded.select("label", "code").distinct(), quantiser
        ),
        tile_side,
    )
    candidates = map_batches(
        tiles,
        partial(_filter_candidates, quantiser.max_distance),
        f"{tiles.select('tile').schema.toDDL()}, is_probe boolean, code array<int>",
    )
    candidate_tiles = candidates.select("*", "tile.bucket.label")
    entries = salted_join(encoded, candidate_tiles, ["label", "code"], "inner").select(
        col("tile").alias("bucket"),
        "is_probe",
        struct("node", "copies", "code", "embedding").alias("item"),
    )
    rerank = partial(_rerank, quantiser.max_distance, min_cosine)
    return map_batches(build_tiles(materialize(entries), tile_side), rerank, schema)


def _build_hash_table_entries(codes: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Build the index and probe entries for each code in every hash table.

    When two substrings differ by one bit, the one with that bit set probes for the other.
    """
    substrings = codes.select("*", posexplode("code").alias("table", "substring"))
    substring = col("substring")
    neighbours = [substring.bitwiseAND(~(1 << bit)) for bit in range(quantiser.width)]
    buckets = concat(array(substring), array_distinct(array(substring, *neighbours)))
    return substrings.select("*", posexplode(buckets).alias("place", "value")).select(
        struct("label", "table", "value").alias("bucket"),
        (col("place") > 0).alias("is_probe"),
        col("code").alias("item"),
    )


def _to_fixed_dimension(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack L2-normalized vectors into a matrix, zero-padding or wrapping each to fit ``dim``."""
    matrix = np.zeros((len(vectors), dim))
    for rows, values in _group_by_dimension(vectors).values():
        padded = np.pad(values, ((0, 0), (0, -values.shape[1] % dim)))
        matrix[rows] = padded.reshape(len(rows), -1, dim).sum(axis=1)
    return matrix


def _group_by_dimension(
    vectors: pa.ListArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    dims = vectors.value_lengths().to_numpy()
    groups = {dim: np.flatnonzero(dims == dim) for dim in set(dims.tolist())}
    return {
        dim: (rows, l2_normalize(_to_matrix(vectors.take(rows))))
        for dim, rows in groups.items()
    }


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _encode(quantiser: Quantiser, batches: Batches) -> Batches:
    for batch in batches:
        codes = quantiser.codes(
            _to_fixed_dimension(batch["embedding"], len(quantiser.centre))
        )
        offsets = np.arange(0, codes.size + 1, codes.shape[1])
        yield batch.append_column(
            "code", pa.ListArray.from_arrays(offsets, codes.ravel())
        )


def _is_first_candidate_match(
    left: np.ndarray, right: np.ndarray, table: np.ndarray, max_distance: int
) -> np.ndarray:
    """Check that colliding codes are within ``max_distance`` and first collide in ``table``."""
    distances = np.bitwise_count(left ^ right)
    return (distances.sum(axis=-1) <= max_distance) & (
        (distances <= 1).argmax(axis=-1) == table
    )


def _filter_candidates(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        sides = [batch[side].flatten() for side in _SIDES]
        tile_indices = [
            batch[side].value_parent_indices().to_numpy() for side in _SIDES
        ]
        tables = (
            batch["tile"].field("bucket").field("table").to_numpy()[tile_indices[0]]
        )
        indexed, probing = map(_to_matrix, sides)
        has_candidate = [np.zeros(len(side), bool) for side in sides]
        for left, right in iter_candidate_pairs(batch):
            is_match = _is_first_candidate_match(
                indexed[left], probing[right], tables[left], max_distance
            )
            has_candidate[0][left[is_match]] = has_candidate[1][right[is_match]] = True
        for is_probe, rows in enumerate(map(np.flatnonzero, has_candidate)):
            yield pa.record_batch(
                {
                    "tile": batch["tile"].take(tile_indices[is_probe][rows]),
                    "is_probe": np.full(len(rows), bool(is_probe)),
                    "code": sides[is_probe].take(rows),
                }
            )


def _rerank(max_distance: int, min_cosine: float, batches: Batches) -> Batches:
    for batch in batches:
        tables = (
            batch["tile"].field("bucket").field("bucket").field("table").to_pylist()
        )
        buffer, n_rows = [], 0
        for table, indexed, probing in zip(tables, batch["indexed"], batch["probing"]):
            pairs = _find_tile_links(
                indexed.values, probing.values, table, max_distance, min_cosine
            )
            buffer += _summarize_links(indexed.values, probing.values, *pairs)
            n_rows += len(buffer[-1])
            if n_rows >= _ROWS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)


def _find_tile_links(
    indexed: pa.StructArray,
    probing: pa.StructArray,
    table: int,
    max_distance: int,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``indexed`` and ``probing`` positions of the links counted in this tile."""
    is_similar = np.zeros((len(indexed), len(probing)), bool)
    indexed_by_dim, probing_by_dim = (
        _group_by_dimension(side.field("embedding")) for side in (indexed, probing)
    )
    for dim in indexed_by_dim.keys() & probing_by_dim.keys():
        (rows, left), (columns, right) = indexed_by_dim[dim], probing_by_dim[dim]
        is_similar[np.ix_(rows, columns)] = left @ right.T >= min_cosine
    codes = (
        _to_matrix(indexed.field("code"))[:, None],
        _to_matrix(probing.field("code"))[None],
    )
    (id_a, tag_a), (id_b, tag_b) = (
        (part.to_numpy() for part in side.field("node").flatten())
        for side in (indexed, probing)
    )
    # Vectors in the same bucket probe each other, so keep one direction to avoid double counting.
    ascending = (id_a[:, None] < id_b) | (
        (id_a[:, None] == id_b) & (tag_a[:, None] < tag_b)
    )
    dedup_mask = ascending | (codes[0][..., table] != codes[1][..., table])
    return np.nonzero(
        is_similar & dedup_mask & _is_first_candidate_match(*codes, table, max_distance)
    )


def _summarize_links(
    indexed: pa.StructArray,
    probing: pa.StructArray,
    left: np.ndarray,
    right: np.ndarray,
) -> list[pa.RecordBatch]:
    """Summarize a tile's links as a spanning forest and a count of linked vectors per node."""
    items = pa.concat_arrays([indexed, probing])
    right = right + len(indexed)
    nodes = items.field("node")
    copies = items.field("copies").to_numpy()
    degrees = np.bincount(
        np.append(left, right), copies[np.append(right, left)]
    ).astype(np.int64)
    linked = nodes.take(np.flatnonzero(degrees))
    forest = build_spanning_links(nodes, left, right)
    return [
        forest.append_column("n_links", pa.array(np.zeros(len(forest), np.int64))),
        pa.record_batch(
            {"node": linked, "linked": linked, "n_links": degrees[degrees > 0]}
        ),
    ]
