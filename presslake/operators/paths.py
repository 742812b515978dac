"""Count paths of bounded length in a labelled graph."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    col,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from presslake.operators.joins import union_by_name

LabelPairs = Collection[tuple[str, str]]

_EDGE_COLUMNS = ("edge_type", "from_label", "from_key", "to_label", "to_key")


def count_paths(
    edges: DataFrame,
    start_label: str,
    end_label: str,
    min_length: int,
    max_length: int,
    label_pairs: LabelPairs | None = None,
) -> DataFrame:
    """Return ``path_count`` between two labels by ``from_key``, ``to_key`` and ``path_length``.

    ``edges`` must contain distinct rows of ``edge_type``, ``from_label``, ``from_key``,
    ``to_label`` and ``to_key``. Paths are directed and never repeat an edge. Pass the connected
    labels as ``label_pairs`` to avoid scanning ``edges`` for them.

    Each hop keeps only edges from which ``end_label`` is reachable within ``max_length``. Paths
    with the same endpoints are aggregated into one row with a count. Visited edges are tracked
    only if they lie on a cycle in the label graph, since no other edge can repeat.
    """
    if not 1 <= min_length <= max_length:
        raise ValueError("path lengths must satisfy 1 <= min_length <= max_length")
    if label_pairs is None:
        label_pairs = edges.select("from_label", "to_label").distinct().collect()
    tracked_edges = array_compact(
        array(when(_is_on_cycle(label_pairs), struct(*_EDGE_COLUMNS)))
    )
    edges = edges.select(*_EDGE_COLUMNS, tracked_edges.alias("used"))

    counts, paths, frontier = [], None, {start_label}
    for length in range(1, max_length + 1):
        viable_labels = _find_labels_reaching(
            end_label, label_pairs, max_length - length
        )
        next_frontier = {
            dst for src, dst in label_pairs if src in frontier and dst in viable_labels
        }
        if counts and not next_frontier:
            break
        hop_edges = edges.filter(
            col("from_label").isin(*frontier) & col("to_label").isin(*next_frontier)
        )
        if length == 1:
            paths = hop_edges.withColumn("paths", lit(1))
        else:
            paths = _extend_paths(
                _aggregate_paths(paths) if length > 2 else paths, hop_edges
            )
        frontier = next_frontier
        if length >= min_length:
            counts.append(
                paths.filter(col("to_label") == end_label)
                .groupBy("from_key", "to_key", lit(length).alias("path_length"))
                .agg(F.sum("paths").alias("path_count"))
            )
    return union_by_name(counts)


def _aggregate_paths(paths: DataFrame) -> DataFrame:
    grouped = paths.groupBy(
        "from_key", "to_label", "to_key", sort_array("used").alias("used")
    )
    return grouped.agg(F.sum("paths").alias("paths"))


def _extend_paths(paths: DataFrame, hop_edges: DataFrame) -> DataFrame:
    partial_paths = paths.select(
        col("from_key").alias("origin"),
        col("to_label").alias("from_label"),
        col("to_key").alias("from_key"),
        col("used").alias("used_before"),
        "paths",
    )
    visited_edges = concat("used_before", "used").alias("used")
    return (
        partial_paths.join(hop_edges, ["from_label", "from_key"])
        .filter(~arrays_overlap("used_before", "used"))
        .select(
            col("origin").alias("from_key"),
            "to_label",
            "to_key",
            visited_edges,
            "paths",
        )
    )


def _find_labels_reaching(
    target_label: str, label_pairs: LabelPairs, max_hops: int
) -> set[str]:
    """Return the labels that can reach ``target_label`` within ``max_hops`` edges."""
    labels = {target_label}
    for _ in range(max_hops):
        labels |= {src for src, dst in label_pairs if dst in labels}
    return labels


def _is_on_cycle(label_pairs: LabelPairs) -> Column:
    on_cycle = lit(False)
    for src, dst in label_pairs:
        if dst in _find_labels_reaching(src, label_pairs, len(label_pairs)):
            on_cycle |= (col("from_label") == src) & (col("to_label") == dst)
    return on_cycle
