"""Root finding by pointer jumping, and connected components built on it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, greatest, least, lit

from presslake.functions.columns import fill_null
from presslake.operators.joins import salted_join, find_skewed_keys, union_by_name
from presslake.sources.scratch import materialize


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for each row of ``node`` and ``parent``.

    A node has at most one parent, and a node without a parent is a root. Nodes that are in a
    cycle or lead into one are omitted. Each iteration replaces a node's ancestor pointer with
    that ancestor's pointer (pointer jumping), so a chain of length n takes about log2(n)
    iterations. Only unresolved nodes are updated, with a salted join to handle skewed ancestors.
    If an iteration resolves no nodes, only cycles remain.
    """
    pointers = materialize(
        parent_links.select(
            "node",
            col("parent").alias("ancestor"),
            lit(1).cast("bigint").alias("depth"),
            lit(False).alias("finished"),
        )
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        unresolved_df = pointers.filter(~col("finished"))
        ancestor_pointers = union_by_name([unresolved_df, *resolved_dfs]).toDF(
            "ancestor", "next", "further", "ends"
        )
        pointers = materialize(_jump_pointers(unresolved_df, ancestor_pointers))
        resolved_dfs.append(pointers.filter("finished"))
        any_resolved, all_resolved = pointers.agg(
            bool_or("finished"), bool_and("finished")
        ).first()
        if all_resolved or not any_resolved:
            return union_by_name(resolved_dfs).select(
                "node", col("ancestor").alias("root"), "depth"
            )


def _jump_pointers(pointers: DataFrame, ancestor_pointers: DataFrame) -> DataFrame:
    return salted_join(pointers, ancestor_pointers, ["ancestor"]).select(
        "node",
        coalesce("next", "ancestor").alias("ancestor"),
        (col("depth") + fill_null("further", 0)).alias("depth"),
        fill_null("ends", True).alias("finished"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, its smallest connected node, for a two-column edge list.

    The smallest node of each component is omitted. Each iteration links every node to its
    smallest neighbour and contracts the resulting trees to their roots. Two iterations at least
    halve the number of nodes that still have an edge, and the edge count never grows.
    """
    remaining_edges = _to_undirected_edges(edges)
    mappings = [remaining_edges.limit(0).toDF("node", "component")]
    while not remaining_edges.isEmpty():
        parent_links = remaining_edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        mapping = find_roots(parent_links).select(
            "node", col("root").alias("component")
        )
        mappings.append(mapping)
        remaining_edges = _to_undirected_edges(
            _relabel_nodes(remaining_edges, ["high", "low"], mapping)
        )
    components = mappings.pop()
    for previous_mapping in reversed(mappings[1:]):
        relabeled_df = _relabel_nodes(previous_mapping, ["component"], components)
        components = materialize(relabeled_df.unionByName(components))
    return components


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = edges.columns
    canonical_edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    return materialize(canonical_edges.filter(col("high") != col("low")).distinct())


def _relabel_nodes(df: DataFrame, columns: list[str], mapping: DataFrame) -> DataFrame:
    """Replace each node in ``columns`` with the node it was merged into, if any."""
    result = df
    for column in columns:
        lookup_df = mapping.toDF(column, "_merged_into")
        joined_df = salted_join(
            result, lookup_df, [column], crowded=find_skewed_keys(df, [column])
        )
        result = joined_df.withColumn(column, coalesce("_merged_into", column)).select(
            *df.columns
        )
    return result
