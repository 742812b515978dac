"""Load the graph into node and edge tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from presslake.graph.model import NODE_KEYS, NewsGraph
from presslake.graph.stored import edge_table, node_table, open_graph
from presslake.operators.joins import union_by_name, semi_join, anti_join
from presslake.sources.scratch import materialize
from presslake.sources.store import Change, Store, Table

GRAPH_COUNTS = "graph_census"

# The property used as the display caption for each node label.
_CAPTION_COLUMNS = {
    "Category": "description",
    "Source": "country",
    "Tag": "color",
    "Author": "author_name",
    "Article": "title",
}

# Edge types limited to one per node, mapped to that node's label and endpoint column.
_TO_ONE_EDGES = {
    "WORKS_FOR": ("Author", "from_key"),
    "WROTE": ("Article", "to_key"),
    "PUBLISHED_IN": ("Article", "from_key"),
    "IN_CATEGORY": ("Article", "from_key"),
}


def graph_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all nodes and edges into the stored graph by key and return its contents.

    The load is idempotent and first validates that node keys are unique. It stores node counts
    per label, edge counts per type, and both totals. If an author's employer or an article's
    author, source or category has changed, the new edge replaces the old one.
    """
    store = Store(spark, out_dir)
    graph = NewsGraph(spark, data_dir)
    edges = edge_table(store)
    _require_unique_keys(graph.nodes())
    store.commit(
        *[
            _merge(node_table(store, label), nodes)
            for label, nodes in graph.nodes().items()
        ],
        _merge_edges(edges, graph),
    )
    elements = union_graph_elements(
        {label: node_table(store, label).read() for label in NODE_KEYS}, edges.read()
    )
    store.table(GRAPH_COUNTS).rebuild(count_graph_elements(elements))
    return elements


def graph_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return node counts per label, edge counts per type, and both totals."""
    graph = open_graph(spark, data_dir)
    return count_graph_elements(union_graph_elements(graph.nodes(), graph.edges()))


def union_graph_elements(nodes: Mapping[str, DataFrame], edges: DataFrame) -> DataFrame:
    """Union nodes and edges into one DataFrame. Node rows have a caption and a null ``to_key``."""
    edge_elements = edges.select(
        col("edge_type").alias("element"), "from_key", "to_key"
    )
    return union_by_name([edge_elements, _union_nodes(nodes)])


def count_graph_elements(elements: DataFrame) -> DataFrame:
    """Count graph elements by ``kind`` and ``element``. A null element marks the kind's total."""
    kind = when(isnull("to_key"), "node").otherwise("edge").alias("kind")
    return (
        elements.groupBy(kind, "element")
        .count()
        .groupingSets([("kind", "element"), ("kind",)], "kind", "element")
        .agg(F.sum("count").alias("element_count"))
    )


def _merge(table: Table, df: DataFrame) -> Change:
    """Build an upsert containing only new or changed rows."""
    return table.upsert(df.exceptAll(table.read()) if table.exists else df)


def _merge_edges(table: Table, graph: NewsGraph) -> Change:
    """Build an upsert like ``_merge`` that also deletes the loaded nodes' stale to-one edges."""
    if not table.exists:
        return table.replace(graph.edges())
    existing = table.read()
    incoming = materialize(graph.edges())
    delete_candidates = union_by_name(
        semi_join(
            existing.filter(col("edge_type") == edge_type),
            graph.nodes()[label].select(
                col(NODE_KEYS[label]).cast("string").alias(endpoint_col)
            ),
            [endpoint_col],
        )
        for edge_type, (label, endpoint_col) in _TO_ONE_EDGES.items()
    )
    stale = materialize(anti_join(delete_candidates, incoming, table.key))
    return table.upsert(incoming.exceptAll(existing), deleted=stale)


def _union_nodes(nodes: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(
            lit(label).alias("element"),
            col(NODE_KEYS[label]).cast("string").alias("from_key"),
            col(_CAPTION_COLUMNS[label]).alias("caption"),
        )
        for label, df in nodes.items()
    )


def _require_unique_keys(nodes: Mapping[str, DataFrame]) -> None:
    key_counts = _union_nodes(nodes).groupBy("element", "from_key").count()
    if duplicate := key_counts.filter(col("count") > 1).first():
        raise ValueError(
            f"there is more than one {duplicate.element} {duplicate.from_key!r}"
        )
