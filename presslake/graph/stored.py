"""Read the stored graph, so that queries do not have to rebuild it from the source tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from presslake.graph.model import EDGE_TYPES, NODE_KEYS, NewsGraph
from presslake.sources.store import Store, Table

EDGES = "graph_edges"

_ARTICLE_EDGE_BY_LABEL = {
    "Author": "WROTE",
    "Source": "PUBLISHED_IN",
    "Category": "IN_CATEGORY",
}


def node_table(store: Store, label: str) -> Table:
    """Return the node table for a label."""
    return store.table(f"graph_{label.lower()}_nodes", key=[NODE_KEYS[label]])


def edge_table(store: Store) -> Table:
    """Return the edge table, sorted by type to enable data skipping when scanning one type."""
    return store.table(
        EDGES, key=["edge_type", "from_key", "to_key"], sort_by=["edge_type"]
    )


def open_graph(spark: SparkSession, data_dir: str) -> NewsGraph:
    """Open the stored graph in ``data_dir``, or derive one from its tables if none exists."""
    is_loaded = edge_table(Store(spark, data_dir)).exists
    return (StoredGraph if is_loaded else NewsGraph)(spark, data_dir)


def _stored_nodes_property(label: str) -> cached_property:
    return cached_property(lambda graph: node_table(graph.store, label).read())


class StoredGraph(NewsGraph):
    """A ``NewsGraph`` backed by the node and edge tables written by ``graph_load``."""

    categories = _stored_nodes_property("Category")
    sources = _stored_nodes_property("Source")
    tags = _stored_nodes_property("Tag")
    authors = _stored_nodes_property("Author")
    articles = _stored_nodes_property("Article")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = Store(spark, folder)

    @cached_property
    def works_for(self) -> DataFrame:
        return self.links("WORKS_FOR", "since", "role")

    @cached_property
    def has_tag(self) -> DataFrame:
        return self.links("HAS_TAG")

    @property
    def tag_links(self) -> DataFrame:
        return self.has_tag

    def articles_with(self, *labels: str) -> DataFrame:
        articles = self.articles
        for label in labels:
            articles = articles.join(
                self.links(_ARTICLE_EDGE_BY_LABEL[label]), "news_id"
            )
        return articles

    def edges(self) -> DataFrame:
        return edge_table(self.store).read()

    def links(self, edge_type: str, *properties: str) -> DataFrame:
        """Return the edges of one type, with endpoints aliased to their node key columns."""
        endpoints = [
            col(endpoint_col)
            .try_cast("bigint" if label == "Article" else "string")
            .alias(NODE_KEYS[label])
            for endpoint_col, label in zip(
                ("from_key", "to_key"), EDGE_TYPES[edge_type]
            )
        ]
        return (
            self.edges()
            .filter(col("edge_type") == edge_type)
            .select(*endpoints, *properties)
        )
