"""Property graph model of the site, derived from the relational tables.

Nodes are identified by natural keys: an author by email, a tag, category or source by name, an
article by id. Rows that share a key are deduplicated to the row with the highest id, and all
their ids resolve to that node. Edges are unique and require both endpoints to exist. All
DataFrames are lazy, so a query computes only the nodes and edges that it uses.
"""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, lit

from presslake.functions.text import full_name
from presslake.operators.joins import union_by_name
from presslake.operators.top import first_per_group
from presslake.sources.tables import read_table


class EdgeType(NamedTuple):
    from_label: str
    to_label: str


class _NodeSource(NamedTuple):
    table: str
    id_column: str


# The key column of each node label, and the labels that each edge type connects.
NODE_KEYS = {
    "Category": "category_name",
    "Source": "source_name",
    "Tag": "tag_name",
    "Author": "author_email",
    "Article": "news_id",
}
EDGE_TYPES = {
    "WORKS_FOR": EdgeType("Author", "Source"),
    "WROTE": EdgeType("Author", "Article"),
    "PUBLISHED_IN": EdgeType("Article", "Source"),
    "IN_CATEGORY": EdgeType("Article", "Category"),
    "HAS_TAG": EdgeType("Article", "Tag"),
}

_ARTICLE_PROPERTIES = (
    "news_id",
    "title",
    "publish_date",
    "views_count",
    "likes_count",
    "shares_count",
)
_NODE_SOURCES = {
    "Category": _NodeSource("categories", "category_id"),
    "Source": _NodeSource("sources", "source_id"),
    "Tag": _NodeSource("tags", "tag_id"),
    "Author": _NodeSource("authors", "author_id"),
}


class NewsGraph:
    """A graph with one DataFrame per node label and edge type. Edges reference nodes by key."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir

    @cached_property
    def categories(self) -> DataFrame:
        return self._newest_rows("Category").select(
            "category_name", "description", "featured"
        )

    @cached_property
    def sources(self) -> DataFrame:
        return self._newest_rows("Source").drop("source_id", "created_at")

    @cached_property
    def tags(self) -> DataFrame:
        return self._newest_rows("Tag").select("tag_name", "color")

    @cached_property
    def authors(self) -> DataFrame:
        return self._newest_rows("Author").select(
            "author_email", full_name().alias("author_name"), "rating", "country"
        )

    @cached_property
    def articles(self) -> DataFrame:
        return self._table("news").select(*_ARTICLE_PROPERTIES)

    @cached_property
    def works_for(self) -> DataFrame:
        employment = self._newest_rows("Author").join(self._rows("Source"), "source_id")
        return employment.select(
            "author_email",
            "source_name",
            col("since_year").alias("since"),
            col("staff_role").alias("role"),
        )

    @cached_property
    def has_tag(self) -> DataFrame:
        return self.tag_links.join(self.articles, "news_id", "left_semi").distinct()

    @cached_property
    def tag_links(self) -> DataFrame:
        """Pairs of ``news_id`` and ``tag_name``, including duplicates and unknown article ids."""
        links = self._table("news_tags").join(self._table("tags"), "tag_id")
        return links.select("news_id", "tag_name")

    def articles_with(self, *labels: str) -> DataFrame:
        """Return the articles linked to a node of every given label, with those nodes' keys.

        Labels can be Author, Source or Category. An article has at most one of each, so these
        edges are traversed without a join on the article id.
        """
        news = self._table("news")
        for label in labels:
            id_column = _NODE_SOURCES[label].id_column
            news = news.join(
                self._rows(label).select(id_column, NODE_KEYS[label]), id_column
            )
        return news.select(
            *_ARTICLE_PROPERTIES, *[NODE_KEYS[label] for label in labels]
        )

    def nodes(self) -> dict[str, DataFrame]:
        """Return the nodes and their properties, keyed by label."""
        return {
            "Category": self.categories,
            "Source": self.sources,
            "Tag": self.tags,
            "Author": self.authors,
            "Article": self.articles,
        }

    def edges(self) -> DataFrame:
        """Return all edges with their type, properties and each endpoint's label and string key."""
        edges_by_type = {
            "WORKS_FOR": self.works_for,
            "WROTE": self.articles_with("Author").select(
                "author_email", "news_id", col("publish_date").alias("published_at")
            ),
            "PUBLISHED_IN": self.articles_with("Source").select(
                "news_id", "source_name"
            ),
            "IN_CATEGORY": self.articles_with("Category").select(
                "news_id", "category_name"
            ),
            "HAS_TAG": self.has_tag,
        }
        return union_by_name(
            _normalize_edges(name, edges) for name, edges in edges_by_type.items()
        )

    def _rows(self, label: str) -> DataFrame:
        """Return the source table rows for a label, excluding those with a null node key."""
        df = self._table(_NODE_SOURCES[label].table).withColumnRenamed(
            "email", "author_email"
        )
        return df.filter(isnotnull(NODE_KEYS[label]))

    def _newest_rows(self, label: str) -> DataFrame:
        sort_order = [desc(_NODE_SOURCES[label].id_column)]
        return first_per_group(self._rows(label), [NODE_KEYS[label]], sort_order)

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)


def _normalize_edges(edge_type: str, edges: DataFrame) -> DataFrame:
    from_label, to_label = EDGE_TYPES[edge_type]
    from_key = NODE_KEYS[from_label]
    to_key = NODE_KEYS[to_label]
    return edges.select(
        lit(edge_type).alias("edge_type"),
        lit(from_label).alias("from_label"),
        col(from_key).cast("string").alias("from_key"),
        lit(to_label).alias("to_label"),
        col(to_key).cast("string").alias("to_key"),
        *[name for name in edges.columns if name not in (from_key, to_key)],
    )
