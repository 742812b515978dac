"""The property graph of authors, articles, tags, categories and sources."""

from presslake.graph.crosscheck import stored_graph_crosscheck
from presslake.graph.load import graph_census, graph_load
from presslake.graph.lookups import (
    graph_article_cards,
    graph_article_counts,
    graph_busiest_authors,
    graph_latest_articles,
    graph_pattern_lookups,
    source_staff_ratings,
    top_sources_of_rated_authors,
)
from presslake.graph.tag_colors import import_tag_colors
from presslake.graph.tags import (
    author_pairs_by_common_tags,
    author_tag_paths,
    authors_linked_by_tag,
    top_tag_article_lists,
)

__all__ = [
    "author_pairs_by_common_tags",
    "author_tag_paths",
    "authors_linked_by_tag",
    "graph_article_cards",
    "graph_article_counts",
    "graph_busiest_authors",
    "graph_census",
    "graph_latest_articles",
    "graph_load",
    "graph_pattern_lookups",
    "import_tag_colors",
    "source_staff_ratings",
    "stored_graph_crosscheck",
    "top_sources_of_rated_authors",
    "top_tag_article_lists",
]
