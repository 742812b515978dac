"""Weighted full-text search over the documents."""

from presslake.search.index import indexed_search, text_index_build
from presslake.search.relevance import search_stemmed_relevance
from presslake.search.results import (
    search_category_summary,
    search_ranked_terms,
    search_results_page,
    search_with_operators,
)

__all__ = [
    "indexed_search",
    "search_category_summary",
    "search_ranked_terms",
    "search_results_page",
    "search_stemmed_relevance",
    "search_with_operators",
    "text_index_build",
]
