"""Search query parsing and document scoring.

Each whole-word occurrence of a query term adds its field's weight to the document's score.
Scores are computed per row, so any number of queries can run in one scan without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    col,
    concat,
    exists,
    explode_outer,
    inline,
    lit,
    lower,
    map_from_arrays,
    struct,
    when,
)

from presslake.functions.columns import fill_null
from presslake.functions.text import count_occurrences, split_words

# Field weights for site search (including its index) and for editorial search.
SITE_WEIGHTS = {"title": 10, "body": 5, "excerpt": 3, "tags": 2}
EDITORIAL_WEIGHTS = {"title": 10, "keywords": 5, "tags": 3, "body": 1}

_LIST_FIELDS = {"tags": "metadata.tags", "keywords": "seo.keywords"}
_QUOTED_PHRASE_PATTERN = re.compile(r'"([^"]*)"')
_EXCLUDED_TERM_PATTERN = re.compile(r"(?<!\S)-\S+")


@dataclass(frozen=True)
class SearchQuery:
    """A query matching any of ``terms``, all of ``phrases`` and none of ``excluded``.

    If ``tags`` is set, a document must also have at least one of them (exact match).
    """

    terms: frozenset[str]
    phrases: tuple[str, ...] = ()
    excluded: frozenset[str] = frozenset()
    tags: tuple[str, ...] = ()

    @classmethod
    def from_text(cls, text: str, tags: Collection[str] = ()) -> SearchQuery:
        """Parse a query string into terms, "quoted phrases" and -excluded terms.

        Words inside phrases also contribute to the score.
        """
        phrases = [phrase for phrase in _QUOTED_PHRASE_PATTERN.findall(text) if phrase]
        unquoted = _QUOTED_PHRASE_PATTERN.sub(" ", text)
        return cls(
            terms=frozenset(
                split_words(
                    " ".join([_EXCLUDED_TERM_PATTERN.sub(" ", unquoted), *phrases])
                )
            ),
            phrases=tuple(phrase.lower() for phrase in phrases),
            excluded=frozenset(
                split_words(" ".join(_EXCLUDED_TERM_PATTERN.findall(unquoted)))
            ),
            tags=tuple(tags),
        )

    def score(self, weights: Mapping[str, int]) -> Column:
        """Return a document's score over the weighted fields, or 0 if it does not match."""
        conditions = [_contains_phrase(weights, phrase) for phrase in self.phrases]
        if self.tags:
            conditions.append(
                arrays_overlap(_LIST_FIELDS["tags"], lit(list(self.tags)))
            )
        if self.excluded:
            conditions.append(_weighted_term_score(self.excluded, weights) == 0)
        term_score = _weighted_term_score(self.terms, weights)
        return when(reduce(and_, conditions, term_score > 0), term_score).otherwise(0)


def find_search_hits(
    documents: DataFrame, queries: Mapping[str, SearchQuery], weights: Mapping[str, int]
) -> DataFrame:
    """Return one row per document and matching query, with ``search_name`` and ``score``."""
    scores = map_from_arrays(
        lit(list(queries)), array(*[query.score(weights) for query in queries.values()])
    )
    # explode_outer prevents predicate pushdown, which would score each document twice.
    return (
        documents.withColumn("scores", scores)
        .select(
            *documents.columns, explode_outer("scores").alias("search_name", "score")
        )
        .filter(col("score") > 0)
    )


def extract_field_texts(documents: DataFrame, weights: Mapping[str, int]) -> DataFrame:
    """Return one row per ``doc_id`` and ``field``, with the field's ``weight`` and ``text``."""
    fields = [
        struct(
            lit(field).alias("field"),
            lit(weight).alias("weight"),
            _field_text(field).alias("text"),
        )
        for field, weight in weights.items()
    ]
    return documents.select("doc_id", inline(array(*fields)))


def _weighted_term_score(terms: Collection[str], weights: Mapping[str, int]) -> Column:
    return sum(
        count_occurrences(_field_text(field), terms).cast("bigint") * weight
        for field, weight in weights.items()
    )


def _field_text(field: str) -> Column:
    """Return a searchable field as a string, joining array elements with spaces."""
    return array_join(_LIST_FIELDS[field], " ") if field in _LIST_FIELDS else col(field)


def _contains_phrase(fields: Collection[str], phrase: str) -> Column:
    """Check whether any single field or array element contains the lowercase ``phrase``."""
    text_arrays = [
        fill_null(_LIST_FIELDS[field], []) if field in _LIST_FIELDS else array(field)
        for field in fields
    ]
    return exists(concat(*text_arrays), lambda text: lower(text).contains(phrase))
