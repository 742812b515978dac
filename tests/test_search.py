"""Tests for search query parsing, pagination, the inverted index and stemmed relevance."""

import math

import pytest

from presslake import search
from presslake.plans.measure import get_physical_plan, get_file_scans
from presslake.search import relevance
from presslake.search.index import look_up_terms
from presslake.search.scoring import SearchQuery
from presslake.sources.store import Store
from tests.support.compare import assert_rows_equal
from tests.support.exports import write_exports


def test_parses_query_terms_phrases_and_exclusions():
    assert SearchQuery.from_text('AI-driven "New  York" -Politics "" -') == SearchQuery(
        terms=frozenset({"ai", "driven", "new", "york"}),
        phrases=("new  york",),
        excluded=frozenset({"politics"}),
    )


def test_tag_filter_applies_to_saved_searches(spark, tmp_path):
    documents = [
        {"doc_id": n, "title": "technology", "metadata": {"tags": [tag]}}
        for n, tag in enumerate("ab")
    ]
    data_dir = write_exports(tmp_path, article_docs=documents)
    assert_rows_equal(
        search.search_with_operators(spark, data_dir, tags=["b"]).select("doc_id"),
        [(1,)],
    )


def test_search_ignores_term_case_order_and_duplicates(spark, awkward_dir):
    expected = search.search_ranked_terms(
        spark, awkward_dir, "technology AI", limit=8
    ).collect()
    assert_rows_equal(
        search.search_ranked_terms(spark, awkward_dir, "ai, TECHNOLOGY ai", 8), expected
    )
    assert len(expected) == 8


@pytest.mark.parametrize("text", ["", ".*", "-technology"])
def test_query_without_terms_returns_no_results(spark, awkward_dir, text):
    assert search.search_with_operators(spark, awkward_dir, text).isEmpty()


def test_operators_combine_and_phrases_do_not_span_array_elements(spark, tmp_path):
    tags = [
        ["x", "wind power"],
        ["x", "wind", "power"],
        ["wind power"],
        ["x", "Wind Power oil"],
    ]
    rows = [
        {"doc_id": n, "metadata": {"tags": doc_tags}} for n, doc_tags in enumerate(tags)
    ]
    data_dir = write_exports(tmp_path, article_docs=rows)
    actual = search.search_with_operators(
        spark, data_dir, '"wind power" -oil', tags=["x"]
    )
    assert_rows_equal(actual.select("doc_id", "score"), [(0, 6)])


def test_saved_searches_use_single_scan_without_shuffle(spark, sample_dir):
    results = search.search_with_operators(spark, sample_dir)
    (scan,) = get_file_scans(results)
    assert "topics" not in scan.read_schema
    assert "Exchange" not in get_physical_plan(results)


def test_pagination_returns_each_hit_once_in_order(spark, awkward_dir):
    def fetch_page(page_number, page_size):
        filters = {"term": None, "category": "technology", "source": "Daily"}
        page_df = search.search_results_page(
            spark, awkward_dir, **filters, page=page_number, page_size=page_size
        )
        return page_df.orderBy("place").collect()

    all_hits = fetch_page(1, 1000)
    page_size = len(all_hits) - 1
    paged_hits = (
        fetch_page(1, page_size) + fetch_page(2, page_size) + fetch_page(3, page_size)
    )
    assert [row[:-1] for row in paged_hits] == [row[:-1] for row in all_hits]
    assert {(row.total_hits, row.total_pages) for row in paged_hits} == {
        (page_size + 1, 2)
    }
    with pytest.raises(ValueError, match="start at 1"):
        fetch_page(0, 10)


def test_term_lookup_prunes_other_buckets(spark, awkward_dir, empty_dir, out_dir):
    index = search.text_index_build(spark, awkward_dir, out_dir, buckets=5)
    postings = look_up_terms(Store(spark, out_dir), ["мяч"])
    assert "term_bucket" in get_file_scans(postings)[0].partition_filters
    assert_rows_equal(postings, index.filter("term = 'мяч'").collect())
    assert not postings.isEmpty()
    assert search.text_index_build(spark, empty_dir, out_dir).isEmpty()


@pytest.fixture
def runners(tmp_path):
    bodies = [
        "the running",
        "runs far and then runs again",
        "he ran",
        "the rung",
        "a run to a bar",
    ]
    rows = [{"doc_id": n, "body": body} for n, body in enumerate([*bodies, None])]
    return write_exports(tmp_path, article_docs=[*rows, {"doc_id": 9, "title": "Run"}])


def test_stemmed_relevance_matches_bm25_formula(spark, runners):
    def bm25_score(weighted_tf, length, avg_length):
        b = relevance.BM25_B
        normalized_tf = weighted_tf / (1 - b + b * length / avg_length)
        return round(
            math.log(8 / 4.5) * normalized_tf / (normalized_tf + relevance.BM25_K1), 6
        )

    actual = search.search_stemmed_relevance(spark, runners, "The RUNS")
    expected = [
        (1, 9, bm25_score(10, 1, 1)),
        (2, 0, bm25_score(1, 2, 3.4)),
        (3, 1, bm25_score(2, 6, 3.4)),
        (4, 4, bm25_score(1, 5, 3.4)),
    ]
    assert_rows_equal(actual.select("place", "doc_id", "score"), expected)


def test_query_with_only_stop_words_returns_no_results(spark, runners):
    assert search.search_stemmed_relevance(spark, runners, "the and a").isEmpty()


def test_stemmed_search_matches_exact_search_on_word_forms(spark, data_dir):
    stemmed = search.search_stemmed_relevance(spark, data_dir, "technologies").select(
        "doc_id"
    )
    exact = search.search_with_operators(spark, data_dir, "technology technologies")
    assert_rows_equal(stemmed, exact.select("doc_id").collect())
