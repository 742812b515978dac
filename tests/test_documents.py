"""Tests for document collection jobs, including parity with sequential replays and idempotency."""

import hashlib
import json
import struct
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from presslake import documents
from presslake.documents import (
    authors,
    backfills,
    bulk_write,
    duplicates,
    facets,
    health,
    intake,
)
from presslake.documents.collection import COLLECTION
from presslake.documents.maintenance import MAINTENANCE_LOG
from presslake.operators import counters
from presslake.plans.measure import get_physical_plan, get_file_scans
from presslake.sources.exports import read_export
from tests.support import replay
from tests.support.compare import assert_rows_equal
from tests.support.exports import AS_OF, read_export_rows, write_exports
from tests.support.faults import stopped


def make_inserts(*requests, first_id=1):
    return [
        {
            "write_id": n,
            "doc_id": n,
            "op": "insert",
            "request": json.dumps(r),
            "received_at": AS_OF,
        }
        for n, r in enumerate(requests, first_id)
    ]


def test_bulk_write_matches_sequential_replay(spark, data_dir, out_dir, stored):
    expected, expected_counts = replay.replay_bulk_write(data_dir)
    assert_rows_equal(documents.article_bulk_write(spark, data_dir, out_dir), expected)
    actual_counts = stored(bulk_write.WRITE_COUNTS).first().asDict()
    assert Counter(actual_counts) == expected_counts
    assert stored(bulk_write.FAILED_WRITES).count() == expected_counts["failed"]


def test_bulk_write_isolates_overflows_and_excludes_noop_upserts_from_modified_count(
    spark, tmp_path, out_dir, stored, monkeypatch
):
    monkeypatch.setattr(counters, "_STEPS_PER_PASS", 3)
    max_long = 2**63 - 1
    operations = [
        (1, "increment", {"views": views, "likes": 1})
        for views in (max_long, 1, -9, max_long, 4, 3)
    ]
    operations += [(2, "upsert", {"title": title}) for title in ("same", "new", "new")]
    operations += [
        (2, "replace", {"metrics": {"likes": -max_long}}),
        (2, "increment", {"likes": -2}),
    ]
    operations += [(2, "increment", {"likes": max_long})] * 2
    writes = [
        {
            "write_id": write_id,
            "doc_id": doc_id,
            "op": op,
            "request": json.dumps(request),
        }
        for write_id, (doc_id, op, request) in enumerate(operations)
    ]
    collection = [
        {"doc_id": 1, "metrics": {"views": 5}},
        {"doc_id": 2, "title": "same"},
    ]
    data_dir = write_exports(tmp_path, article_docs=collection, doc_writes=writes)
    result_df = documents.article_bulk_write(spark, data_dir, out_dir)
    assert_rows_equal(
        result_df, [(1, None, None, max_long, 4), (2, None, None, None, max_long)]
    )
    failed_df = stored(bulk_write.FAILED_WRITES).select("write_id", "error")
    assert_rows_equal(
        failed_df, [(write_id, "counter_overflow") for write_id in (0, 4, 10)]
    )
    assert_rows_equal(
        stored(bulk_write.WRITE_COUNTS).select("matched", "modified"), [(10, 8)]
    )


def test_distinct_mass_updates_to_same_category_each_apply_once(
    spark, tmp_path, out_dir
):
    document = {"doc_id": 1, "category": "technology", "metadata": {"is_active": True}}
    data_dir = write_exports(tmp_path, article_docs=[document])
    for added_views in (10, 500, 500):
        result_df = documents.category_mass_update(
            spark, data_dir, out_dir, added_views=added_views
        )
    assert result_df.first().views == 510


def test_health_checks_fail_without_input(spark, tmp_path):
    assert (
        documents.store_health_scorecard(spark, str(tmp_path))
        .filter("passed")
        .isEmpty()
    )


def test_label_append_matches_sequential_replay(spark, data_dir):
    assert_rows_equal(
        documents.article_label_append(spark, data_dir),
        replay.replay_label_append(data_dir),
    )


def test_comment_edits_match_sequential_replay(spark, data_dir):
    assert_rows_equal(
        documents.embedded_comment_edits(spark, data_dir),
        replay.replay_comment_edits(data_dir),
    )


def short_hash(text):
    hash_code = 0
    for (code_unit,) in struct.iter_unpack(">H", text.encode("utf-16-be")):
        hash_code = (hash_code * 31 + code_unit) % 2**32
    return np.base_repr(min(hash_code, 2**32 - hash_code), 36).lower()


def test_hash_backfill_matches_python_reference(spark, data_dir, out_dir, stored):
    expected = []
    for document in read_export_rows(data_dir, "article_docs"):
        title = document["title"]
        original_hashes = (document["title_hash"], document["content_hash"])
        title_hash, content_hash = original_hashes
        if title is not None and title_hash is None:
            title_hash = hashlib.sha256(title.lower().strip().encode()).hexdigest()
        if title is not None and content_hash is None:
            content_hash = short_hash(title + (document["body"] or ""))
        hash_type = (
            None
            if title_hash is None
            else {32: "MD5", 64: "SHA256"}.get(len(title_hash), "Custom")
        )
        changed = (title_hash, content_hash) != original_hashes
        expected.append(
            (document["doc_id"], title_hash, content_hash, hash_type, changed)
        )
    assert_rows_equal(
        documents.article_hash_backfill(spark, data_dir, out_dir), expected
    )

    hash_counts = Counter(row[1] for row in expected if row[1] is not None)
    shared_hashes_df = stored(backfills.SHARED_TITLE_HASHES).select(
        "title_hash", "documents"
    )
    assert_rows_equal(
        shared_hashes_df, [item for item in hash_counts.items() if item[1] > 1]
    )


def test_duplicate_clusters_match_python_connected_components(spark, data_dir):
    clusters, first_doc_by_key = {}, {}
    for document in read_export_rows(data_dir, "article_docs"):
        doc_id, title = document["doc_id"], (document["title"] or "").lower().strip()
        clusters[doc_id] = {doc_id}
        for match_key in enumerate([document["content_hash"], document["url"], title]):
            if match_key[1]:
                merged = (
                    clusters[doc_id]
                    | clusters[first_doc_by_key.setdefault(match_key, doc_id)]
                )
                clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    ]
    assert_rows_equal(documents.duplicate_article_clusters(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job, changed_columns",
    [
        (documents.article_bulk_write, None),
        (documents.article_hash_backfill, ["title_hash", "content_hash"]),
        (documents.article_ingest_unique_hash, []),
        (documents.article_label_append, ["metadata", "media"]),
        (documents.article_publish_author_upsert, []),
        (documents.article_purge, []),
        (documents.category_mass_update, ["metrics", "metadata", "updated_at"]),
        (documents.comment_link_backfill, ["metrics"]),
        (documents.duplicate_article_removal, []),
        (documents.embedded_comment_edits, ["reader_comments"]),
    ],
)
def test_job_is_idempotent_and_preserves_other_fields(
    spark, awkward_dir, out_dir, stored, job, changed_columns
):
    job(spark, awkward_dir, out_dir)
    first_run_df = stored(COLLECTION)
    job(spark, awkward_dir, out_dir)
    assert_rows_equal(stored(COLLECTION), first_run_df.collect())

    source_df = read_export(spark, awkward_dir, "article_docs")
    if changed_columns is None:
        unchanged_df = source_df.join(
            read_export(spark, awkward_dir, "doc_writes"), "doc_id", "anti"
        )
    else:
        unchanged_df = source_df.join(first_run_df, "doc_id", "semi").drop(
            *changed_columns
        )
    assert unchanged_df.count() > 50
    assert unchanged_df.exceptAll(first_run_df.select(unchanged_df.columns)).isEmpty()


def test_jobs_apply_cumulatively_and_interrupted_job_commits_nothing(
    spark, awkward_dir, out_dir, stored
):
    documents.comment_link_backfill(spark, awkward_dir, out_dir)
    written_df = documents.article_bulk_write(spark, awkward_dir, out_dir)
    assert_rows_equal(written_df, replay.replay_bulk_write(awkward_dir)[0])
    with stopped("before"):
        documents.article_purge(spark, awkward_dir, out_dir)
    assert stored(COLLECTION).count() == written_df.count()

    remaining_count = documents.article_purge(spark, awkward_dir, out_dir).count()
    matched_count = (
        documents.category_mass_update(spark, awkward_dir, out_dir)
        .filter("matched")
        .count()
    )
    logged_counts = [
        row.documents for row in stored(MAINTENANCE_LOG).orderBy("logged_at").collect()
    ]
    assert logged_counts == [written_df.count() - remaining_count, matched_count]


def test_schema_validation_enforces_each_rule(spark, tmp_path, out_dir, stored):
    valid_doc = {"title": "", "category": "health", "metrics": {"views": 0}}
    tz_aware_metadata = {"publish_date": "2025-03-13T02:00:00+02:00"}
    cases = [
        (valid_doc | {"author": "A guest", "metadata": tz_aware_metadata}, []),
        (valid_doc | {"metrics": {"views": 0.5}, "metadata": {"tags": []}}, []),
        (valid_doc | {"metadata": {"tags": None}}, []),
        (valid_doc | {"title": 404}, ["title"]),
        (valid_doc | {"category": "Health"}, ["category"]),
        (valid_doc | {"metrics": 17}, ["metrics"]),
        (valid_doc | {"metrics": {}}, ["views"]),
        (valid_doc | {"metrics": {"views": -1}}, ["views"]),
        (valid_doc | {"metrics": {"views": "1"}}, ["views"]),
        (valid_doc | {"metadata": {"tags": ["a", None]}}, ["tags"]),
        ({"metadata": {"tags": "a"}}, ["title", "category", "metrics", "tags"]),
        ([valid_doc], ["unreadable"]),
    ]
    data_dir = write_exports(
        tmp_path, doc_writes=make_inserts(*[request for request, _ in cases])
    )
    result_df = documents.article_schema_validation(spark, data_dir, out_dir).orderBy(
        "write_id"
    )
    assert [row.reasons for row in result_df.collect()] == [
        reasons for _, reasons in cases
    ]
    rejections_per_rule = Counter(rule for _, reasons in cases for rule in reasons)
    assert_rows_equal(stored(intake.REJECTIONS_PER_RULE), rejections_per_rule.items())
    expected_rejected = [
        (json.dumps(request), reasons) for request, reasons in cases if reasons
    ]
    assert_rows_equal(
        stored(intake.REJECTED).select("request", "reasons"), expected_rejected
    )
    accepted_df = stored(intake.ACCEPTED).select(
        "doc_id", "author", "metadata.publish_date"
    )
    assert_rows_equal(
        accepted_df,
        [(1, None, datetime(2025, 3, 13)), (2, None, None), (3, None, None)],
    )


def test_ingest_deduplicates_by_hash_across_batches(spark, tmp_path, out_dir, stored):
    article = {
        "title": "t",
        "category": "health",
        "metrics": {"views": 1},
        "content_hash": "h",
    }
    data_dir = write_exports(
        tmp_path, article_docs=[], doc_writes=make_inserts(article, article)
    )
    documents.article_ingest_unique_hash(spark, data_dir, out_dir)
    write_exports(tmp_path, doc_writes=make_inserts(article, {}, first_id=3))
    outcomes_df = documents.article_ingest_unique_hash(spark, data_dir, out_dir).drop(
        "write_id"
    )
    expected_rejected = [
        (2, "repeated_hash", 1),
        (3, "known_hash", 1),
        (4, "invalid", None),
    ]
    assert_rows_equal(outcomes_df, [(1, "inserted", None), *expected_rejected])
    assert_rows_equal(
        stored(intake.REFUSED_INSERTS).select(outcomes_df.columns), expected_rejected
    )
    assert_rows_equal(
        stored(COLLECTION).select("doc_id", "title", "body"), [(1, "t", None)]
    )


@pytest.mark.parametrize("when", ["before", "after"])
def test_author_totals_stay_consistent_after_interruption(
    spark, awkward_dir, out_dir, stored, when
):
    def assert_totals_match():
        article_counts_df = stored(COLLECTION).groupBy("author.email").count().dropna()
        totals_df = stored(authors.AUTHOR_TOTALS).select(
            "author_email", "total_articles"
        )
        assert_rows_equal(totals_df, article_counts_df.collect())

    documents.article_hash_backfill(spark, awkward_dir, out_dir)
    with stopped(when, after_others=1):
        documents.article_publish_author_upsert(spark, awkward_dir, out_dir)
    assert_totals_match()
    documents.article_publish_author_upsert(spark, awkward_dir, out_dir)
    assert_totals_match()


def test_deduplication_stores_duplicate_groups(spark, awkward_dir, out_dir, stored):
    documents.duplicate_article_removal(spark, awkward_dir, out_dir)
    expected_df = documents.duplicate_hash_groups(spark, awkward_dir)
    assert_rows_equal(stored(duplicates.DUPLICATE_GROUPS), expected_df.collect())


def test_author_stats_build_stores_category_catalog(
    spark, awkward_dir, out_dir, stored
):
    documents.author_stats_build(spark, awkward_dir, out_dir)
    expected_df = documents.category_catalogue(spark, awkward_dir)
    assert_rows_equal(stored(authors.CATEGORY_CATALOG), expected_df.collect())


def test_overview_facet_counts_sum_to_total(spark, data_dir, out_dir, stored):
    documents.faceted_overview(spark, data_dir, out_dir)
    ((total, *facet_groups),) = stored(facets.OVERVIEW).collect()
    facet_totals = [
        sum(group.articles_count for group in groups) for groups in facet_groups
    ]
    assert facet_totals == [total.articles_count] * 4


def test_health_scorecard_stores_score(spark, awkward_dir, out_dir, stored):
    passed_count = (
        documents.store_health_scorecard(spark, awkward_dir, out_dir)
        .filter("passed")
        .count()
    )
    assert_rows_equal(stored(health.SCORE), [(passed_count, 10)])
    assert 0 < passed_count < 10


def test_missing_table_fails_only_dependent_checks(spark, awkward_dir, tmp_path):
    data_dir = write_exports(
        tmp_path, article_docs=read_export_rows(awkward_dir, "article_docs")
    )
    baseline_df = documents.store_health_scorecard(spark, awkward_dir)
    diff_df = documents.store_health_scorecard(spark, data_dir).exceptAll(baseline_df)
    assert_rows_equal(
        diff_df.select("check_name", "passed"), [("size", False), ("categories", False)]
    )


@pytest.mark.parametrize(
    "job, array",
    [
        (documents.author_stats_build, "doc_ids"),
        (documents.duplicate_article_removal, "removed_ids"),
    ],
)
def test_collect_list_is_pruned_when_array_column_is_dropped(
    spark, awkward_dir, job, array
):
    result_df = job(spark, awkward_dir)
    assert "collect_list" in get_physical_plan(result_df)
    assert "collect_list" not in get_physical_plan(result_df.drop(array))


def test_top_articles_listing_applies_category_filter_and_limit(spark, awkward_dir):
    full_df = documents.top_articles_listing(spark, awkward_dir)
    expected = full_df.filter(
        "listing = 'category' AND category = 'sports' AND place <= 3"
    ).collect()
    assert_rows_equal(
        documents.top_articles_listing(spark, awkward_dir, "sports", limit=3), expected
    )
    assert len(expected) == 3


def test_first_comment_per_reader_filters_by_user_name(spark, awkward_dir):
    full_df = documents.first_comment_per_reader(spark, awkward_dir)
    filtered_df = documents.first_comment_per_reader(spark, awkward_dir, "kim")
    assert_rows_equal(filtered_df, full_df.filter("user_name = 'kim'").collect())


@pytest.mark.parametrize(
    "query",
    [
        documents.category_tag_usage,
        documents.embedded_comment_engagement,
        documents.monthly_category_trends,
        documents.saved_document_filters,
        documents.top_authors_listing,
    ],
)
def test_query_uses_single_scan_with_nested_schema_pruning(spark, sample_dir, query):
    (scan,) = get_file_scans(query(spark, sample_dir))
    assert not [
        name for name in ("body", "topics", "reading_time") if name in scan.read_schema
    ]
