"""Tests for the partition layout experiment and the tuning log."""

from collections import Counter

import pytest

from presslake import documents, plans
from presslake.plans import layouts, measure, tuning
from presslake.sources.store import Store
from tests.support.compare import SQL_FILES, assert_matches_sql, assert_rows_equal
from tests.support.exports import read_export_rows


def test_both_layouts_match_sql_and_only_date_filters_prune(
    spark, data_dir, out_dir, stored
):
    results = plans.partition_layout_comparison(spark, data_dir, out_dir, runs=1)
    assert_matches_sql(
        results.drop("execution_time_ms"), SQL_FILES["selection_profiles"], data_dir
    )
    assert results.filter("execution_time_ms >= 0").count() == 8
    pruned_df = stored(layouts.EXPERIMENT_RESULTS).filter(
        "partitions_pruned AND rows_returned > 0"
    )
    expected = results.filter(
        "table_type = 'partitioned' AND test_name IN ('date_range', 'complex_filter')"
    ).filter("rows_returned > 0")
    assert_rows_equal(pruned_df.select(results.columns), expected.collect())


def test_partition_report_appends_and_summarizes_experiment(
    spark, awkward_dir, out_dir, stored
):
    plans.partition_layout_comparison(spark, awkward_dir, out_dir, runs=1)
    report = plans.partition_experiment_report(spark, awkward_dir, out_dir).collect()
    assert stored(layouts.EXPERIMENT_RESULTS).count() == 16
    assert {row.subject for row in report if row.section == "speedup"} == set(
        layouts.ARTICLE_FILTERS
    )

    rows_per_month = Counter(
        f"{row['publish_date']:%Y-%m}" for row in read_export_rows(awkward_dir, "news")
    )
    findings = {row.subject: row for row in report}
    assert findings["partitions"].figure == len(rows_per_month)
    assert findings["most_rows_per_partition"].figure == max(rows_per_month.values())
    assert findings["partitioned_bytes"].figure > 0
    assert "too small" in findings["mean_rows_per_partition"].conclusion
    recommendation = findings["selections_that_read_less"].conclusion
    assert recommendation == "partition by month for complex_filter, date_range"


@pytest.mark.parametrize(
    "before, after, expected",
    [
        ([100, 104, 98], [90, 93, 88], "same"),
        ([100, 300, 110], [60, 70, 140], "same"),
        ([100, 120, 110], [40, 45, 80], "faster"),
        ([40, 45, 80], [100, 120, 110], "slower"),
    ],
)
def test_benchmark_verdict_ignores_timing_noise(monkeypatch, before, after, expected):
    timings = {"before": iter(before), "after": iter(after)}
    calls = []

    def make_query(variant):
        return lambda: calls.append(variant[0]) or (variant,)

    monkeypatch.setattr(measure, "milliseconds", lambda run: next(timings[run()[0]]))
    assert (
        measure.verdict(
            *measure.benchmark_interleaved(make_query("before"), make_query("after"), 3)
        )
        == expected
    )
    assert "".join(calls) == "ba" + "baabba"


def test_progress_metrics_include_logged_steps(spark, empty_dir, out_dir, stored):
    log = tuning.open_step_log(Store(spark, out_dir), empty_dir)
    tuning.log_step(log, "indexes", "prepare", "started")
    tuning.log_step(log, "indexes", "query1_before", "failed", 1600, 12)
    with pytest.raises(ValueError, match="status"):
        tuning.log_step(log, "indexes", "prepare", "Completed")

    progress = plans.tuning_progress_metrics(
        spark, empty_dir, out_dir, finished_run="indexes"
    )
    assert_rows_equal(progress, [("indexes", 2, 1, 1, 1600.0, 12, 50.0)])
    assert_rows_equal(stored(tuning.OVERALL_PROGRESS), [(2, 1, 1, 1600.0, 12, 50.0)])
    for table in (tuning.STEP_LOG, tuning.LATEST_STEPS):
        assert_rows_equal(
            stored(table).select("step_id", "status"), [(1, "completed"), (2, "failed")]
        )


def test_tuning_comparison_stores_verdict_counts(spark, awkward_dir, out_dir, stored):
    rows = plans.tuning_before_after(spark, awkward_dir, out_dir).collect()
    verdicts = Counter(row.verdict for row in rows)
    expected = (len(rows), verdicts["faster"], verdicts["slower"], True)
    assert_rows_equal(stored(tuning.VERDICT_COUNTS), [expected])


def test_tuned_document_layout_returns_same_hits_and_scans_fewer_rows(spark, data_dir):
    rows = plans.document_layout_comparison(spark, data_dir).collect()
    hits = documents.saved_document_filters(spark, data_dir).collect()
    hit_counts = Counter({row.filter_name: row.documents_found for row in rows})
    assert hit_counts == Counter(hit.filter_name for hit in hits)

    category_counts = Counter(
        row["category"] for row in read_export_rows(data_dir, "article_docs")
    )
    (category_result,) = [row for row in rows if row.filter_name == "active_technology"]
    assert category_result.read_before == category_counts.total()
    assert category_result.read_after == category_counts["technology"]
