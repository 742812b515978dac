"""Tests for sketch accuracy against exact values and for the classifier on held-out articles."""

from collections import defaultdict

from presslake import estimates
from presslake.estimates import classifier
from presslake.sources.exports import read_export
from presslake.sources.store import Store
from presslake.streaming import events
from tests.support.compare import assert_rows_equal
from tests.support.exports import read_export_rows, write_exports
from tests.support.replay import field, parse_json_object


def test_approx_unique_readers_are_within_five_percent(spark, data_dir):
    readers_by_group = defaultdict(list)
    for message in read_export_rows(data_dir, "topic_messages"):
        event = parse_json_object(message["msg_value"])
        if (
            message["topic"] == events.VIEWS_TOPIC
            and field(event, "eventType") == events.VIEWED
        ):
            category = field(event, "payload.categoryId", int) or 0
            day = message["appended_at"].date()
            groups = [("category_day", category, day), ("category", category, None)]
            for group in [*groups, ("day", None, day), ("all", None, None)]:
                readers_by_group[group].append(field(event, "metadata.userId", str))

    rows = estimates.approx_unique_readers(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        [(*group, len(ids)) for group, ids in readers_by_group.items()],
    )
    for row in rows:
        exact_count = len(set(readers_by_group[row[:3]]) - {None})
        assert abs(row.unique_readers - exact_count) <= 0.05 * exact_count


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    category_names = {
        c["category_id"]: c["category_name"]
        for c in read_export_rows(data_dir, "categories")
    }
    views_by_category = defaultdict(list)
    for article in read_export_rows(data_dir, "news"):
        if (
            article["category_id"] in category_names
            and article["views_count"] is not None
        ):
            views_by_category[category_names[article["category_id"]]].append(
                article["views_count"]
            )

    rows = estimates.approx_view_percentiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(name, len(counts)) for name, counts in views_by_category.items()],
    )
    for name, size, *percentiles in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in views_by_category[name]
            assert (
                sum(count < value for count in views_by_category[name])
                <= (quantile + 0.001) * size + 1
            )
            assert (
                sum(count <= value for count in views_by_category[name])
                >= (quantile - 0.001) * size - 1
            )


def test_classifier_meets_accuracy_threshold_and_can_be_reloaded(
    spark, sample_dir, out_dir, stored
):
    predictions_df = estimates.category_classifier(spark, sample_dir, out_dir)
    holdout_rows = predictions_df.filter("actual_category IS NOT NULL").collect()
    correct_count = sum(
        row.predicted_category == row.actual_category for row in holdout_rows
    )
    assert all(row.news_id % 5 == 0 for row in holdout_rows)
    assert correct_count / len(holdout_rows) >= 0.7
    assert_rows_equal(
        stored(classifier.ACCURACY),
        [(len(holdout_rows), correct_count / len(holdout_rows))],
    )

    articles_df = read_export(spark, sample_dir, "news").join(
        predictions_df, "news_id", "semi"
    )
    rescored_df = classifier.predict(
        classifier.load_model(Store(spark, out_dir)), articles_df
    )
    columns = ["news_id", "predicted_category"]
    assert_rows_equal(
        rescored_df.select(columns), predictions_df.select(columns).collect()
    )


def test_classifier_predicts_only_training_categories_even_for_empty_text(
    spark, tmp_path
):
    categories = [
        {"category_id": n, "category_name": name} for n, name in enumerate("abc")
    ]
    articles = [
        (1, 0, "goal"),
        (2, 1, "vote"),
        (5, 2, "vote"),
        (6, None, "GOAL!"),
        (7, 99, ""),
    ]
    news = [
        {"news_id": n, "category_id": c, "title": text, "body": ""}
        for n, c, text in articles
    ]
    data_dir = write_exports(tmp_path, categories=categories, news=news)
    *text_rows, empty_text_row = sorted(
        estimates.category_classifier(spark, data_dir).collect()
    )
    assert text_rows == [(5, "c", "b"), (6, None, "a")]
    assert empty_text_row.predicted_category in ("a", "b")


def test_classifier_predicts_null_without_training_data(spark, tmp_path):
    news = [{"news_id": 1, "title": "", "body": ""}]
    data_dir = write_exports(tmp_path, categories=[], news=news)
    assert_rows_equal(estimates.category_classifier(spark, data_dir), [(1, None, None)])
