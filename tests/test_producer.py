"""Tests for publishing stored articles as events."""

import json
from datetime import datetime
from uuid import UUID

import pytest

from presslake.streaming import article_event_publish, producer
from tests.support.compare import SQL_FILES, assert_matches_sql, assert_rows_equal
from tests.support.exports import write_exports
from tests.support.faults import stopped

TEXT = 'A "quote",\n\\ a line and \U0001f600'


def make_article(news_id, **overrides):
    foreign_keys = {"category_id": 1, "source_id": 2, "author_id": 3}
    fields = {
        "title": TEXT,
        "body": "",
        "publish_date": datetime(2025, 3, 9, 2, 30, 0, 1),
    }
    return {"news_id": news_id} | foreign_keys | fields | overrides


def site(data_dir, *articles):
    return write_exports(
        data_dir,
        categories=[{"category_id": 1, "category_name": "politics"}],
        sources=[{"source_id": 2, "source_name": "Daily"}],
        authors=[{"author_id": 3, "first_name": "A", "last_name": "B"}],
        news=articles,
    )


def test_publishes_all_articles_with_valid_foreign_keys(spark, data_dir):
    published_df = article_event_publish(spark, data_dir)
    assert_matches_sql(
        published_df.drop("msg_value"), SQL_FILES["published_articles"], data_dir
    )
    events = [
        json.loads(value) for (value,) in published_df.select("msg_value").collect()
    ]
    ids = {
        UUID(id_)
        for e in events
        for id_ in (e["eventId"], e["metadata"]["correlationId"])
    }
    assert len(ids) == 2 * len(events)


def test_event_payload_preserves_article_fields(spark, tmp_path, caplog):
    with caplog.at_level("INFO", "presslake"):
        message = article_event_publish(
            spark, site(tmp_path, make_article(2**40))
        ).first()
    event = json.loads(message.msg_value)
    assert event.pop("eventId") and event["metadata"].pop("correlationId")
    assert isinstance(event.pop("timestamp"), int)
    assert event == producer.ENVELOPE | {
        "entityId": str(2**40),
        "metadata": {"environment": "production"},
        "payload": {
            **{"articleId": 2**40, "categoryId": 1, "sourceId": 2, "authorId": 3},
            **{
                "viewsCount": 0,
                "likesCount": 0,
                "title": TEXT,
                "content": "",
                "url": None,
            },
            **{"categoryName": "politics", "sourceName": "Daily", "authorName": "A B"},
            "publishDate": "2025-03-09T02:30:00.000001Z",
        },
    }
    assert "published 1 messages" in caplog.text


@pytest.mark.parametrize(
    "when, publishing",
    [("before", "_commits/"), ("before", "delivery-"), ("after", "delivery-")],
)
def test_rerun_after_crash_publishes_each_article_exactly_once(
    spark, tmp_path, out_dir, stored, when, publishing
):
    invalid_article = make_article(3, category_id=None, source_id=9)
    data_dir = site(
        tmp_path, make_article(1), make_article(2, author_id=4), invalid_article
    )
    with stopped(when, publishing):
        article_event_publish(spark, data_dir, out_dir)
    write_exports(
        tmp_path, authors=[{"author_id": 4, "first_name": "C", "last_name": "D"}]
    )
    assert_rows_equal(
        article_event_publish(spark, data_dir, out_dir).select("news_id"), [(1,), (2,)]
    )
    quarantined_df = stored(producer.UNPUBLISHABLE_ARTICLES).select(
        "news_id", "bad_references"
    )
    assert_rows_equal(quarantined_df, [(3, ["category_id", "source_id"])])
