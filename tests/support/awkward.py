"""Synthetic test data for a small news site, with deliberate edge cases and corrupt values.

Values are sampled from short lists, so nulls, ties, duplicates and dangling foreign keys occur
in many combinations.
"""

import json
import random
from datetime import datetime, timedelta

from presslake.site import STANDARD_CATEGORIES
from presslake.streaming import events
from tests.support.exports import AS_OF

ONE_MICROSECOND = timedelta(microseconds=1)
BIGINT_ID = 9_000_000_000

CATEGORY_NAMES = [*STANDARD_CATEGORIES.values(), "general"]
SOURCE_NAMES = ["Ovrelun Wire", "Daily", "daily", "Ärger", "Idle", "Daily"]
TITLES = [
    "Revolutionary technology wins",
    " revolutionary TECHNOLOGY wins\t",
    "revolutionary technology wins\N{NO-BREAK SPACE}",
    "AI-driven biotechnology, technology's innovation",
    'Big "quoted" back\\slash\nsecond line',
    "Café 雲石 мяч 📰 politics",
    "CAFÉ 雲石 МЯЧ 📰 POLITICS",
    "sports_football 2024",
    "",
]
BODIES = [
    "",
    "technology " * 12,
    "innovation " * 12,
    "📰" * 101,
    "📰" * 100,
    "revolutionary  technology; breakthrough/football " * 6,
]
TAG_NAMES = [
    "ai",
    "AI",
    "sports",
    "football",
    "technology",
    "revolutionary",
    "null",
    "",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "#hash",
    "ｚ",
    "📰",
]
EMAILS = [
    None,
    "",
    "Ann10@site.example",
    *[f"writer{n}@site.example" for n in range(8, 17)],
]
VIEWS = [
    None,
    -1,
    0,
    8,
    99,
    100,
    800,
    1000,
    1600,
    4999,
    5000,
    15000,
    40000,
    100000,
    2_000_000_000,
]
LIKES = [None, -3, 0, 1, 1, 5, 201, 50000]
RATINGS = [None, float("nan"), float("inf"), 4.0, 7.0, 7.5, 8.0, 9.1]
PERIOD_STARTS = [datetime.fromisoformat(day) for day in """
        2021-06-01 2023-01-01 2023-06-01 2023-06-30 2024-01-01 2024-03-01 2024-03-15 2024-09-15
        2024-12-15 2024-12-30 2025-01-01 2025-02-06T12:00 2025-02-13 2025-02-15 2025-03-01
        2025-03-08 2025-03-08T12:00 2025-03-14 2025-03-15 2025-04-20
    """.split()]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "plain text",
    '{"cut": "o',
    "[{}]",
    "42",
    "null",
    "{} {}",
    "{}] x",
]
WRONG_TYPE_VALUES = [
    None,
    "7",
    "",
    7,
    7.0,
    1.5,
    True,
    [],
    ["x", 1],
    {},
    2**63,
    -(2**63) - 1,
]


def generate_edge_case_exports(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every export, keyed by export name."""
    generator = _SiteDataGenerator(seed)
    return {
        "categories": generator.categories(),
        "sources": generator.sources(),
        "tags": generator.tags(),
        "authors": generator.authors(),
        "news": generator.news(),
        "news_tags": generator.news_tags(),
        "news_comments": generator.news_comments(),
        "article_docs": generator.article_docs(),
        "doc_writes": generator.doc_writes(),
        "doc_changes": generator.doc_changes(),
        "topic_messages": generator.topic_messages(),
        "tuning_steps": generator.tuning_steps(),
    }


class _SiteDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def mostly(self, value):
        return value if self.random() < 0.88 else None

    def some(self, values):
        return self.mostly(self.choices([None, *values], k=self.randrange(5)))

    def flag(self):
        return self.pick(True, True, True, True, False, None)

    def moment(self):
        return self.choice(PERIOD_STARTS) + self.pick(
            -ONE_MICROSECOND, 0 * ONE_MICROSECOND, ONE_MICROSECOND, timedelta(hours=7)
        )

    def title(self):
        return self.pick(self.choice(TITLES), f"Story {self.randrange(150)}")

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows

    def damaged(self, fields, corruption_rate):
        """Return a copy with some fields randomly dropped or set to a value of the wrong type."""
        corrupted = {}
        for name, value in fields.items():
            if self.random() < corruption_rate:
                corrupted[name] = self.choice(WRONG_TYPE_VALUES)
            elif self.random() >= corruption_rate / 2:
                corrupted[name] = (
                    self.damaged(value, corruption_rate)
                    if isinstance(value, dict)
                    else value
                )
        return corrupted

    def as_json(self, fields, corruption_rate):
        if self.random() < 0.07:
            return self.pick(*INVALID_JSON_OBJECTS, " { } ")
        return json.dumps(
            self.damaged(fields, corruption_rate), ensure_ascii=self.pick(True, False)
        )

    def categories(self):
        return [
            {
                "category_id": category_id,
                "category_name": name,
                "description": self.mostly(name * 2),
            }
            for category_id, name in enumerate([*CATEGORY_NAMES, "technology"], 1)
        ]

    def sources(self):
        return [
            {
                "source_id": source_id,
                "source_name": name,
                "country": self.pick("UK", "USA", None),
                "reliability": self.pick(9, 8, None),
            }
            for source_id, name in enumerate(SOURCE_NAMES, 1)
        ]

    def tags(self):
        names = TAG_NAMES + self.choices(TAG_NAMES, k=8)
        return [
            {
                "tag_id": tag_id,
                "tag_name": name,
                "color": self.pick(None, "", " red", "#fff"),
            }
            for tag_id, name in enumerate(names, 1)
        ]

    def authors(self):
        return [
            {
                "author_id": author_id,
                "first_name": self.pick("Ann", "Bo", ""),
                "last_name": self.pick("Lee", "van Lee"),
                "email": self.choice(EMAILS),
                "rating": self.choice(RATINGS),
                "country": self.pick("USA", "USA", None),
                "source_id": self.pick(1, 2, 3, 99, None),
            }
            for author_id in [*range(1, 16), BIGINT_ID]
        ]

    def news(self):
        return [
            {
                "news_id": news_id,
                "title": self.pick(*[self.title()] * 12, "📰" * 255, "t" * 256),
                "body": self.choice(BODIES),
                "category_id": self.pick(1, 2, 3, 3, 3, 7, 9, 99, None),
                "source_id": self.pick(1, 1, 2, 2, 3, 4, 6, 99, None),
                "author_id": self.pick(*range(1, 14), *[BIGINT_ID] * 8, 99, None),
                "publish_date": self.moment(),
                "url": self.pick(None, "", "u" * 501, *[f"/{self.randrange(150)}"] * 8),
                "views_count": self.choice(VIEWS),
                "likes_count": self.choice(LIKES),
                "shares_count": self.choice(LIKES),
                "is_active": self.flag(),
                "created_at": self.mostly(self.moment()),
                "updated_at": self.mostly(self.moment()),
            }
            for news_id in [*range(-2, 220), BIGINT_ID]
        ]

    def news_tags(self):
        return self.with_repeats(
            [
                {
                    "news_id": self.randrange(240),
                    "tag_id": self.pick(1, self.randrange(30)),
                }
                for _ in range(400)
            ]
        )

    def news_comments(self):
        return [
            {
                "comment_id": comment_id,
                "news_id": self.pick(5, self.randrange(240), self.randrange(240), None),
                "article_title": self.mostly(self.title()),
                "parent_comment_id": self.pick(
                    None,
                    comment_id,
                    comment_id + 1,
                    self.randrange(330),
                    *[comment_id - 1] * 9,
                ),
                "user_name": self.pick(None, "", "kim", "Kim"),
                "body": self.mostly(self.choice(BODIES)),
                "likes": self.choice(LIKES),
                "is_approved": self.flag(),
                "created_at": self.mostly(self.moment()),
            }
            for comment_id in range(300)
        ]

    def document(self):
        fields = {
            "title": self.title(),
            "category": self.pick(*CATEGORY_NAMES, *["technology"] * 4, "Technology"),
            "outlet": {
                "name": self.pick("Daily", "Unknown", None),
                "country": self.pick("UK", "Peru", None),
            },
            "author": {
                "name": self.pick("Ann Lee", "A. Lee", None),
                "first_name": self.pick("Ann", "Ann", "Bo", None),
                "last_name": self.mostly("Lee"),
                "email": self.choice(EMAILS),
            },
            "metrics": {
                "views": self.choice(VIEWS),
                "likes": self.choice(LIKES),
                "shares": self.choice(LIKES),
                "comments_count": self.choice(LIKES),
                "reading_time": self.pick(None, 1, 4),
            },
            "metadata": {
                "publish_date": self.mostly(self.moment()),
                "is_active": self.flag(),
                "tags": self.some(TAG_NAMES[:12]),
                "topics": self.some(["x", "y"]),
                "word_count": self.pick(None, 12, 13),
                "sentiment": self.pick("positive", "neutral", "negative", None),
                "reading_level": self.pick("advanced", "basic", None),
            },
        }
        return {name: self.mostly(value) for name, value in fields.items()}

    def comment(self):
        return {
            "comment_no": self.pick(1, 2, 3, None),
            "user_name": self.pick("kim", "Kim", None),
            "body": self.mostly(self.title()),
            "likes": self.choice(LIKES),
            "is_approved": self.pick(True, False, None),
        }

    def article_docs(self):
        return [
            self.document()
            | {
                "doc_id": doc_id,
                "title_hash": self.pick(None, None, "", "a" * 8, "b" * 32, "c" * 64),
                "body": self.mostly(self.choice(BODIES)),
                "excerpt": self.mostly(self.choice(TITLES)),
                "url": self.pick(None, "", f"{self.randrange(150)}"),
                "content_hash": self.pick(None, "", *[f"{self.randrange(300)}"] * 4),
                "seo": self.mostly({"keywords": self.some(TITLES)}),
                "media": self.mostly({"gallery": self.some(["a.jpg"])}),
                "reader_comments": self.some([self.comment() for _ in range(9)]),
                "ratings": self.mostly({"average": self.choice(RATINGS)}),
                "status": self.mostly(
                    {
                        "is_published": self.flag(),
                        "is_approved": self.flag(),
                        "is_archived": self.pick(False, False, True, None),
                    }
                ),
                "updated_at": self.mostly(self.moment()),
            }
            for doc_id in [*range(-2, 220), BIGINT_ID]
        ]

    def request(self, op):
        if op in ("insert", "replace"):
            document = json.loads(
                json.dumps(self.document(), default=datetime.isoformat)
            )
            return document | {
                "content_hash": self.pick(f"{self.randrange(300)}", "new", None)
            }
        if op in ("add_comment", "edit_comment"):
            return self.comment() | self.pick({}, {}, {}, {"likes": 2**31})
        return {
            "views": self.pick(0, -5, 7),
            "likes": self.choice(LIKES),
            "title": self.mostly(self.title()),
            "category": self.pick("sports", None),
            "tag": self.mostly(self.choice(TAG_NAMES)),
            "topic": self.pick("x", "X", "z", None),
            "image": self.pick("a.jpg", None),
        }

    def doc_writes(self):
        operations = (
            "replace increment upsert delete add_labels add_comment edit_comment Insert"
        )
        sampled_ops = self.choices(["insert"] * 4 + operations.split(), k=700)
        return self.with_repeats(
            [
                {
                    "write_id": BIGINT_ID + index,
                    "op": op,
                    "doc_id": self.pick(
                        self.randrange(215, 225), self.randrange(170, 400)
                    ),
                    "request": self.as_json(self.request(op), 0.04),
                    "received_at": self.moment(),
                }
                for index, op in enumerate(sampled_ops)
            ]
        )

    def doc_changes(self):
        return self.with_repeats(
            [
                {
                    "change_id": change_id,
                    "operation_type": self.pick(
                        "insert", "update", "replace", "delete", "drop"
                    ),
                    "doc_id": self.pick(7, self.randrange(260), self.randrange(260)),
                    "changed_at": self.moment(),
                    "full_document": self.mostly(self.document()),
                }
                for change_id in range(-10, 300)
            ]
        )

    def event(self):
        article_id = self.pick(
            0, 1, 1, 1, 2, -1, 300, 301, 302, BIGINT_ID, self.randrange(200, 240)
        )
        return {
            "eventId": f"e{self.randrange(900)}",
            "eventType": self.pick(
                *events.EVENT_TYPES, *[events.VIEWED] * 4, "articleviewed"
            ),
            "entityId": self.pick(
                *[str(article_id)] * 9, "007", "1\n", "9" * 19, "unknown"
            ),
            "timestamp": (
                self.pick(-1, 0, 59_999, 60_000, 253402300000000, 253402300800000)
                if self.random() < 0.1
                else 1_741_824_000_000 + 20_000 * self.randrange(9)
            ),
            "source": "gateway",
            "version": self.pick("1.0", "2.0", None),
            "payload": {
                "articleId": article_id,
                "title": self.title(),
                "categoryId": self.pick(0, 3, 3, 3, 7, BIGINT_ID),
                "categoryName": "any",
                "sourceId": 1,
                "sourceName": self.pick("Daily", ""),
                "authorId": BIGINT_ID,
                "viewsCount": self.pick(20000, *VIEWS),
                "likesCount": self.choice(LIKES),
                "publishDate": "today",
            },
            "metadata": {
                "correlationId": "c",
                "userId": self.pick(None, "", f"reader{self.randrange(90)}"),
                "environment": self.pick("staging", None),
            },
        }

    def topic_messages(self):
        topics = [
            events.ARTICLES_TOPIC,
            events.REACTIONS_TOPIC,
            *[events.VIEWS_TOPIC] * 3,
            "other",
        ]
        gap_seconds = [0, 0, 0, 0, 30, 30, 60, 600, 1800]
        append_time = AS_OF - timedelta(days=2)
        messages = []
        for offset in range(700):
            append_time += timedelta(seconds=self.choice(gap_seconds))
            messages.append(
                {
                    "topic": self.choice(topics),
                    "partition_no": self.randrange(3),
                    "msg_offset": offset,
                    "appended_at": append_time + self.pick(0, 0, 1) * ONE_MICROSECOND,
                    "msg_key": self.pick(None, "", "reader"),
                    "msg_value": self.as_json(self.event(), 0.02),
                }
            )
        self.shuffle(messages)
        return messages

    def tuning_steps(self):
        steps = (
            "q_before q_after _before q_before_after qbefore r_before r_after".split()
        )
        return [
            {
                "step_id": step_id,
                "optimization_name": self.pick(
                    "nightly_tuning", f"run{self.randrange(12)}"
                ),
                "step_name": self.choice(steps),
                "status": self.pick(
                    *["completed"] * 6, "started", "failed", "Completed", None
                ),
                "execution_time_ms": self.pick(
                    None, -1, 0, 1, 8, 200, 201, 2_000_000_000
                ),
                "records_affected": self.pick(None, 0, BIGINT_ID),
                "created_at": self.mostly(self.moment()),
            }
            for step_id in range(300)
        ]
