"""The site's topic names, event types and event parsing helpers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit, map_from_arrays, try_element_at

from presslake.functions import strict_json
from presslake.functions.columns import ColumnOrName, fill_null
from presslake.site import STANDARD_CATEGORIES
from presslake.sources import schemas

# The topics that the site's producers write to, and the event types that they send.
ARTICLES_TOPIC = "news.articles.events"
VIEWS_TOPIC = "news.views.events"
REACTIONS_TOPIC = "news.reactions.events"

# Matches every topic except this library's own output topics, to avoid double counting.
INPUT_TOPICS_PATTERN = (
    r"(?!news\.enriched\.|news\.stats\.|news\.events\.dlq$|db\.article_counters$).*"
)

PUBLISHED = "ArticlePublished"
VIEWED = "ArticleViewed"
LIKED = "ArticleLiked"
SHARED = "ArticleShared"
DELETED = "ArticleDeleted"
EVENT_TYPES = (PUBLISHED, VIEWED, LIKED, SHARED, DELETED)

# The columns that uniquely identify a message, and the sort key for arrival order.
POSITION_COLUMNS = ("topic", "partition_no", "msg_offset")
ARRIVAL_ORDER = ("appended_at", *POSITION_COLUMNS)

# The variant column that holds a parsed message; null if the message is not a JSON object.
EVENT_COLUMN = "event"
UNKNOWN = "unknown"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed event column, which is null for malformed messages."""
    return strict_json.with_json_object(messages, "msg_value", EVENT_COLUMN)


def parse_well_formed_events(messages: DataFrame) -> DataFrame:
    """Parse messages and drop those that are not a single JSON object."""
    return parse_messages(messages).filter(isnotnull(EVENT_COLUMN))


def event_field(path: str, default: object = None) -> Column:
    """Extract a field as typed in the event schema; use ``default`` if missing or mistyped."""
    data_type = reduce(
        lambda struct, name: struct[name].dataType, path.split("."), schemas.EVENT
    )
    value = strict_json.get_json_field(EVENT_COLUMN, path, data_type)
    return value if default is None else fill_null(value, default)


def article_key() -> Column:
    """Return the event's entity id as the ``article_key`` column."""
    return event_field("entityId", UNKNOWN).alias("article_key")


def category_id() -> Column:
    """Return the ``category_id`` column, defaulting to 0 if the event has no category."""
    return event_field("payload.categoryId", 0).alias("category_id")


def category_label(category: ColumnOrName = "category_id") -> Column:
    """Look up the name of a standard category by its id."""
    ids = lit(list(STANDARD_CATEGORIES)).cast("array<bigint>")
    names_by_id = map_from_arrays(ids, lit(list(STANDARD_CATEGORIES.values())))
    return fill_null(try_element_at(names_by_id, category), UNKNOWN)
