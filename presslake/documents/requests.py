"""Write request parsing and article validation rules for the collection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import DataType

from presslake.functions import strict_json
from presslake.functions.columns import fill_null
from presslake.site import STANDARD_CATEGORIES
from presslake.sources.schemas import ARTICLE_DOCUMENT, DOUBLE, STRING

# The variant column that holds a parsed request; null if the request is not a JSON object.
PARSED_COLUMN = "parsed"


def select_distinct_writes(doc_writes: DataFrame, *operations: str) -> DataFrame:
    """Filter writes to the given operations and deduplicate redeliveries by ``write_id``."""
    return doc_writes.filter(col("op").isin(*operations)).dropDuplicates(["write_id"])


def parse_requests(writes: DataFrame) -> DataFrame:
    """Parse each write's JSON request into ``PARSED_COLUMN``."""
    return strict_json.with_json_object(writes, "request", PARSED_COLUMN)


def is_well_formed() -> Column:
    """Check whether the request is a single well-formed JSON object."""
    return isnotnull(PARSED_COLUMN)


def request_field(path: str, data_type: DataType = STRING) -> Column:
    """Extract a request field, aliased to its last path segment; null if missing or mistyped."""
    return strict_json.get_json_field(PARSED_COLUMN, path, data_type).alias(
        path.rpartition(".")[2]
    )


def request_document_columns() -> list[Column]:
    """Return the request's document columns, taking ``doc_id`` from the write, not the payload."""
    fields = [field for field in ARTICLE_DOCUMENT if field.name != "doc_id"]
    return [
        col("doc_id"),
        *[request_field(field.name, field.dataType) for field in fields],
    ]


def required_field_violations() -> dict[str, Column]:
    """Map each required-field rule to a predicate that is true if the request violates it."""
    has_metrics = strict_json.is_object(PARSED_COLUMN, "metrics")
    has_valid_views = fill_null(request_field("metrics.views", DOUBLE) >= 0, False)
    return {
        "title": request_field("title").isNull(),
        "category": ~fill_null(
            request_field("category").isin(*STANDARD_CATEGORIES.values()), False
        ),
        "metrics": ~has_metrics,
        "views": has_metrics & ~has_valid_views,
    }


def rule_violations() -> dict[str, Column]:
    """Extend ``required_field_violations`` with a rule that optional tags are a string array."""
    tags_path = "metadata.tags"
    has_invalid_tags = strict_json.is_present(
        PARSED_COLUMN, tags_path
    ) & ~strict_json.is_string_array(PARSED_COLUMN, tags_path)
    return required_field_violations() | {"tags": has_invalid_tags}
