"""Schema definitions for the site's exports and events."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP_NTZ = TimestampNTZType()


def struct_type(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


OUTLET = struct_type(name=STRING, website=STRING, country=STRING)
BYLINE = struct_type(name=STRING, first_name=STRING, last_name=STRING, email=STRING)
METRICS = struct_type(
    views=BIGINT, likes=BIGINT, shares=BIGINT, comments_count=BIGINT, reading_time=INT
)
METADATA = struct_type(
    publish_date=TIMESTAMP_NTZ,
    is_active=BOOLEAN,
    is_breaking=BOOLEAN,
    tags=STRING_ARRAY,
    topics=STRING_ARRAY,
    lang=STRING,
    word_count=INT,
    sentiment=STRING,
    reading_level=STRING,
)
MEDIA = struct_type(featured_image=STRING, gallery=STRING_ARRAY)
READER_COMMENT = struct_type(
    comment_no=INT,
    user_name=STRING,
    body=STRING,
    created_at=TIMESTAMP_NTZ,
    likes=INT,
    is_approved=BOOLEAN,
)
ARTICLE_DOCUMENT = struct_type(
    doc_id=BIGINT,
    title=STRING,
    title_hash=STRING,
    body=STRING,
    excerpt=STRING,
    url=STRING,
    content_hash=STRING,
    category=STRING,
    outlet=OUTLET,
    author=BYLINE,
    metrics=METRICS,
    metadata=METADATA,
    seo=struct_type(keywords=STRING_ARRAY),
    media=MEDIA,
    reader_comments=ArrayType(READER_COMMENT),
    ratings=struct_type(average=DOUBLE, votes=INT),
    status=struct_type(is_published=BOOLEAN, is_approved=BOOLEAN, is_archived=BOOLEAN),
    updated_at=TIMESTAMP_NTZ,
)

# Schema of the JSON events that the site's producers send on every topic.
EVENT = struct_type(
    eventId=STRING,
    eventType=STRING,
    entityId=STRING,
    timestamp=BIGINT,
    source=STRING,
    version=STRING,
    payload=struct_type(
        articleId=BIGINT,
        title=STRING,
        content=STRING,
        categoryId=BIGINT,
        categoryName=STRING,
        sourceId=BIGINT,
        sourceName=STRING,
        authorId=BIGINT,
        authorName=STRING,
        viewsCount=BIGINT,
        likesCount=BIGINT,
        publishDate=STRING,
        url=STRING,
    ),
    metadata=struct_type(
        correlationId=STRING,
        userId=STRING,
        ipAddress=STRING,
        userAgent=STRING,
        environment=STRING,
    ),
)

EXPORT_SCHEMAS = {
    "categories": struct_type(
        category_id=BIGINT,
        category_name=STRING,
        description=STRING,
        featured=BOOLEAN,
        created_at=TIMESTAMP_NTZ,
    ),
    "sources": struct_type(
        source_id=BIGINT,
        source_name=STRING,
        website_url=STRING,
        country=STRING,
        reliability=INT,
        created_at=TIMESTAMP_NTZ,
    ),
    "tags": struct_type(tag_id=BIGINT, tag_name=STRING, color=STRING),
    "authors": struct_type(
        author_id=BIGINT,
        first_name=STRING,
        last_name=STRING,
        email=STRING,
        bio=STRING,
        rating=DOUBLE,
        country=STRING,
        source_id=BIGINT,
        since_year=INT,
        staff_role=STRING,
        created_at=TIMESTAMP_NTZ,
    ),
    "news": struct_type(
        news_id=BIGINT,
        title=STRING,
        body=STRING,
        category_id=BIGINT,
        source_id=BIGINT,
        author_id=BIGINT,
        publish_date=TIMESTAMP_NTZ,
        url=STRING,
        views_count=INT,
        likes_count=INT,
        shares_count=INT,
        is_active=BOOLEAN,
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
    ),
    "news_tags": struct_type(news_id=BIGINT, tag_id=BIGINT),
    "news_comments": struct_type(
        comment_id=BIGINT,
        news_id=BIGINT,
        article_title=STRING,
        parent_comment_id=BIGINT,
        user_name=STRING,
        body=STRING,
        likes=INT,
        is_approved=BOOLEAN,
        created_at=TIMESTAMP_NTZ,
    ),
    "article_docs": ARTICLE_DOCUMENT,
    "doc_writes": struct_type(
        write_id=BIGINT,
        op=STRING,
        doc_id=BIGINT,
        request=STRING,
        received_at=TIMESTAMP_NTZ,
    ),
    "doc_changes": struct_type(
        change_id=BIGINT,
        operation_type=STRING,
        doc_id=BIGINT,
        changed_at=TIMESTAMP_NTZ,
        full_document=struct_type(
            title=STRING,
            category=STRING,
            outlet=OUTLET,
            author=BYLINE,
            metrics=METRICS,
            metadata=METADATA,
        ),
    ),
    "topic_messages": struct_type(
        topic=STRING,
        partition_no=BIGINT,
        msg_offset=BIGINT,
        appended_at=TIMESTAMP_NTZ,
        msg_key=STRING,
        msg_value=STRING,
        headers=ArrayType(struct_type(header_key=STRING, header_value=STRING)),
    ),
    "tuning_steps": struct_type(
        step_id=BIGINT,
        optimization_name=STRING,
        step_name=STRING,
        status=STRING,
        execution_time_ms=INT,
        records_affected=BIGINT,
        created_at=TIMESTAMP_NTZ,
    ),
}
