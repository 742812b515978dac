"""Message topics backed by files or a Kafka cluster.

An address of the form ``kafka://host:port`` refers to a cluster and requires Spark's Kafka
connector on the classpath. Any other address is treated as a directory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    struct,
    to_json,
    transform,
)

from presslake.functions.columns import fill_null
from presslake.functions.times import to_utc
from presslake.sources.exports import stream_export, create_stream_reader
from presslake.sources.files import HadoopPath
from presslake.sources.schemas import EXPORT_SCHEMAS, STRING, struct_type

KAFKA_SCHEME = "kafka://"

_HEADERS_TYPE = EXPORT_SCHEMAS["topic_messages"]["headers"].dataType
_FEED_MESSAGE_SCHEMA = struct_type(
    msg_key=STRING, msg_value=STRING, headers=_HEADERS_TYPE
)


def stream_topics(
    spark: SparkSession, address: str, topics: Sequence[str] | str
) -> DataFrame:
    """Stream messages from the listed topics, or from all topics whose full name matches a regex.

    The stream starts at the earliest offset. Topic selection works the same for Kafka and files.
    """
    is_pattern = isinstance(topics, str)
    if str(address).startswith(KAFKA_SCHEME):
        subscription = (
            {"subscribePattern": topics}
            if is_pattern
            else {"subscribe": ",".join(topics)}
        )
        reader = (
            create_stream_reader(spark)
            .format("kafka")
            .options(**_get_broker_options(address), **subscription)
        )
        return from_kafka_records(
            reader.load(startingOffsets="earliest", includeHeaders=True)
        )
    messages = stream_export(spark, address, "topic_messages")
    if is_pattern:
        return messages.filter(fill_null("topic", "").rlike(rf"\A(?:{topics})\z"))
    return messages.filter(col("topic").isin(*topics))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``topic_messages`` export schema."""
    headers = transform(
        "headers",
        lambda header: struct(
            header["key"].alias("header_key"),
            header["value"].cast("string").alias("header_value"),
        ),
    )
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        to_utc(col("timestamp")).alias("appended_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        headers.alias("headers"),
    )


def to_kafka_records(messages: DataFrame, delivery_id: str | None) -> DataFrame:
    """Convert messages to Kafka sink records, adding ``delivery_id`` as a header if given."""
    return _with_delivery_header(messages, delivery_id).select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        col("headers").cast("array<struct<key: string, value: binary>>"),
    )


def constant_headers(values: Mapping[str, str]) -> Column:
    """Build a ``headers`` column with the same entries for every message."""
    entries = [struct(lit(key), lit(value)) for key, value in values.items()]
    return array(*entries).cast(_HEADERS_TYPE)


def _with_delivery_header(messages: DataFrame, delivery_id: str | None) -> DataFrame:
    """Append a ``delivery`` header if an ID is given, preserving any existing headers."""
    existing_headers = (
        col("headers")
        if "headers" in messages.columns
        else lit(None).cast(_HEADERS_TYPE)
    )
    delivery_headers = constant_headers(
        {"delivery": delivery_id} if delivery_id else {}
    )
    headers = coalesce(concat(existing_headers, delivery_headers), delivery_headers)
    return messages.select("msg_key", "msg_value", headers.alias("headers"))


def to_json_messages(df: DataFrame, key: Column, /, **fields: Column) -> DataFrame:
    """Serialize each row's ``fields``, including nulls, to a JSON message keyed by ``key``."""
    value = struct(*[column.alias(name) for name, column in fields.items()])
    return df.select(
        key.cast("string").alias("msg_key"),
        to_json(value, {"ignoreNullFields": "false"}).alias("msg_value"),
    )


class FileFeed:
    """A file-backed output topic. Each delivery is a directory, written once and atomically."""

    def __init__(self, folder: HadoopPath) -> None:
        self._folder = folder

    def publish(
        self, messages: DataFrame, delivery_id: str, named: bool = True
    ) -> None:
        """Publish messages idempotently: repeating a ``delivery_id`` is a no-op.

        If ``named`` is true, add the delivery ID to each message as a header.
        """
        records = _with_delivery_header(messages, delivery_id if named else None)
        self._folder.write_once(f"delivery-{delivery_id}", records)

    def stream(self) -> DataFrame:
        """Stream all existing and future messages."""
        return (
            create_stream_reader(self._folder.spark)
            .schema(_FEED_MESSAGE_SCHEMA)
            .parquet(self._deliveries)
        )

    def read(self) -> DataFrame:
        """Read the messages published so far as a batch."""
        return self._folder.spark.read.schema(_FEED_MESSAGE_SCHEMA).parquet(
            self._deliveries
        )

    @property
    def _deliveries(self) -> str:
        return f"{self._folder.uri}/delivery-*"


class KafkaFeed:
    """A Kafka output topic. Delivery is at-least-once: a retry after a restart adds duplicates."""

    def __init__(self, spark: SparkSession, address: str, topic: str) -> None:
        self._spark = spark
        self._address = address
        self._topic = topic

    def publish(
        self, messages: DataFrame, delivery_id: str, named: bool = True
    ) -> None:
        """Publish messages, adding the delivery ID as a header if ``named`` is true."""
        records = to_kafka_records(messages, delivery_id if named else None)
        records.write.save(
            format="kafka", topic=self._topic, **_get_broker_options(self._address)
        )

    def stream(self) -> DataFrame:
        """Stream all existing and future messages."""
        return stream_topics(self._spark, self._address, [self._topic]).select(
            *_FEED_MESSAGE_SCHEMA.names
        )

    def read(self) -> DataFrame:
        """Read the messages currently in the topic as a batch."""
        reader = self._spark.read.format("kafka").options(
            **_get_broker_options(self._address)
        )
        records = reader.load(subscribe=self._topic, includeHeaders=True)
        return from_kafka_records(records).select(*_FEED_MESSAGE_SCHEMA.names)


Feed = FileFeed | KafkaFeed


def open_feed(spark: SparkSession, address: str, topic: str) -> Feed:
    """Return a Kafka or file-backed feed for ``topic``, depending on the address."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaFeed(spark, address, topic)
    return FileFeed(HadoopPath(spark, address) / topic)


def _get_broker_options(address: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": address.removeprefix(KAFKA_SCHEME)}
