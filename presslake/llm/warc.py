"""Write indexed WARC archives and read their records through the index.

An archive folder holds ``records/*.warc.gz`` and the Parquet table ``index`` with the file,
offset, length, URL and digest of every record. Records are selected with any Spark filter or
join on the index, then sorted by file and offset so that nearby records share one range read.

Each task attempt writes uniquely named files, and Spark commits the index rows of only one
attempt, so a lost executor at worst leaves orphaned files that are not in the index. Executors
access the folder through PyArrow, which must support its URI scheme.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnotnull,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from presslake.llm import warc_records as records
from presslake.llm.corpus import text_or_empty, join_decisions
from presslake.llm.tasks import Batches, map_batches, slice_batches
from presslake.operators.joins import salted_join
from presslake.sources.files import HadoopPath
from presslake.sources.scratch import materialize

_LOCATION_COLUMNS = ["file", "offset", "length"]
_PAGE_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("record_type", pa.string()),
]
_INDEX_SCHEMA = pa.schema(
    [*_PAGE_FIELDS, *zip(_LOCATION_COLUMNS, (pa.string(), pa.int64(), pa.int64()))]
)
_RECORD_SCHEMA = pa.schema(
    [*_PAGE_FIELDS, ("refers_to", pa.int64()), ("payload", pa.binary())]
)

# Approximate limit on both the compressed and the decompressed size of one range read.
_RANGE_BYTES = 8 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive rows of ``page_id``, ``url`` and ``html`` in a new folder and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    gets a response record and the others get revisit records. A task rolls over to a new file
    after about ``file_bytes``. ``captured_at`` is in UTC and defaults to now.

    Null html becomes an empty payload, and long html is never truncated. Null ids sort last, and
    rows that tie for the smallest id are all responses. A null URL is ``about:blank`` in the
    record and null in the index. Other columns are ignored. Empty input writes no WARC files.
    """
    archive_dir = HadoopPath(pages.sparkSession, folder)
    (archive_dir / "records").make_folder()
    payloads = pages.select(
        col("page_id").cast("bigint"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    key = struct("page_id", unhex(sha1("payload")).alias("digest"))
    dedup_candidates = payloads.where(F.length("payload") >= min_revisit_bytes)
    revisits = _find_revisits(dedup_candidates.select(key.alias("key"), "url"))
    joined_df = join_decisions(payloads, key, revisits, often_few=True)
    moment = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_batches = partial(
        _write, (archive_dir / "records").full_uri, moment, file_bytes
    )
    index = map_batches(
        joined_df.select("row.*", "original"), write_batches, _to_ddl(_INDEX_SCHEMA)
    )
    index.write.parquet((archive_dir / "index").uri)
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which has one row per page record."""
    return spark.read.schema(_to_ddl(_INDEX_SCHEMA)).parquet(
        (HadoopPath(spark, folder) / "index").uri
    )


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = 64 << 10
) -> DataFrame:
    """Read the record for each index row, with ``refers_to`` for a revisit or else ``payload``.

    Records at most ``max_gap`` bytes apart are fetched together. Duplicate index rows return
    duplicate records. A record that does not match its digest raises ``DamagedRecord``.
    """
    records_uri = (HadoopPath(index_df.sparkSession, folder) / "records").full_uri
    entries = index_df.select(
        "url", "payload_bytes", "payload_digest", *_LOCATION_COLUMNS
    )
    sorted_entries = entries.repartitionByRange("file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    return map_batches(
        sorted_entries,
        partial(_read_record_batches, records_uri, max_gap),
        _to_ddl(_RECORD_SCHEMA),
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for index rows, resolving revisits to their originals.

    Each payload is fetched once, even if several selected pages share it.
    """
    selected_pages = index_df.select("page_id", "url", "payload_digest")
    full_index = read_index(index_df.sparkSession, folder)
    responses = full_index.where(col("record_type") == records.RESPONSE)
    matched_responses = responses.join(
        selected_pages.select("payload_digest").distinct(), "payload_digest"
    )
    records_df = read_records(
        matched_responses.dropDuplicates(["payload_digest"]), folder
    )
    bodies = records_df.select(
        "payload_digest", col("payload").cast("string").alias("html")
    )
    return salted_join(selected_pages, bodies, ["payload_digest"]).drop(
        "payload_digest"
    )


def coalesce_ranges(entries: Iterable[dict], max_gap: int) -> Iterator[list[dict]]:
    """Group the sorted index entries of one file so that each group needs a single range read."""
    range_entries: list[dict] = []
    uncompressed_bytes = 0
    for entry in entries:
        if range_entries and (
            entry["offset"] - _end_offset(range_entries[-1]) > max_gap
            or max(_end_offset(entry) - range_entries[0]["offset"], uncompressed_bytes)
            > _RANGE_BYTES
        ):
            yield range_entries
            range_entries, uncompressed_bytes = [], 0
        range_entries.append(entry)
        uncompressed_bytes += entry["payload_bytes"]
    if range_entries:
        yield range_entries


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _to_ddl(schema: pa.Schema) -> str:
    return from_arrow_schema(schema).toDDL()


def _find_revisits(keys: DataFrame) -> DataFrame:
    """Return the ``key`` of each duplicate page, with the id and URL of its ``original``."""
    pages = materialize(keys.select("key", "key.digest", "key.page_id", "url"))
    originals = (
        pages.groupBy("digest")
        .agg(
            F.min(when(isnotnull("page_id"), struct("page_id", "url"))).alias(
                "original"
            ),
            count("*").alias("copies"),
        )
        .where(isnotnull("original") & (col("copies") > 1))
    )
    duplicates = salted_join(
        pages.select("key", "digest"), originals, ["digest"], "inner"
    )
    revisits = duplicates.where(~equal_null("key.page_id", "original.page_id"))
    return revisits.select("key", "original").distinct()


def _write(folder: str, moment: str, file_bytes: int, batches: Batches) -> Batches:
    fs, path = FileSystem.from_uri(folder)
    slices = iter(slice_batches(batches, "payload"))
    for first_batch in slices:
        file_name = f"{uuid4().hex}.warc.gz"
        with fs.open_output_stream(
            f"{path}/{file_name}", None, buffer_size=1 << 20
        ) as archive:
            archive.write(records.build_warcinfo_record(file_name, moment))
            for batch in chain([first_batch], slices):
                entries = [
                    _append_record(archive, row, moment) | {"file": file_name}
                    for row in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                if archive.tell() >= file_bytes:
                    break


def _append_record(archive: pa.NativeFile, row: dict, moment: str) -> dict:
    digest = records.compute_payload_digest(row["payload"])
    page = records.Capture(row["page_id"], row["url"], digest)
    original = row["original"] and records.Capture(
        **row["original"], payload_digest=digest
    )
    offset = archive.tell()
    length = archive.write(
        records.build_page_record(page, row["payload"], moment, original)
    )
    return vars(page) | {
        "payload_bytes": len(row["payload"]),
        "record_type": records.REVISIT if original else records.RESPONSE,
        "offset": offset,
        "length": length,
    }


def _read_record_batches(folder: str, max_gap: int, batches: Batches) -> Batches:
    fs, path = FileSystem.from_uri(folder)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with fs.open_input_file(f"{path}/{file_name}") as archive:
            for range_entries in coalesce_ranges(file_entries, max_gap):
                start = range_entries[0]["offset"]
                content = archive.read_at(_end_offset(range_entries[-1]) - start, start)
                rows = [
                    _parse_indexed_record(
                        content[e["offset"] - start : _end_offset(e) - start], e
                    )
                    for e in range_entries
                ]
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_indexed_record(gzip_member: bytes, entry: dict) -> dict:
    record = records.parse_record(gzip_member)
    if record["payload_digest"] != entry["payload_digest"]:
        raise records.DamagedRecord(
            f"{entry['file']} holds another record at {entry['offset']}"
        )
    return record | {"url": entry["url"]}
