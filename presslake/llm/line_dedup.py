"""Line-level deduplication: remove blocks of lines that already appear in an earlier document.

1. Hash every non-blank line individually, regardless of length.
2. Count the occurrences of each hash. A document with a duplicated line is paired with the first
   document containing that hash (its ``partner``). Frequent hashes are never dropped, and a hash
   found in n documents yields n - 1 candidate pairs rather than all pairwise combinations.
3. Align each pair with patience diff and remove all common blocks from the later document.
   Only sections that share a hash are aligned, so the cost of a document with thousands of
   partners is linear in its line count and is distributed across many tasks.

Only hashes, not text, are shuffled until the final removal step.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from presslake.llm.corpus import row_key, text_or_empty, join_decisions
from presslake.llm.expressions import ASCII_WHITESPACE, bind_once
from presslake.llm.patience import find_common_blocks, find_moved_blocks
from presslake.llm.tasks import Batches, map_batches
from presslake.operators.joins import salted_join
from presslake.sources.scratch import materialize

_BLOCKS_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
_SECTION_LINES = 128
_OWN = ["key", "section"]
_PARTNER = ["partner", "partner_section"]


def remove_repeated_blocks(docs: DataFrame) -> DataFrame:
    """Remove duplicate blocks from ``text`` and list their 0-based lines in ``removed_lines``.

    All rows and columns are preserved. "Earlier" means a lower ``doc_id``. Lines are trimmed
    before comparison. Blank lines are ignored when matching, but removed if they fall inside a
    block. A block can be a single line of any length, so an exact duplicate loses all its content
    and a shared footer is kept only in the first document containing it. Lines repeated only
    within one document are kept.

    Null or empty texts and rows with a null id are unchanged. Long texts are searched in full.
    Rows with the same id are not deduplicated against each other, so duplicate rows get the same
    result. An existing ``removed_lines`` column is overwritten. Empty input gives empty output.
    """
    key = row_key("doc_id", "text")
    docs_with_id = docs.filter(isnotnull("doc_id"))
    hashed = docs_with_id.select(
        key.alias("key"), _line_signatures(text_or_empty()).alias("lines")
    )
    signatures = materialize(hashed.distinct())
    pairs = materialize(_find_candidate_section_pairs(signatures))
    sections = _split_into_sections(signatures)
    with_partner_lines = salted_join(
        pairs, sections.toDF(*_PARTNER, "partner_lines"), _PARTNER, "inner"
    )
    aligned = map_batches(
        with_partner_lines.join(sections, _OWN).select("key", "lines", "partner_lines"),
        _align,
        "key struct<id: bigint, tag: bigint>, blocks array<struct<first: int, last: int>>",
    )
    line_numbers = aligned.select("key", inline("blocks")).select(
        "key", explode(sequence("first", "last")).alias("number")
    )
    removals = line_numbers.groupBy("key").agg(
        sort_array(collect_set("number")).alias("doomed")
    )
    joined = join_decisions(docs.drop("removed_lines"), key, removals)
    text = col("row.text")
    line_numbers = col("doomed")
    deduped_text = when(isnull(line_numbers), text).otherwise(
        _remove_lines(text, line_numbers)
    )
    return joined.withColumn("row", col("row").withField("text", deduped_text)).select(
        "row.*", coalesce(line_numbers, array()).alias("removed_lines")
    )


def _line_signatures(text: Column) -> Column:
    """Return the ``number``, ``hash`` and ``size`` of each non-blank line."""
    trimmed = transform(
        split(text, "\n"), lambda line: btrim(line, lit(ASCII_WHITESPACE))
    )
    lines = transform(
        trimmed,
        lambda line, line_number: struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            (length(line) + 1).alias("size"),
        ),
    )
    return F.filter(lines, lambda line: line["size"] > 1)


def _section_index(line_index: Column) -> Column:
    return (line_index / _SECTION_LINES).cast("int")


def _split_into_sections(signatures: DataFrame) -> DataFrame:
    """Split ``lines`` into sections, padded by one line per side for blocks crossing a boundary."""

    def slice_section(section: Column) -> Column:
        start = greatest(section * _SECTION_LINES - 1, lit(0))
        return F.slice("lines", start + 1, (section + 1) * _SECTION_LINES + 1 - start)

    sections = transform(
        sequence(lit(0), _section_index(size("lines") - 1)), slice_section
    )
    return signatures.select("key", posexplode(sections).alias("section", "lines"))


def _find_candidate_section_pairs(signatures: DataFrame) -> DataFrame:
    """Pair each section with the sections of earlier documents to align it against."""
    postings = signatures.select("key", posexplode("lines.hash").alias("line", "hash"))
    duplicate_hashes = (
        postings.groupBy("hash")
        .agg(count("*").alias("holders"), F.min(struct("key", "line")).alias("origin"))
        .filter(col("holders") > 1)
    )
    duplicate_postings = salted_join(postings, duplicate_hashes, ["hash"], "inner")
    later_postings = duplicate_postings.filter(col("origin.key.id") < col("key.id"))
    section = _section_index(col("line"))
    origin_section = _section_index(col("origin.line"))
    # A hash points to its first occurrence in the partner, but an exact duplicate aligns at the
    # same section index, so try both.
    partner_section = explode(array_distinct(array(section, origin_section)))
    return (
        later_postings.select("key", section, "origin.key", partner_section)
        .toDF(*_OWN, *_PARTNER)
        .distinct()
    )


def _align(batches: Batches) -> Batches:
    for batch in batches:
        pairs = zip(batch["partner_lines"], batch["lines"])
        blocks = [_find_blocks_to_remove(old.values, new.values) for old, new in pairs]
        yield pa.record_batch(
            {"key": batch["key"], "blocks": pa.array(blocks, _BLOCKS_TYPE)}
        )


def _find_blocks_to_remove(
    earlier: pa.StructArray, later: pa.StructArray
) -> list[tuple[int, int]]:
    """Return the first and last line number of each block to remove from the later document."""
    old, new = (
        list(zip(lines.field("hash").to_pylist(), lines.field("size").to_pylist()))
        for lines in (earlier, later)
    )
    line_numbers = later.field("number").to_pylist()
    if old == new:
        return [(line_numbers[0], line_numbers[-1])]
    duplicate_blocks = find_common_blocks(old, new)
    # An alignment matches each earlier line at most once, but the later document may repeat it.
    while moved_blocks := list(
        find_moved_blocks(old, new, set().union(*duplicate_blocks))
    ):
        duplicate_blocks += moved_blocks
    return [
        (line_numbers[block[0]], line_numbers[block[-1]]) for block in duplicate_blocks
    ]


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return bind_once(split(text, "\n"), join_remaining_lines)
