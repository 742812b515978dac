"""Column expressions over the words, lines and regex matches in a text.

All expressions run in O(n) or O(n log n) time in the length of the text.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def total(numbers: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return bind_once(values, scan)


def regexp_match_spans(text: Column, pattern: str) -> Column:
    """Return each regex match as ``value``, ``start`` and exclusive ``end``, in code points."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = zip_with(
            values,
            prefix_scan(lengths, lambda acc, length: acc + length),
            lambda value, end: struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return when(size(values) > 0, spans).otherwise(F.array())

    return bind_once(matches(text, pattern), to_spans)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th regex match in ``text`` with the n-th element of ``replacements``."""
    segments = zip_with(
        split(text, pattern), replacements, lambda gap, repl: concat_ws("", gap, repl)
    )
    return array_join(segments, "")
