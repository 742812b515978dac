"""Text normalization and tokenization. A word is a lowercased run of Unicode letters and digits."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substring_index,
    when,
)

from presslake.functions.columns import ColumnOrName, fill_null

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NON_SPACE_SEPARATOR = r"[^ \p{L}\p{N}]"
_FOLDED_WORD_CHARACTER = r"[a-z0-9\P{ASCII}]"


def full_name(
    first: ColumnOrName = "first_name", last: ColumnOrName = "last_name"
) -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return concat(first, lit(" "), last)


def normalize_title(title: ColumnOrName) -> Column:
    """Lowercase a title and trim surrounding whitespace for comparison."""
    return btrim(lower(title), lit(WHITE_SPACE))


def split_words(text: str) -> list[str]:
    """Split a short Python string, such as a search query, into lowercase words."""
    return [word.lower() for word in re.findall(r"[^\W_]+", text)]


def tokenize_words(text: ColumnOrName) -> Column:
    """Tokenize text into an array of words, preserving order. Null yields an empty array."""
    return regexp_extract_all(_fold_text(text), lit(f"{_FOLDED_WORD_CHARACTER}+"), 0)


def count_occurrences(text: ColumnOrName, terms: Collection[str]) -> Column:
    """Count whole-word matches of ``terms``, each a single lowercase word. Null text yields 0."""
    folded = _fold_text(text)
    word_char = _FOLDED_WORD_CHARACTER
    # Starting the pattern with the literal term lets the regex engine skip ahead to candidates.
    patterns = [
        f"{term}(?<!{word_char}{term})(?!{word_char})" for term in sorted(terms)
    ]
    return sum((regexp_count(folded, lit(pattern)) for pattern in patterns), lit(0))


def with_word_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Replace ``text_col`` with ``term`` and ``occurrences``, one row per distinct word in it.

    Sorting each text's words makes duplicates adjacent, so the run length gives the count. This
    avoids the shuffle that grouping the exploded words would require.
    """
    sorted_text = concat(
        array_join(sort_array(tokenize_words(text_col)), " "), lit(" ")
    )
    runs = regexp_extract_all(sorted_text, lit(r"([^ ]+ )\1*+"), 0)
    return (
        df.withColumn(text_col, explode(runs))
        .withColumn("term", substring_index(text_col, " ", 1))
        .withColumn(
            "occurrences",
            expr(f"octet_length({text_col}) div (octet_length(term) + 1)"),
        )
        .drop(text_col)
    )


def _fold_text(text: ColumnOrName) -> Column:
    """Lowercase the text and ensure that all word separators are ASCII.

    Separators are replaced with spaces first, since lowercasing can add combining marks and looks
    past punctuation to detect a Greek final sigma. ASCII text, the common case, skips that step.
    """
    text = fill_null(text, "")
    is_ascii = length(text) == octet_length(text)
    space_separated = regexp_replace(text, _NON_SPACE_SEPARATOR, " ")
    return lower(when(is_ascii, text).otherwise(space_separated))
