"""Document quality rules recorded as a ledger of failure bitmasks, using only built-in functions.

A single pass over the text computes each document's metrics and sets one bit per failed rule.
Policies and ablations then read only the narrow ledger, so evaluating another policy on a corpus
costs one bitmask operation per document and does not rescan the text.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bit_or,
    btrim,
    col,
    concat_ws,
    create_map,
    explode,
    get,
    least,
    length,
    lit,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from presslake.functions.columns import matching_condition_names
from presslake.llm.corpus import row_key, text_or_empty, join_decisions
from presslake.llm.expressions import (
    ASCII_WHITESPACE,
    WORD_PATTERN,
    bind_once,
    matches,
    total,
)
from presslake.llm.lexicon import ABUSIVE_WORDS, extract_lexicon_words
from presslake.sources.store import Store

LEDGER = "quality_ledger"
_WINDOW_WORDS = 8

# Failure conditions on a document's metrics. Position determines the bit, so add new rules last.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m.n_words < 20,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "odd_word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 12 * m.n_words),
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "few_real_words": lambda m: 100 * m.n_letterless_words > 40 * m.n_words,
    "shouting": lambda m: 100 * m.n_capitals > 40 * m.word_chars,
    "broken_encoding": lambda m: 100 * m.n_broken_chars > m.word_chars,
    "abusive": lambda m: (m.n_abusive_words >= 3)
    & (200 * m.n_abusive_words > m.n_words),
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "unfinished_lines": lambda m: 100 * m.n_finished_lines < 12 * m.n_lines,
    "bullet_lines": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "teaser_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the combined bitmask of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        minor_failures = bit_count(failure_bits.bitwiseAND(rule_bitmask(self.minor)))
        return (failure_bits.bitwiseAND(rule_bitmask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


_BASE_RULES = ("too_few_words", "repeated_passages")
_NOISE_RULES = (
    "odd_word_length",
    "many_symbols",
    "few_real_words",
    "shouting",
    "broken_encoding",
)
_LAYOUT_RULES = ("repeated_lines", "unfinished_lines", "bullet_lines", "teaser_lines")

# A policy version must not change once a corpus has been built with it.
POLICIES = {
    "v1": Policy(_BASE_RULES),
    "v2": Policy(_BASE_RULES + _NOISE_RULES, _LAYOUT_RULES, tolerated=1),
    "v3": Policy(_BASE_RULES + _NOISE_RULES + ("abusive",), _LAYOUT_RULES, tolerated=1),
}
BASE_POLICY, CURRENT_POLICY = "v1", "v3"


def build_ledger(
    docs: DataFrame, abusive_words: Sequence[str] = ABUSIVE_WORDS, keyed: bool = False
) -> DataFrame:
    """Return ``doc_id``, all metrics and ``failure_bits`` for each (``doc_id``, ``text``) row.

    Each row is evaluated independently on its full text, regardless of its id or any duplicates.
    Null or empty text gets 0 for every metric and fails ``too_few_words``. Other columns are
    ignored, and empty input yields an empty ledger. The ``abusive`` rule checks the density of
    ``abusive_words``, so a single occurrence does not trigger it. If ``keyed`` is true, a ``key``
    column is added to distinguish texts that share an id.
    """
    metrics = _compute_text_metrics(text_or_empty(), abusive_words)
    id_columns = ["doc_id", "key"] if keyed else ["doc_id"]
    docs = docs.withColumn("key", row_key("doc_id", "text")) if keyed else docs
    with_metrics = docs.select(*id_columns, explode(array(metrics)).alias("measures"))
    bits = _failure_bits(col("measures")).alias("failure_bits")
    return with_metrics.select(*id_columns, "measures.*", bits)


def apply_policy(ledger: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """Add the ``policy`` version, its ``kept`` flag and the ``failed_rules`` names to a ledger."""
    bits = col("failure_bits")
    failed_rules = matching_condition_names(
        {rule: bits.bitwiseAND(rule_bitmask([rule])) != 0 for rule in RULES}
    )
    return ledger.withColumns(
        {
            "policy": lit(version),
            "kept": POLICIES[version].keeps(bits),
            "failed_rules": failed_rules,
        }
    )


def filter_by_quality(
    docs: DataFrame,
    version: str = CURRENT_POLICY,
    abusive_words: Sequence[str] = ABUSIVE_WORDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the ledger for all rows and return the rows that pass the policy, with all columns.

    The ledger is written to the ``LEDGER`` table in ``out_dir``, or in a scratch folder by default.
    Rows with a duplicate or null id are evaluated on their own text. Duplicate rows are preserved.
    """
    table = Store(docs.sparkSession, out_dir).table(LEDGER)
    ledger = table.rebuild(build_ledger(docs, abusive_words, keyed=True))
    passing_keys = apply_policy(ledger, version).filter("kept").select("key")
    return join_decisions(
        docs, row_key("doc_id", "text"), passing_keys, "left_semi"
    ).select("row.*")


def compute_ablations(ledger: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """Count each rule's failures, and the documents and words a policy would recover without it.

    Rules with no failures are omitted. ``always_with`` and ``ever_with`` are bitmasks of the other
    rules failed by all and by any of the failing documents, respectively. A rule that always
    co-occurs with a fatal rule is redundant and can be retired.
    """
    bits = col("failure_bits")
    rule_mask = col("mask")
    pattern_counts = ledger.groupBy(bits).agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )
    masks = create_map(
        *[lit(part) for rule in RULES for part in (rule, rule_bitmask([rule]))]
    )
    by_rule = pattern_counts.select("*", explode(masks).alias("rule", "mask"))
    other_bits = bits.bitwiseXOR(rule_mask)
    is_recovered = POLICIES[version].keeps(other_bits) & ~POLICIES[version].keeps(bits)
    return (
        by_rule.filter(bits.bitwiseAND(rule_mask) != 0)
        .groupBy("rule", "mask")
        .agg(
            F.sum("n").alias("failing_documents"),
            F.sum(when(is_recovered, col("n")).otherwise(0)).alias("rescued_documents"),
            F.sum(when(is_recovered, col("words")).otherwise(0)).alias("rescued_words"),
            bit_and(other_bits).alias("always_with"),
            bit_or(other_bits).alias("ever_with"),
        )
        .orderBy("mask")
    )


def _failure_bits(metrics: Column) -> Column:
    bits = (
        when(fails(metrics), rule_bitmask([rule])).otherwise(0)
        for rule, fails in RULES.items()
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits, lit(0).cast("bigint"))


def _compute_text_metrics(text: Column, abusive_words: Sequence[str]) -> Column:
    def count_matching(parts: Column, pattern: str) -> Column:
        return size(F.filter(parts, lambda part: part.rlike(pattern)))

    def count_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{pattern}+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        line_ends = transform(
            lines, lambda line: right(btrim(line, lit(ASCII_WHITESPACE)), lit(3))
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_letterless_words": count_matching(words, r"^\P{L}*+$"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_broken_chars": count_chars(r"[\x00-\x08\x0E-\x1F\uFFFD]"),
            "n_abusive_words": size(
                F.filter(
                    extract_lexicon_words(text), lambda word: word.isin(*abusive_words)
                )
            ),
            "n_lines": size(lines),
            "n_finished_lines": count_matching(line_ends, r"""[.!?"'”’»。！？]$"""),
            "n_bullet_lines": count_matching(lines, r"^\s*[-*•‣◦]"),
            "n_ellipsis_lines": count_matching(line_ends, r"(\.\.\.|…)$"),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        matches(text, WORD_PATTERN),
        lambda words: bind_once(non_blank_lines, partial(build_metrics, words)),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts short-circuit because their n-gram hashes are all distinct. For the rest, the
    n-grams themselves are sorted and compared.
    """
    starts = sequence(lit(1), size(words) - (_WINDOW_WORDS - 1))

    def ngram_at(start: Column) -> Column:
        return concat_ws(" ", F.slice(words, start, _WINDOW_WORDS))

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        repeated = F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram["words"] == get(sorted_ngrams, i - 1)["words"])
            | (ngram["words"] == get(sorted_ngrams, i + 1)["words"]),
        )
        return sort_array(repeated["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda start, i: least(start - get(positions, i - 1), lit(_WINDOW_WORDS)),
        )
        return total(increments)

    hashes = transform(starts, lambda start: xxhash64(ngram_at(start)))
    ngrams = transform(
        starts,
        lambda start: struct(ngram_at(start).alias("words"), start.alias("start")),
    )
    return (
        when(size(words) <= _WINDOW_WORDS, 0)
        .when(size(array_distinct(hashes)) == size(starts), 0)
        .otherwise(
            bind_once(
                bind_once(sort_array(ngrams), find_repeated_starts), count_covered_words
            )
        )
    )
