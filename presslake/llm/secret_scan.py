"""Detect credentials in text using only built-in functions.

Three regexes match secrets with a known format. Any other long token is flagged if a pair of
character-level Markov chains classifies it as a random string rather than an ordinary identifier.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
)

from presslake.llm.corpus import bounded_sample, text_or_empty
from presslake.llm.expressions import (
    bind_once,
    regexp_match_spans,
    matches,
    prefix_scan,
)
from presslake.llm.markov import RandomnessModel


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose trailing ``group`` is a secret if it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"

_CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"

# Common programming terms, so that even a prose-only corpus yields realistic identifiers.
_PROGRAMMING_WORDS = """
abstract account adapter address application array async attribute auth base buffer build bundle
cache callback channel check child class client column com command config connection content
context controller count create current data date debug default delete document download driver
element engine entry error event exception export factory field file filter format function get
handler header html http id image import index info init input instance interface item java json
key layout length lib line list listener load local log main manager map max message method min
model module name node number object open option output package page parse path pool process
project property provider proxy public query queue read release request resource response result
row schema search server service session set size source src start state status stream string
system table target task template test text thread time type update url user util value version
view window worker write
"""


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = 0.5,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), ordered by start, then kind.

    Offsets are in code points and ``end`` is exclusive. A span covers only the secret, which for
    an assignment is the value; with ``whole_matches`` it starts at the assignment's keyword.
    A token of 16 or more characters that contains a letter is reported as ``random`` if it scores
    above ``min_bits`` and is not contained in another span.

    Each row is scanned independently and in full, regardless of its id or any duplicates. Null or
    empty text has no spans, other columns are ignored, and empty input yields an empty result.
    """
    text = text_or_empty()

    def find_pattern_spans(spec: SecretPattern) -> Column:
        def secret_length(span: Column) -> Column:
            return length(regexp_extract(span["value"], spec.pattern, spec.group))

        def trim_to_secret(span: Column) -> Column:
            return span.withField("start", span["end"] - secret_length(span))

        match_spans = regexp_match_spans(text, spec.pattern)
        valid_spans = F.filter(
            match_spans, lambda span: secret_length(span) >= spec.min_length
        )
        return valid_spans if whole_matches else transform(valid_spans, trim_to_secret)

    def label_spans(kind_spans: Column, rank: int, kind: str) -> Column:
        return transform(
            kind_spans,
            lambda span: struct(
                span["start"].alias("start"),
                lit(rank).alias("rank"),
                span["end"].alias("end"),
                lit(kind).alias("kind"),
            ),
        )

    by_kind = {spec.kind: find_pattern_spans(spec) for spec in SECRET_PATTERNS}
    by_kind[RANDOM_KIND] = F.filter(
        regexp_match_spans(text, _CANDIDATE_PATTERN),
        lambda span: span["value"].rlike("[A-Za-z]")
        & (model.score(span["value"]) > min_bits),
    )
    ranked = [
        label_spans(kind_spans, rank, kind)
        for rank, (kind, kind_spans) in enumerate(by_kind.items())
    ]
    spans = transform(
        bind_once(sort_array(concat(*ranked)), _drop_covered_random_spans),
        lambda span: struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return docs.select("doc_id", spans.alias("spans"))


def _drop_covered_random_spans(spans: Column) -> Column:
    def drop_covered(running_max_end: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != RANDOM_KIND)
            | (span["end"] > coalesce(get(running_max_end, i - 1), lit(0))),
        )

    return bind_once(prefix_scan(spans["end"], greatest), drop_covered)


def generate_training_samples(
    docs: DataFrame, max_docs: int = 2000, samples_per_doc: int = 20
) -> DataFrame:
    """Generate (``token``, ``is_random``) training rows for use when no hand-labelled data exists.

    Up to ``max_docs`` texts each yield up to ``samples_per_doc`` tokens per label. Non-random
    tokens join corpus words or programming terms using common naming conventions. Random tokens
    are digests in common key encodings.
    """
    sampled_docs = bounded_sample(docs.select("doc_id", "text"), max_docs, "doc_id")
    phrases = matches(
        text_or_empty(), "[A-Za-z]{1,30}(?:[^A-Za-z]{1,3}[A-Za-z]{1,30}){2}"
    )
    seeds = sampled_docs.select(
        "doc_id", posexplode(F.slice(phrases, 1, samples_per_doc))
    ).select(
        sha2(concat_ws(" ", "doc_id", "pos", "col"), 256).alias("digest"),
        lower(regexp_replace("col", "[^A-Za-z]+", " ")).alias("phrase"),
    )
    sample_pair = array(
        struct(
            _generate_identifier(col("phrase")).alias("token"),
            lit(False).alias("is_random"),
        ),
        struct(_key(col("digest")).alias("token"), lit(True).alias("is_random")),
    )
    return seeds.select(inline(sample_pair))


def _choose_by_hash(options: Column, salt: str) -> Column:
    return get(options, pmod(F.hash("digest", lit(salt)), size(options)))


def _generate_identifier(phrase: Column) -> Column:
    terms = split(lit(" ".join(_PROGRAMMING_WORDS.split())), " ")
    technical_phrase = concat_ws(
        " ", *[_choose_by_hash(terms, f"term {i}") for i in range(3)]
    )
    suffixes = split(
        lit(",,,,,,,,,,,,,,,, 1, 2, v2, v3, 10, 32, 64, 256, 2019, 2024"), ","
    )
    words = concat(
        _choose_by_hash(array(phrase, technical_phrase), "origin"),
        _choose_by_hash(suffixes, "suffix"),
    )
    styles = [(words, separator) for separator in ("", "_", "-", "/")]
    styles += [(initcap(words), ""), (initcap(words), ""), (upper(words), "_")]
    variants = [replace(cased, lit(" "), lit(separator)) for cased, separator in styles]
    return _choose_by_hash(array(*variants), "style")


def _key(digest: Column) -> Column:
    base64 = F.base64(unhex(digest))
    alnum = translate(base64, "+/=", "")
    hexadecimal = substring(digest, 1, 32)
    encodings = [
        hexadecimal,
        upper(hexadecimal),
        base64,
        translate(base64, "+/=", "-_"),
    ]
    return _choose_by_hash(
        array(*encodings, alnum, upper(alnum), lower(alnum)), "encoding"
    )
