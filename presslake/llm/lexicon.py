"""Abusive word lexicons: a short built-in English list and words learned from toxicity labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    lower,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from presslake.llm.corpus import bounded_sample, text_or_empty
from presslake.llm.expressions import matches
from presslake.sources.scratch import materialize

# English insults and profanities.
ABUSIVE_WORDS = """
asshole bastard bitch clown cunt disgusting dumb dumbass fuck fucking idiot idiots imbecile loser
losers moron morons pathetic scum shit slut stupid trash whore worthless
""".split()

# A learned word must occur mostly in toxic texts and reach a log-likelihood ratio (natural log) of
# _MIN_EVIDENCE against the base rate. Tokens longer than _MAX_WORD_LENGTH are ignored.
_MIN_TOXIC_SHARE = 0.75
_MIN_EVIDENCE = 9.0
_MAX_WORD_LENGTH = 64

# Near-duplicates are detected by their bottom-k shingle hashes, which mostly survive small edits.
_SHINGLE_WORDS = 5
_SIGNATURE_SIZE = 8


def extract_lexicon_words(text: Column) -> Column:
    """Tokenize text into lowercase words, the form used by lexicon entries."""
    return matches(lower(text), r"\p{L}+")


def learn_abusive_words(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 10_000,
    max_words: int = 2_000,
) -> list[str]:
    """Return up to ``max_words`` words, in any language, that distinguish toxic texts.

    Fits on the full texts of at most ``sample_size`` ids whose ``toxic`` value in ``labels`` is 0
    or 1, and ranks words by binomial log-likelihood ratio. A duplicated id counts once, and is
    toxic if any of its labels is. Exact and near-duplicate texts also count once; otherwise every
    word of a heavily duplicated toxic text would be learned as abusive. Null ids, labels and texts
    are ignored, as are other columns. Returns an empty list unless both classes are present.
    """
    doc_labels = (
        labels.filter(isnotnull("doc_id") & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = broadcast(bounded_sample(doc_labels, sample_size, "doc_id"))
    labelled = docs.select("doc_id", "text").join(sample, "doc_id")
    examples = _deduplicate_sample(labelled)
    (base_rate,) = examples.agg(avg("toxic")).first()
    if base_rate in (None, 0, 1):
        return []

    def kl_term(observed: Column, expected: float) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    toxic_share = col("share")
    llr = col("texts") * (
        kl_term(toxic_share, base_rate) + kl_term(1 - toxic_share, 1 - base_rate)
    )
    significant_words = (
        examples.select("toxic", explode("words").alias("word"))
        .filter(length("word") <= _MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(count("*").alias("texts"), avg("toxic").alias("share"))
        .filter(
            (toxic_share >= max(_MIN_TOXIC_SHARE, base_rate)) & (llr >= _MIN_EVIDENCE)
        )
    )
    return [
        row.word
        for row in significant_words.orderBy(llr.desc(), "word").take(max_words)
    ]


def _deduplicate_sample(labelled: DataFrame) -> DataFrame:
    """Drop exact and near-duplicate texts and return the distinct ``words`` of each remaining one.

    A text is kept if it has the lowest ``doc_id`` for more than half of its signature hashes.
    The broadcast table has at most one row per sampled id.
    """
    starts = sequence(lit(1), greatest(size("runs") - _SHINGLE_WORDS + 1, lit(1)))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice("runs", start, _SHINGLE_WORDS))
    )
    signature = F.slice(sort_array(array_distinct(hashes)), 1, _SIGNATURE_SIZE)
    examples = materialize(
        labelled.withColumn(
            "runs", explode(array(extract_lexicon_words(text_or_empty())))
        )
        .select(
            "doc_id",
            "toxic",
            array_distinct("runs").alias("words"),
            signature.alias("marks"),
        )
        .dropDuplicates(["doc_id"])
    )
    first_seen_counts = (
        examples.select("doc_id", explode("marks").alias("mark"))
        .groupBy("mark")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(count("*").alias("owned"))
    )
    return examples.join(broadcast(first_seen_counts), "doc_id").filter(
        2 * col("owned") > size("marks")
    )
