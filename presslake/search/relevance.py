"""Language-aware search, ranked by BM25F (Robertson, Zaragoza and Taylor, CIKM 2004)."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    nullifzero,
    size,
    sort_array,
)

from presslake.functions.english import STOP_WORDS, stem
from presslake.functions.text import split_words, tokenize_words
from presslake.operators.joins import null_safe_join
from presslake.operators.ordered import with_row_number
from presslake.search.scoring import EDITORIAL_WEIGHTS, extract_field_texts
from presslake.sources.scratch import materialize
from presslake.sources.tables import read_table

# K1 controls term frequency saturation, measured in weighted occurrences. B controls length
# normalization: how strongly occurrences in longer-than-average fields are discounted.
BM25_K1 = 6.0
BM25_B = 0.75


def search_stemmed_relevance(
    spark: SparkSession, data_dir: str, text: str = "the technologies and innovations"
) -> DataFrame:
    """Return documents matching any query term after English stemming, ranked by relevance.

    Stop words are ignored. Rare terms score higher than common ones, and matches in short fields
    score higher than matches in long ones.
    """
    documents = read_table(spark, data_dir, "article_docs")
    scores = score_relevance(documents, set(split_words(text)) - STOP_WORDS)
    return (
        with_row_number(scores, [], [desc("score"), "doc_id"], "place")
        .join(documents, "doc_id")
        .select("place", "doc_id", "title", "category", "score", "matched_stems")
        .orderBy("place")
    )


def score_relevance(documents: DataFrame, terms: Collection[str]) -> DataFrame:
    """Return ``doc_id``, BM25F ``score`` and ``matched_stems`` for documents matching any term."""
    # Stemming preserves the first letter, so it is safe to prefilter tokens by that letter.
    first_letters = sorted({term[0] for term in terms})
    tokenized = extract_field_texts(documents, EDITORIAL_WEIGHTS).withColumn(
        "words", tokenize_words("text")
    )
    fields = materialize(
        tokenized.select(
            "doc_id",
            "field",
            "weight",
            size("words").alias("length"),
            F.filter("words", lambda word: word.substr(1, 1).isin(first_letters)).alias(
                "candidates"
            ),
        )
    )
    candidates = fields.withColumn("word", explode("candidates"))
    field_stats = fields.groupBy("field").agg(
        avg(nullifzero("length")).alias("usual_length"), count("*").alias("documents")
    )
    length_norm = 1 - BM25_B + BM25_B * col("length") / col("usual_length")
    term_frequencies = materialize(
        candidates.join(materialize(_find_stem_matches(terms, candidates)), "word")
        .join(broadcast(field_stats), "field")
        .groupBy("doc_id", "stem", "documents")
        .agg(F.sum(col("weight") / length_norm).alias("frequency"))
    )
    doc_frequencies = term_frequencies.groupBy("stem").agg(count("*").alias("matching"))
    idf = log((col("documents") + 1) / (col("matching") + 0.5))
    term_score = idf * col("frequency") / (col("frequency") + BM25_K1)
    return (
        null_safe_join(term_frequencies, broadcast(doc_frequencies), ["stem"])
        .groupBy("doc_id")
        .agg(
            F.round(F.sum(term_score), 6).alias("score"),
            sort_array(collect_list("stem")).alias("matched_stems"),
        )
    )


def _find_stem_matches(terms: Collection[str], candidates: DataFrame) -> DataFrame:
    """Return ``word`` and ``stem`` for candidates that share a stem with a query term.

    Candidates are deduplicated first so that each word is stemmed only once.
    """
    query_word = explode(lit(sorted(terms)).cast("array<string>")).alias("word")
    stem_expr = stem("word").alias("stem")
    query_stems = candidates.sparkSession.range(1).select(query_word).select(stem_expr)
    return materialize(
        candidates.select("word").distinct().select("word", stem_expr)
    ).join(query_stems, "stem", "left_semi")
