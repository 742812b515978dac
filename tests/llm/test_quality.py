"""Tests for the quality ledger, policies and ablations. The low-quality text here is synthetic."""

import re
from collections import Counter

from presslake.llm import jobs, quality
from tests.llm.support import (
    assert_no_python_udf_or_shuffle,
    collect_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    write_documents,
)

WORDS = generate_text("junk", 60).split()
FAILING_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_passages": " ".join(WORDS + WORDS[:11]) + " end.",
    "odd_word_length": " ".join(word * 4 for word in WORDS),
    "many_symbols": "# ".join(WORDS),
    "few_real_words": " 12 ".join(WORDS),
    "shouting": " ".join(WORDS).upper(),
    "broken_encoding": "\N{REPLACEMENT CHARACTER} ".join(WORDS),
    "abusive": "Idiot, worthless moron " + " ".join(WORDS),
    "repeated_lines": "\nAgain.\n".join(generate_text(seed, 9) for seed in range(9)),
    "unfinished_lines": "\n".join(WORDS),
    "bullet_lines": "\n".join(f"- {generate_text(seed, 9)}" for seed in range(9)),
    "teaser_lines": "\n".join(f"{generate_text(seed, 9)}.." for seed in range(9)),
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_reference_implementation(spark, corpus, tmp_path):
    extra_texts = [
        "a " * 8,
        "a " * 9,
        "a b c " * 30_000,
        "x\n \nx\n \nx \n",
        *FAILING_TEXTS.values(),
    ]
    docs = corpus + list(enumerate(extra_texts, 5000))
    rows = jobs.quality_verdicts(spark, write_documents(tmp_path, docs)).collect()
    assert Counter(row[:7] for row in rows) == Counter(
        (doc_id, *reference_metrics(text or "")) for doc_id, text in docs
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_each_rule_sets_its_own_bit_and_policies_differ(spark):
    docs_df = make_df(
        spark, list(enumerate([*FAILING_TEXTS.values(), generate_text(2, 20)]))
    )
    ledger_df = spark.createDataFrame(
        quality.build_ledger(docs_df).orderBy("doc_id").toArrow()
    )
    rows = quality.apply_policy(ledger_df).collect()
    assert [row.failed_rules for row in rows] == [
        *[[rule] for rule in quality.RULES],
        [],
    ]
    assert [row.failure_bits for row in rows] == [
        *[1 << bit for bit in range(len(FAILING_TEXTS))],
        0,
    ]
    rejected_counts = {
        policy: quality.apply_policy(ledger_df, policy).filter("not kept").count()
        for policy in quality.POLICIES
    }
    assert rejected_counts == {"v1": 2, "v2": 7, "v3": 8}


def test_ablations_measure_marginal_impact_of_each_rule(spark):
    few_words_mask, shouting_mask, bullet_mask, teaser_mask = (
        quality.rule_bitmask([rule])
        for rule in ("too_few_words", "shouting", "bullet_lines", "teaser_lines")
    )
    rows = [
        (0, 1),
        (few_words_mask, 2),
        (few_words_mask, 3),
        (few_words_mask | shouting_mask, 4),
        (bullet_mask, 5),
        (bullet_mask | teaser_mask, 6),
    ]
    ledger_df = spark.createDataFrame(rows, "failure_bits bigint, n_words bigint")
    assert list(map(tuple, quality.compute_ablations(ledger_df).collect())) == [
        ("too_few_words", few_words_mask, 3, 2, 5, 0, shouting_mask),
        ("shouting", shouting_mask, 1, 0, 0, few_words_mask, few_words_mask),
        ("bullet_lines", bullet_mask, 2, 1, 6, 0, teaser_mask),
        ("teaser_lines", teaser_mask, 1, 1, 6, bullet_mask, bullet_mask),
    ]


def test_verdicts_match_labels_and_ablations_run_without_documents(
    spark, sample_dir, out_dir
):
    is_kept = dict(
        jobs.quality_verdicts(spark, sample_dir, out_dir)
        .select("doc_id", "kept")
        .collect()
    )
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    lang_by_id = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    clean_accepted = [
        is_kept[i] for i, high_quality, toxic in labels if high_quality and not toxic
    ]
    low_quality_rejected = [
        not is_kept[i] for i, high_quality, _ in labels if not high_quality
    ]
    english_toxic_rejected = [
        not is_kept[i] for i, _, toxic in labels if toxic and lang_by_id[i] == "en"
    ]
    for is_correct in (clean_accepted, low_quality_rejected, english_toxic_rejected):
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
    assert jobs.quality_ablations(spark, "nowhere", out_dir).count() > 0


def test_filter_preserves_columns_and_matches_ledger(spark, corpus_dir):
    docs_df = make_df(spark, make_edge_case_documents())
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected_df = quality.apply_policy(quality.build_ledger(docs_df)).filter("kept")
    assert collect_multiset(filtered_df, "doc_id") == collect_multiset(
        expected_df, "doc_id"
    )
    assert (
        quality.compute_ablations(quality.build_ledger(make_df(spark, []))).collect()
        == []
    )
    assert_no_python_udf_or_shuffle(
        quality.build_ledger(spark.read.parquet(corpus_dir))
    )
