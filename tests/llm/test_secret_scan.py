"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from presslake.llm import jobs
from presslake.llm.corpus import read_corpus_table
from presslake.llm.markov import RandomnessModel
from presslake.llm.secret_scan import find_secrets, generate_training_samples
from tests.llm.support import (
    assert_no_python_udf_or_shuffle,
    collect_multiset,
    make_df,
    make_edge_case_documents,
    write_documents,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
EDGE_CASE_TEXTS = [
    "😀😀 \"API_KEY\" :  'abc.de' token=short secret:token:abcdefg ſecret=abcdefgh",
    f"AKIA{'A' * 15} AKIAAKIA{'7' * 12}x {'a' * 23} x{'0f' * 12}G token={'ab12' * 10}",
    f"{'c' * 24}apikey=abcdef\n" * 5000,
]


def reference_findings(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(span for _, _, span in spans)
    return (
        *map(serialized.count, REFERENCE_PATTERNS),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return RandomnessModel.fit(
        generate_training_samples(read_corpus_table(spark, sample_dir, "documents"))
    )


def test_pattern_findings_match_reference_and_prose_is_not_flagged_as_random(
    spark, corpus, tmp_path
):
    docs = corpus + list(enumerate(EDGE_CASE_TEXTS, 5000))
    result = jobs.secret_findings(spark, write_documents(tmp_path, docs))
    assert_no_python_udf_or_shuffle(result)
    rows = result.collect()
    actual = Counter(
        (*row[:-1], re.sub(r",?random:\d+:\d+", "", row.spans).lstrip(","))
        for row in rows
    )
    assert actual == Counter(
        (doc_id, *reference_findings(text)) for doc_id, text in docs
    )
    assert not [
        row for row in rows if "random" in row.spans and 100 <= (row.doc_id or 0) < 5000
    ]


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    # Fake credentials mapped to their expected counts per kind and spans.
    cases = {
        "token=abcdef": (1, 0, 0, "assign:0:12"),
        "password = abcde": (0, 0, 0, ""),
        "😀 \"API_KEY\" : 'abc.de'": (1, 0, 0, "assign:3:21"),
        f"secret=AKIA{'7' * 16}": (1, 1, 0, "assign:0:27,access:7:27"),
        f"{'c' * 23}apikey={'0f' * 12}": (1, 0, 2, "hex:0:24,assign:23:54,hex:30:54"),
    }
    result = jobs.secret_findings(spark, write_documents(tmp_path, enumerate(cases)))
    assert collect_multiset(result) == Counter(
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        for alphabet in alphabets * 200
    ]
    namespaces = (
        F,
        spark,
        spark.sparkContext,
        spark.range(1),
        pytest,
        spark.catalog,
        spark._jsc.sc(),
    )
    names = {
        name
        for namespace in namespaces
        for name in dir(namespace)
        if re.fullmatch(r"\w{16,}", name)
    }
    tokens = spark.createDataFrame(
        [(token,) for token in [*keys, *names]], "token string"
    )
    scores = dict(tokens.select("token", model.score(col("token"))).collect())
    assert sum(scores[key] > 0.5 for key in keys) >= 0.97 * len(keys)
    assert (
        sum(scores[name] > 0.5 for name in names) <= 0.03 * len(names)
        and len(names) > 100
    )


def test_model_adds_spans_outside_pattern_matches(spark, model):
    text = "é getConnectionManagerFactory xq7Zp2LmW9vKd4RtY8bN3c token=xq7Zp2LmW9vKd4RtY8bN3c"
    spans = find_secrets(make_df(spark, [(1, text)]), model).first().spans
    assert list(map(tuple, spans)) == [("random", 30, 52), ("assign", 59, 81)]


def test_whole_matches_extends_assignment_spans_and_preserves_model_spans(spark, model):
    # A fake key, both standalone and as the value of an assignment.
    docs = make_df(spark, [(1, "xq7Zp2LmW9vKd4RtY8bN3c token=xq7Zp2LmW9vKd4RtY8bN3c")])
    spans = find_secrets(docs, model, whole_matches=True).first().spans
    assert list(map(tuple, spans)) == [("random", 0, 22), ("assign", 23, 51)]


def test_handles_edge_case_rows_and_empty_input(spark, model, tmp_path):
    ids = collect_multiset(
        find_secrets(make_df(spark, make_edge_case_documents()), model).filter(
            "spans is not null"
        ),
        "doc_id",
    )
    assert ids == Counter((doc_id,) for doc_id, _ in make_edge_case_documents())
    assert jobs.secret_findings(spark, write_documents(tmp_path, [])).collect() == []
