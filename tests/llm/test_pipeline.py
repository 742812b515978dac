"""Tests for the pipeline stages from documents to sequences. All personal data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import array_join, lit

import corpus_pipeline
from presslake import cli
from presslake.llm import quality
from presslake.llm.jobs import JOBS, quality_ablations
from presslake.sources.scratch import materialize
from tests.llm.support import (
    collect_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
    write_documents,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    shared_line = generate_text("quoted", 60)
    long_text = generate_text("long", 3000)
    texts = {
        1: f"{generate_text(1, 40)}\n{shared_line}",
        2: "too short",
        3: f"{generate_text(3, 40)}\n{shared_line}",
        4: shared_line,
        5: long_text,
        6: f"{long_text} And so on.",
        7: f"{generate_text(7, 40)} Call 212-555-0142.",
    }
    data_dir = write_documents(tmp_path, texts.items())
    docs_df = spark.read.parquet(data_dir)
    expected_dtypes = docs_df.dtypes
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        ids_per_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_per_stage == [
        [1, 3, 4, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 5, 7],
        [1, 3, 5, 7],
    ]
    output_texts = {
        row.doc_id: row.text
        for row in docs_df.filter("n_chars = length(text)").collect()
    }
    assert (output_texts[1], output_texts[3], output_texts[5]) == (
        texts[1],
        generate_text(3, 40),
        long_text,
    )
    assert "212-555-0142" not in output_texts[7]
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == output_texts.keys()


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_every_stage_handles_edge_case_rows_and_clashing_columns(spark, name, stage):
    extra_columns = {
        column: lit(None).cast("bigint")
        for column in ("n_chars", "removed_lines", "pii_kinds")
    }
    docs_df = make_df(spark, make_edge_case_documents()).withColumns(extra_columns)
    result_df = materialize(stage(spark, docs_df, "unused"))
    if name == "best_fit_packing":
        assert result_df.filter("piece = 0").count() == docs_df.count()
    else:
        num_dropped = {
            "quality_rules": 14,
            "line_dedup": 1,
            "simhash_near_dedup": 5,
            "pii": 0,
        }[name]
        assert (result_df.dtypes, result_df.count()) == (
            docs_df.dtypes,
            docs_df.count() - num_dropped,
        )


def test_run_writes_ledger_with_rejection_reasons(
    spark, tmp_path, out_dir, stored, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    valid_rows = [
        (1, generate_text(1, 40)),
        (1, generate_text(1, 40)),
        (None, generate_text(2, 40)),
    ]
    # Synthetic low-quality rows. Some share their id (or null id) with a valid row.
    low_quality_rows = [
        (1, "too short"),
        (None, None),
        (2, generate_text(3, 30).upper()),
    ]
    result_df = corpus_pipeline.run(
        spark, write_documents(tmp_path, valid_rows + low_quality_rows), out_dir
    )
    assert collect_multiset(result_df, "doc_id", "text") == Counter(valid_rows)
    ledger_df = stored(quality.LEDGER)
    rejected_df = quality.apply_policy(ledger_df).filter("not kept")
    assert collect_multiset(
        rejected_df, "doc_id", "n_words", array_join("failed_rules", " ")
    ) == Counter(
        [
            (1, 2, "too_few_words unfinished_lines"),
            (None, 0, "too_few_words"),
            (2, 30, "shouting"),
        ]
    )
    assert (
        quality.apply_policy(ledger_df, "v1").filter("kept").count()
        == len(valid_rows) + 1
    )
    ablations = quality_ablations(spark, "nowhere", out_dir).collect()
    assert [row.rule for row in ablations] == [
        "too_few_words",
        "shouting",
        "unfinished_lines",
    ]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []


def test_every_job_has_a_cli_command():
    parser = cli.build_parser({job.__name__: job for job in JOBS})
    assert (
        parser.parse_args(
            ["simhash_groups", "/data", "--max-distance", "3"]
        ).max_distance
        == 3
    )
