"""Tests for learning abusive words from labels. The insults here are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from presslake.llm.lexicon import learn_abusive_words
from tests.llm.support import (
    make_df,
    make_edge_case_documents,
    generate_text,
    write_documents,
)

INSULTS = "Grürk, du zöff grürk!"
TOXIC = {doc_id: int(doc_id % 10 == 0) for doc_id in range(100, 200)}
TEXTS = [
    (i, f"{generate_text(i, 30)} du {INSULTS * toxic}") for i, toxic in TOXIC.items()
]


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def test_learns_only_words_common_to_many_toxic_documents(spark):
    docs_df = make_df(spark, TEXTS + TEXTS[:1] * 9 + make_edge_case_documents())
    edge_case_labels = [
        (None, 1),
        (0, 1),
        (1, 0),
        (12, 0),
        (40, None),
        (41, 7),
        *[(100, 0)] * 9,
    ]
    labels_df = make_labels_df(spark, [*TOXIC.items(), *edge_case_labels])
    assert learn_abusive_words(docs_df, labels_df) == ["grürk", "zöff"]


def test_ignores_benign_words_in_heavily_duplicated_toxic_document(spark):
    toxic_text = f"{generate_text('rant', 200)} {INSULTS}"
    duplicates = [
        (i, f"{toxic_text} {generate_text(i, 3) * (i % 2)}") for i in range(200, 250)
    ]
    labels_df = make_labels_df(
        spark, [*TOXIC.items(), *[(i, 1) for i, _ in duplicates]]
    )
    assert learn_abusive_words(make_df(spark, TEXTS + duplicates), labels_df) == [
        "grürk",
        "zöff",
    ]


def test_learns_nothing_without_both_label_classes(spark):
    for rows in ([], [(100, 1), (110, 1)]):
        assert (
            learn_abusive_words(make_df(spark, TEXTS), make_labels_df(spark, rows))
            == []
        )


def test_learned_words_filter_unlabelled_abusive_documents(spark, tmp_path):
    unlabelled = [
        (1, f"{generate_text(1, 30)} {INSULTS}"),
        (2, f"{generate_text(2, 30)} Only one zöff."),
    ]
    data_dir = write_documents(tmp_path, TEXTS + unlabelled)
    labels = {"doc_id": list(TOXIC), "toxic": pa.array(TOXIC.values(), pa.int32())}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.drop_low_quality(spark, docs_df, data_dir).collect()
    }
    assert retained_ids == {
        2,
        *(doc_id for doc_id, toxic in TOXIC.items() if not toxic),
    }
