"""Tests for token counting, byte-pair encoding and packing against reference tokenizers."""

import hashlib
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from presslake.llm import bpe, jobs, packing
from presslake.llm.token_counts import count_tokens
from presslake.llm.vocabularies import Vocabulary, library_encoder
from tests.llm.support import collect_multiset, make_df, make_edge_case_documents

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [*"ab1.,!_=<|'s   \n\n\t\r\x1f\x85\xa0 ▁　́é漢😀", "<|endoftext|>", "<s>"]

load_vocabulary = cache(Vocabulary.load)


@cache
def library(file):
    content = load_vocabulary(file).content
    if file == PIECES:
        return SentencePieceProcessor(model_proto=content)
    return Tokenizer.from_buffer(content)


def reference_token_ids(file, text):
    if file == PIECES:
        return library(file).encode(text or "")
    return library(file).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("file", [BYTES, WORDS, PIECES])
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(file, texts):
    encoded = library_encoder(load_vocabulary(file)).packed_ids(pa.array(texts))
    assert encoded.to_pylist() == [
        pack_token_ids(reference_token_ids(file, text)) for text in texts
    ]


def test_token_counts_match_reference_tokenizer(spark, corpus, corpus_dir, many_tasks):
    counts = [
        (i, len((text or "").encode()), len(reference_token_ids(PIECES, text)))
        for i, text in corpus
    ]
    expected = Counter((*row, row[2] > 4096, False) for row in counts)
    assert collect_multiset(jobs.document_token_counts(spark, corpus_dir)) == expected


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, out_dir):
    def count_with_cache(file, *texts):
        result = count_tokens(
            make_df(spark, list(enumerate(texts))), load_vocabulary(file), out_dir
        )
        counts = [
            (row.n_tokens, row.cached) for row in result.orderBy("doc_id").collect()
        ]
        return counts, spark.read.parquet(out_dir).count()

    assert count_with_cache(WORDS, "a b", "a b", None) == (
        [(2, False), (2, False), (0, False)],
        2,
    )
    assert count_with_cache(WORDS, "a \n b", "", "c") == (
        [(2, True), (0, True), (1, False)],
        3,
    )
    assert count_with_cache(BYTES, "a b", "a \n b") == ([(2, False), (4, False)], 5)
    assert count_with_cache(BYTES) == ([], 5)


def test_bpe_round_trip_matches_reference_tokenizer(spark, corpus, corpus_dir):
    expected = Counter()
    for doc_id, text in corpus:
        ids = reference_token_ids(WORDS, text)
        payloads = (
            pack_token_ids(ids),
            library(WORDS).decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ] += 1
    assert collect_multiset(jobs.bpe_round_trip(spark, corpus_dir)) == expected


def test_byte_level_round_trip_is_lossless(spark):
    encoded = bpe.encode(
        make_df(spark, make_edge_case_documents()), load_vocabulary(BYTES)
    )
    actual = collect_multiset(
        bpe.decode(encoded, load_vocabulary(BYTES)), "doc_id", "ids", "decoded"
    )
    assert actual == Counter(
        (i, pack_token_ids(reference_token_ids(BYTES, t)), t or "")
        for i, t in make_edge_case_documents()
    )


def test_bpe_handles_invalid_ids_empty_input_and_unsupported_vocabulary(spark):
    ids = [447, 4_000_000_000, 64, 50257]
    encoded = spark.createDataFrame(
        [(pack_token_ids(ids), 1), (None, 2)], "ids binary, decoded int"
    )
    texts = [
        row.decoded for row in bpe.decode(encoded, load_vocabulary(BYTES)).collect()
    ]
    assert texts == [library(BYTES).decode(ids), ""]
    assert bpe.encode(make_df(spark, []), load_vocabulary(BYTES)).collect() == []
    with pytest.raises(ValueError, match="plain BPE"):
        bpe.encode(make_df(spark, []), load_vocabulary(PIECES))


def test_newly_formed_lower_rank_pair_is_merged_first():
    merges = bpe.Merges([(10, 1, 11), (1, 1, 10)])
    assert merges.applied_to([[1, 1, 1, 1], [1], [], [1, 1]]) == [
        [11, 1],
        [1],
        [],
        [10],
    ]


def test_all_pieces_are_packed_efficiently_and_contiguously(spark, corpus, corpus_dir):
    expected = Counter()
    for doc_id, text in corpus:
        ids = [*reference_token_ids(BYTES, text), 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected[
                doc_id,
                piece,
                start,
                end - start,
                zlib.crc32(pack_token_ids(ids[start:end])),
            ] += 1
    rows = jobs.packed_documents(spark, corpus_dir).orderBy("offset").collect()
    assert Counter(row[:5] for row in rows) == expected
    seq_lengths = defaultdict(int)
    for row in rows:
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        max(seq_lengths.values()) == 1024
        and len(seq_lengths) < 1.02 * sum(seq_lengths.values()) / 1024
    )


def test_best_fit_respects_capacity_limits_and_weights():
    def assign_sequences(lengths, **capacity):
        return packing.best_fit(
            lengths, packing.SequenceCapacity(tokens=10, **capacity)
        )[0].tolist()

    assert assign_sequences([7, 6, 4, 3]) == [0, 1, 1, 0]
    assert assign_sequences([1, 1, 1], documents=2) == [0, 0, 1]
    assert assign_sequences([5, 5, 3], attention=40) == [0, 1, 0]
    assert assign_sequences([8, 5, 4, 1]) == [0, 1, 1, 1]
    assert assign_sequences([8, 5, 4, 1], weights=(0, 0, 1)) == [0, 1, 1, 0]
    with pytest.raises(ValueError, match="fits no sequence"):
        assign_sequences([7], attention=40)


def test_sharded_packing_builds_valid_sequences_and_avoids_skew_on_duplicates(
    spark, many_tasks
):
    capacity = packing.SequenceCapacity(tokens=64, documents=4, attention=2500)
    docs = make_edge_case_documents()[:11] + [(7, "the same row again")] * 600
    pieces = packing.split_into_pieces(
        make_df(spark, docs), load_vocabulary(BYTES), 2, capacity.longest_piece
    )
    sequences = packing.assemble_sequences(
        packing.pack_pieces(pieces, capacity, pieces_per_shard=100)
    ).collect()
    assert sum(len(row.ids) for row in sequences) == sum(
        4 * len(reference_token_ids(BYTES, t)) + 4 for _, t in docs
    )
    for row in sequences:
        assert len(row.ids) == 4 * sum(row.lengths) <= 4 * 64
        assert (
            len(row.doc_ids) <= 4 and sum(length**2 for length in row.lengths) <= 2500
        )
    assert (
        max(Counter(row.sequence_id >> 32 for row in sequences).values())
        < len(sequences) / 4
    )


def test_packing_preserves_conflicting_columns_and_handles_empty_input(spark):
    def make_pieces_df(rows):
        df = make_df(spark, rows, doc_id=pa.int64(), piece=pa.int32(), size=pa.int64())
        return df.drop("length").withColumnRenamed("size", "length")

    packed = packing.pack_pieces(make_pieces_df([(1, 0, 5), (None, None, None)]))
    assert collect_multiset(packed, "doc_id", "shard", "offset") == Counter(
        [(1, "shard", 0), (None, "shard", 5)]
    )
    assert packing.pack_pieces(make_pieces_df([])).collect() == []
