"""Tests for removing duplicate blocks of lines and the patience diff that finds them."""

import random
from collections import Counter
from itertools import chain

from presslake.llm import jobs
from presslake.llm.line_dedup import remove_repeated_blocks
from presslake.llm.patience import find_common_blocks, find_moved_blocks
from tests.llm.support import (
    collect_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tests.support.metrics import logged_tasks


def test_unique_lines_anchor_the_alignment():
    assert find_common_blocks("a}b}c}", "x}a}b}y}") == [range(2, 6), range(7, 8)]
    assert find_common_blocks("abc", "xyz") == find_common_blocks("", "abc") == []


def test_aligns_inputs_without_unique_lines():
    assert find_common_blocks("ababab", "xababx") == [range(1, 5)]
    assert find_common_blocks("a" * 50_000, "a" * 60_000) == [range(50_000)]


def test_finds_moved_blocks_in_linear_time():
    assert list(find_moved_blocks("abcde", "deabc", {2, 3, 4})) == [range(2)]
    assert (
        len(list(find_moved_blocks(range(30_000), range(30_000)[::-1], ()))) == 30_000
    )


def test_removes_duplicate_blocks_from_later_documents(spark, many_tasks):
    a, b, c, d, e = (generate_text(seed, 30) for seed in "abcde")
    shared_block = "\n".join(generate_text(seed, 3) for seed in range(12))
    cases = {
        1: (f"{a}\n{b}\nGoodbye", None),
        2: (f"{c}\n  {a}\r\n\n{b}\n{d}", f"{c}\n{d}"),
        3: (f"{e}\nGoodbye", e),
        4: (f"{b}\nmine\n{a}", "mine"),
        5: (f"{a}\n{b}\nGoodbye", ""),
        6: ("\n".join(reversed(shared_block.split("\n"))), None),
        7: (f"First\n{shared_block}", "First"),
        8: (f"Second\n{shared_block}\nlast\n{e}", "Second\nlast"),
        9: ("Goodbye", ""),
        10: ("Goodbye", ""),
    }
    docs_df = make_df(spark, [(i, original) for i, (original, _) in cases.items()])
    rows_by_id = {row.doc_id: row for row in remove_repeated_blocks(docs_df).collect()}
    for doc_id, (original, expected) in cases.items():
        assert rows_by_id[doc_id].text == (
            original if expected is None else expected
        ), doc_id
    assert (rows_by_id[1].removed_lines, rows_by_id[2].removed_lines) == ([], [1, 2, 3])


def test_removes_short_duplicate_lines_with_or_without_shared_long_line(spark):
    long_line = generate_text("long", 30)
    short_line = generate_text("rare", 8)
    cases = {
        1: (
            f"{long_line}\none\n{short_line}\nHi",
            f"{long_line}\none\n{short_line}\nHi",
        ),
        2: (f"two\n{short_line}\ntwo", "two\ntwo"),
        3: (f"{long_line}\nthree\nHi", "three"),
        4: ("Hi\nfour\nHi\nHi", "four"),
    }
    docs_df = make_df(spark, [(i, original) for i, (original, _) in cases.items()])
    texts = dict(remove_repeated_blocks(docs_df).select("doc_id", "text").collect())
    assert texts == {i: expected for i, (_, expected) in cases.items()}


def test_removes_duplicate_lines_regardless_of_order_or_frequency(spark):
    rng = random.Random(1)
    texts = [["a", "b", "a"], ["a", "b"] * 200]
    texts += [[str(rng.randrange(n * n)) for _ in range(10 * n)] for n in range(1, 40)]
    docs_df = make_df(spark, list(enumerate(map("\n".join, texts))))
    removed = dict(
        remove_repeated_blocks(docs_df).select("doc_id", "removed_lines").collect()
    )
    for doc_id, lines in enumerate(texts):
        seen = set().union(*texts[:doc_id])
        assert removed[doc_id] == [
            n for n, line in enumerate(lines) if line in seen
        ], doc_id


def test_removes_blank_lines_within_block_spanning_sections(spark):
    passage = "\n\n".join(map(str, range(300)))
    docs_df = make_df(spark, [(1, passage), (2, f"Top\n{passage}\nEnd"), (3, passage)])
    texts = dict(remove_repeated_blocks(docs_df).select("doc_id", "text").collect())
    assert texts == {1: passage, 2: "Top\nEnd", 3: ""}


def test_keeps_frequent_passage_only_in_first_document(spark, many_tasks):
    passage = "\n".join(generate_text(f"passage {line}", 10) for line in range(6))
    docs_df = make_df(
        spark, [(i, f"{generate_text(i, 9)}\n{passage}") for i in range(600)]
    )
    texts = dict(remove_repeated_blocks(docs_df).select("doc_id", "text").collect())
    assert texts == {
        i: generate_text(i, 9) + ("" if i else f"\n{passage}") for i in range(600)
    }


def test_shuffle_size_is_bounded_for_documents_with_thousands_of_matches(
    spark, many_tasks, tmp_path
):
    first_doc_lines, last_doc_lines = (
        [generate_text(f"{prefix} {n}", 30) for n in range(2000)] for prefix in "qc"
    )
    single_line_docs = list(enumerate(first_doc_lines + last_doc_lines, 1))
    rows = [
        (0, "\n".join(first_doc_lines)),
        *single_line_docs,
        (5000, "\n".join(["Preface", *last_doc_lines])),
    ]
    docs_df = spark.read.parquet(write_documents(tmp_path, rows))
    with logged_tasks(spark, tmp_path / "log") as stages:
        texts = dict(remove_repeated_blocks(docs_df).select("doc_id", "text").collect())
    assert texts == dict(rows) | dict.fromkeys(range(1, 2001), "") | {5000: "Preface"}
    tasks = chain.from_iterable(stages.values())
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < 10 * sum(len(text) for _, text in rows)


def test_finds_duplicate_blocks_and_documents_across_section_boundaries(spark):
    def make_lines(prefix, num_lines):
        return [f"{prefix} {index}" for index in range(num_lines)]

    shared_block = make_lines("verse", 14)
    repetitive_lines = [generate_text("refrain", 30)] * 400 + ["The end"]
    offsets = range(110, 135)
    rows = [
        (0, [*make_lines("old", 250), *shared_block]),
        (1, repetitive_lines),
        (2, repetitive_lines),
    ]
    rows += [
        (offset, [*make_lines(offset, offset), *shared_block, f"Last {offset}"])
        for offset in offsets
    ]
    docs_df = make_df(spark, [(doc_id, "\n".join(lines)) for doc_id, lines in rows])
    removed = dict(
        remove_repeated_blocks(docs_df).select("doc_id", "removed_lines").collect()
    )
    expected_blocks = {
        offset: list(range(offset, offset + len(shared_block))) for offset in offsets
    }
    assert (
        removed
        == {0: [], 1: [], 2: list(range(len(repetitive_lines)))} | expected_blocks
    )


def test_removes_only_duplicate_lines_from_sample(spark, sample_dir):
    removed = dict(
        jobs.deduplicated_lines(spark, sample_dir)
        .select("doc_id", "removed_lines")
        .collect()
    )
    seen = set()
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        lines = [line.strip() for line in text.split("\n")]
        duplicate_indices = {index for index, line in enumerate(lines) if line in seen}
        assert (
            {n for n in duplicate_indices if lines[n]}
            <= set(removed[doc_id])
            <= duplicate_indices
        )
        seen.update(lines)
    assert any(removed.values())


def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs_df = make_df(spark, make_edge_case_documents()).withColumnRenamed(
        "spans", "removed_lines"
    )
    result_df = remove_repeated_blocks(docs_df)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    expected = Counter(
        (i, "" if i == 42 else text, "key") for i, text in make_edge_case_documents()
    )
    assert collect_multiset(result_df, "doc_id", "text", "key") == expected
    assert remove_repeated_blocks(make_df(spark, [])).collect() == []
