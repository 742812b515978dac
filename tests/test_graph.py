"""Tests for loading the graph and importing tag colors."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from py4j.protocol import Py4JJavaError

from presslake import graph
from presslake.graph import load
from presslake.graph.model import NewsGraph
from presslake.graph.stored import EDGES
from presslake.operators.paths import count_paths
from presslake.sources.schemas import EXPORT_SCHEMAS
from presslake.sources.store import Store
from tests.support.compare import SQL_FILES, assert_matches_sql, assert_rows_equal
from tests.support.exports import write_exports


def test_graph_load_is_idempotent(spark, awkward_dir, out_dir, stored):
    first_run_rows = graph.graph_load(spark, awkward_dir, out_dir).collect()
    assert_rows_equal(graph.graph_load(spark, awkward_dir, out_dir), first_run_rows)
    assert_rows_equal(
        stored(load.GRAPH_COUNTS), graph.graph_census(spark, awkward_dir).collect()
    )
    assert_rows_equal(stored(EDGES), NewsGraph(spark, awkward_dir).edges().collect())

    path_counts_df = count_paths(stored(EDGES), "Author", "Tag", 2, 4)
    assert_rows_equal(
        path_counts_df, graph.author_tag_paths(spark, awkward_dir).collect()
    )


def test_latest_registration_determines_author_employer(spark, tmp_path):
    author = {"first_name": "A", "last_name": "B", "email": "a@site.example"}
    tables = dict.fromkeys(EXPORT_SCHEMAS, ()) | {
        "sources": [
            {"source_id": 1, "source_name": "Old"},
            {"source_id": 2, "source_name": "New"},
        ],
        "authors": [
            author
            | {
                "author_id": 1,
                "source_id": 1,
                "since_year": 2001,
                "staff_role": "staff",
            },
            author | {"author_id": 2, "source_id": 2, "since_year": 2020},
        ],
    }
    edges_df = NewsGraph(spark, write_exports(tmp_path, **tables)).edges()
    expected = [("WORKS_FOR", "New", 2020, None)]
    assert_rows_equal(edges_df.select("edge_type", "to_key", "since", "role"), expected)


def test_employer_change_replaces_works_for_edge(spark, tmp_path, out_dir):
    sources = [
        {"source_id": 1, "source_name": "Old"},
        {"source_id": 2, "source_name": "New"},
    ]
    write_exports(tmp_path, **dict.fromkeys(EXPORT_SCHEMAS, ()) | {"sources": sources})
    for n in (1, 2):
        registration = {"author_id": n, "source_id": n, "email": "a@site.example"}
        graph_df = graph.graph_load(
            spark, write_exports(tmp_path, authors=[registration]), out_dir
        )
    assert_rows_equal(
        graph_df.filter("element = 'WORKS_FOR'").select("to_key"), [("New",)]
    )


def test_queries_match_sql_using_only_stored_graph(spark, awkward_dir, out_dir):
    def check_query(name):
        assert_matches_sql(
            getattr(graph, name)(spark, out_dir), SQL_FILES[name], awkward_dir
        )

    graph.graph_load(spark, awkward_dir, out_dir)
    jobs_with_other_inputs = {
        "graph_load",
        "import_tag_colors",
        "stored_graph_crosscheck",
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(check_query, set(graph.__all__) - jobs_with_other_inputs))


def test_crosscheck_detects_missing_edge_and_merged_author(
    spark, tmp_path, out_dir, caplog
):
    author = {"last_name": "B", "email": "a@site.example"}
    tables = dict.fromkeys(EXPORT_SCHEMAS, ()) | {
        "authors": [author | {"author_id": n, "first_name": f"A{n}"} for n in (1, 2)],
        "news": [{"news_id": n, "author_id": n, "title": "t"} for n in (1, 2, 3)],
        "tags": [{"tag_id": 1, "tag_name": "ai"}],
        "news_tags": [{"news_id": 2, "tag_id": 1}] * 2,
    }
    data_dir = write_exports(tmp_path, **tables)
    with caplog.at_level("INFO", "presslake"):
        result_df = graph.stored_graph_crosscheck(spark, data_dir, out_dir)
    assert_rows_equal(
        result_df.select(
            "news_id", "author_name", "table_author_name", "tags", "agrees"
        ),
        [(1, "A2 B", "A1 B", [], False), (2, "A2 B", "A2 B", ["ai"], True)]
        + [(3, None, None, [], True)],
    )
    assert "2 articles agree with the tables and 1 disagree" in caplog.text

    edges_table = Store(spark, out_dir).table(EDGES)
    edges_table.rebuild(edges_table.read().filter("edge_type <> 'HAS_TAG'"))
    result_df = graph.stored_graph_crosscheck(spark, data_dir, out_dir)
    assert_rows_equal(result_df.filter("agrees").select("news_id"), [(3,)])


def test_graph_load_raises_on_duplicate_node_key(spark, tmp_path):
    duplicates = [{"news_id": 7, "title": title} for title in "ab"]
    data_dir = write_exports(
        tmp_path, **dict.fromkeys(EXPORT_SCHEMAS, ()) | {"news": duplicates}
    )
    with pytest.raises(ValueError, match="Article '7'"):
        graph.graph_load(spark, data_dir)


def test_tag_import_keeps_last_record_per_name_within_and_across_files(
    spark, tmp_path, out_dir
):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "1.csv").write_text(
        'name,color\nai,red\n"a,""b""",red\nai,\n,blue\nnull,red\n'
    )
    (csv_dir / "2.csv").write_bytes(b"name,color\r\nnull,green\r\n")
    tag_colors = [("ai", None), ('a,"b"', "red"), ("null", "green")]
    for outcome in ("created", "updated"):
        imported_df = graph.import_tag_colors(spark, str(csv_dir), out_dir)
        assert_rows_equal(
            imported_df, [(*tag_color, outcome) for tag_color in tag_colors]
        )


def test_tag_import_rejects_mismatched_csv_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("color,name\nred,ai\n")
    with pytest.raises(Py4JJavaError, match="header"):
        graph.import_tag_colors(spark, str(tmp_path / "swapped.csv"))
