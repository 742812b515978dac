"""Shared test data and brute-force helpers for the corpus operator tests."""

import random
import string
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
CLASHING_COLUMNS = """
key row node count hash lines fingerprint content content_digest n_tokens ids found measures spans
original payload offset length shard copies code kept first doomed _salt _salts _joined_key a.b
""".split()


def generate_text(seed, num_words):
    """Generate deterministic random text that shares no passage with that of other seeds."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    words = (
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return " ".join(words) + "."


def make_edge_case_documents():
    """Build documents with nulls, blanks, unusual characters, long text, duplicate ids and rows."""
    texts = [
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "one",
        " One  two\n\nthree ",
        "ΣΟΦΟΣ İstanbul ǅ é ́x ﬁ ½ ٣",
        "a  b  c　\nd\u0085 e\x1c f▁ g▁▁h​ i",
        "😀👩‍👩‍👧 漢字かな\x00 \x7f end",
        "it's I'LL 'd x<|endoftext|>y  <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk>",
        "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!! ;\r\n  \n ",
        "z" * 20_000,
        "\n".join(generate_text(seed, 40) for seed in range(1500)),
    ]
    duplicate_text = generate_text("twice", 60)
    duplicates = [
        (40, duplicate_text),
        (40, duplicate_text),
        (41, generate_text("a", 60)),
        (41, generate_text("b", 60)),
        (42, duplicate_text),
    ]
    return [
        *enumerate(texts),
        *duplicates,
        (None, duplicate_text),
        (None, None),
        (-(2**62), "far below"),
    ]


def make_df(spark, rows, **column_types):
    """Build a DataFrame from tuples, adding columns that clash with internal column names."""
    column_types = column_types or {"doc_id": pa.int64(), "text": pa.string()}
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def write_documents(data_dir, rows):
    """Write ``(doc_id, text)`` pairs to ``documents.parquet`` and return the data directory."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": "s",
            "n_chars": len(text or ""),
        }
        for doc_id, text in rows
    ]
    column_names = ["doc_id", "text", "lang", "source", "n_chars"]
    schema = pa.schema(zip(column_names, [pa.int64(), *[pa.string()] * 3, pa.int64()]))
    pq.write_table(
        pa.Table.from_pylist(records, schema), f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def collect_multiset(df, *columns):
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def connected_component_ids(ids, edges):
    """Return the minimum id in each node's connected component. Edges index into ``ids``."""
    component_ids, changed = list(ids), True
    while changed:
        changed = False
        for src, dst in edges:
            if component_ids[src] != component_ids[dst]:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
                changed = True
    return component_ids


def assert_no_python_udf_or_shuffle(df):
    """Assert that the physical plan contains no Python UDF or shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
