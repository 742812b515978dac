"""Fixtures that provide the sample and edge-case documents as rows and as a data directory."""

import pytest

from tests.llm.support import (
    make_edge_case_documents,
    read_sample_rows,
    write_documents,
)


@pytest.fixture(scope="session")
def corpus(sample_dir):
    sample_rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    return [
        (doc_id + 100, text) for doc_id, text in sample_rows
    ] + make_edge_case_documents()


@pytest.fixture(scope="session")
def corpus_dir(corpus, tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("corpus"), corpus)
