import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df


@pytest.fixture(scope="session")
def odd(spark):
    """Return documents with nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    return make_docs_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty(spark):
    return make_docs_df(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir):
    """Return the generated documents as `(doc_id, text, lang, source)` tuples, sorted by ID."""
    table = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return sorted(tuple(row.values()) for row in table.to_pylist())
