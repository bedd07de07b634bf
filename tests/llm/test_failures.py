"""Results are unchanged by task retries and by shuffle files lost with their executors."""

import pytest
from pyspark import TaskContext

from ledgerloom.llm import recipe
from ledgerloom.llm.dedup.embeddings import group_similar_embeddings
from ledgerloom.llm.dedup.lines import drop_template_lines
from ledgerloom.llm.dedup.simhash import drop_near_duplicates
from ledgerloom.llm.dedup.substrings import drop_repeated_substrings
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.quality.fertility import drop_low_quality
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.tokens import store
from ledgerloom.llm.tokens.packing import pack_documents
from tests.comparing import assert_rows_equal
from tests.llm.corpus import replace_words, make_docs_from_texts, generate_text
from tests.test_failures import simulate_executor_loss

TEXTS = [
    f"{replace_words(generate_text(i % 6, 300), 0, mark=i % 4)}\nPage {i % 12}"
    for i in range(30)
]
OPERATORS = {
    "simhash": drop_near_duplicates,
    "lines": drop_template_lines,
    "substrings": drop_repeated_substrings,
    "sharding": lambda docs: assign_shards(docs, 4),
    "mixing": lambda docs: mix_sources(docs, recipe.MIX_POLICY),
    "packing": lambda docs: pack_documents(
        docs, recipe.packing_encoding(), pool_documents=10
    ),
    "quality": lambda docs: drop_low_quality(docs, recipe.quality_vocabularies()),
    "embeddings": lambda docs: group_similar_embeddings(
        docs.selectExpr("doc_id vec_id", "array(sin(doc_id), 0.1D) embedding")
    ),
}


def fail_first_attempt(task_fn):
    """Wrap a task function so that its first attempt fails after yielding all of its output."""

    def wrapper(*args):
        yield from task_fn(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return wrapper


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_and_shuffle_loss_do_not_change_results(spark, name):
    docs = make_docs_from_texts(spark, TEXTS)
    result = OPERATORS[name](docs.mapInArrow(fail_first_attempt(iter), docs.schema))
    simulate_executor_loss(spark)
    assert_rows_equal(result, OPERATORS[name](docs))


def test_token_store_ignores_files_from_failed_attempts(spark, tmp_path, monkeypatch):
    def round_trip(name):
        token_store = store.write_token_store(
            make_docs_from_texts(spark, TEXTS),
            recipe.store_encoding(),
            str(tmp_path / name),
        )
        return token_store.fetch(token_store.keys(spark)).collect()

    expected = round_trip("calm")
    monkeypatch.setattr(store, "_write_shard", fail_first_attempt(store._write_shard))
    assert_rows_equal(round_trip("troubled"), expected)
