from pathlib import Path

import pytest

from ledgerloom.llm import cli
from ledgerloom.llm.tokens.store import TokenReader
from tests.llm.corpus import make_docs_from_texts, generate_text

# Expected output row count per command, given six input documents of which two have identical text.
EXPECTED_ROW_COUNTS = {
    "quality": 6,
    "lines": 6,
    "templates": 1,
    "near-duplicates": 5,
    "substrings": 6,
    "embeddings": 6,
    "redact": 6,
}
EXPECTED_ROW_COUNTS |= {
    "mix --weight web=1 --budget 2": 12,
    "shard --shards 2": 6,
    "pack --capacity 100000": 1,
    "store": 6,
}


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("input") / "table")
    docs_df = make_docs_from_texts(
        spark, [f"{generate_text(i % 5, 100)}\nBack to top" for i in range(6)]
    )
    docs_df.selectExpr(
        "*", "doc_id AS vec_id", "array(double(doc_id), 1D) AS embedding"
    ).write.parquet(path)
    return path


@pytest.mark.parametrize("command", EXPECTED_ROW_COUNTS)
def test_command_writes_readable_output_and_refuses_to_overwrite(
    spark, table, tmp_path, command
):
    output_path = str(tmp_path / "output")
    cli.main([*command.split(), table, output_path])
    if command == "store":
        assert all(
            TokenReader(output_path).ids(doc_id)[-1] == 2
            for doc_id in range(EXPECTED_ROW_COUNTS[command])
        )
    else:
        assert spark.read.parquet(output_path).count() == EXPECTED_ROW_COUNTS[command]
    with pytest.raises(SystemExit):
        cli.main([*command.split(), table, output_path])


def test_every_command_is_tested_and_documented():
    names = {
        name.replace("_", "-")
        for name in vars(cli.Commands)
        if not name.startswith("_")
    }
    readme = Path(cli.__file__).with_name("README.md").read_text()
    assert names == {command.split()[0] for command in EXPECTED_ROW_COUNTS} and all(
        f"`{name}`" in readme for name in names
    )
