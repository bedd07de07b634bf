"""Test that the documentation and CLI help cover every command, stream, analysis and query."""

from pathlib import Path

import pytest

from ledgerloom import cli
from ledgerloom.jobs.analyses import ANALYSES
from ledgerloom.queries.catalog import QUERIES

ROOT = Path(__file__).parents[1]
COMMANDS = [
    name.replace("_", "-") for name in vars(cli.Commands) if not name.startswith("_")
]


@pytest.mark.parametrize(
    ("page", "names"),
    [("README.md", [*COMMANDS, *cli.STREAMS, *ANALYSES]), ("docs/results.md", QUERIES)],
)
def test_every_entry_point_is_documented(page, names):
    text = (ROOT / page).read_text()
    assert [
        name for name in names if f"`{name}`" not in text and f"`{name} " not in text
    ] == []


def test_cli_help_describes_every_analysis(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--root", "/site", "analyze", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"{name}\n    {QUERIES[name].__doc__}" in help_text for name in ANALYSES)
