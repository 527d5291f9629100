"""Tests that the documentation covers every query and command."""

from pathlib import Path

from scanroom.cli.commands import COMMANDS
from scanroom.queries.catalog import get_all_queries

DOCS_DIR = Path(__file__).parents[1] / "docs"


def test_every_query_is_listed_with_its_description():
    queries_doc = (DOCS_DIR / "queries.md").read_text(encoding="utf-8")
    expected_rows = {
        name: f"| `{name}` | {' '.join(query.__doc__.split())} |"
        for name, query in get_all_queries().items()
    }
    assert [name for name, row in expected_rows.items() if row not in queries_doc] == []


def test_every_command_is_mentioned():
    jobs_doc = (DOCS_DIR / "jobs.md").read_text(encoding="utf-8")
    assert [command.name for command in COMMANDS if command.name not in jobs_doc] == []
