"""Test that named queries are documented in the README and listed by the CLI."""

from pathlib import Path

import pytest

from tickstrata import cli
from tickstrata.catalog import get_named_queries

README = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")


def test_readme_documents_all_queries_except_steps():
    for name, query in get_named_queries().items():
        assert (
            ".steps." in query.__module__ or f"| `{name}` | {query.__doc__} |" in README
        )


def test_cli_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(get_named_queries()) <= set(capsys.readouterr().out.split())
