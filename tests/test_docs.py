"""Tests that the documentation covers every query and CLI command."""

from __future__ import annotations

from pathlib import Path

from assaylake import commands
from assaylake.registry import all_queries, public_functions, get_docstring_summary

PROJECT_ROOT = Path(__file__).parents[1]


def test_every_query_is_documented():
    doc_lines = (
        (PROJECT_ROOT / "docs" / "queries.md").read_text(encoding="utf-8").splitlines()
    )
    query_entries = {line for line in doc_lines if line.startswith("- `")}
    assert query_entries == {
        f"- `{name}`: {get_docstring_summary(query)}"
        for name, query in all_queries().items()
    }


def test_readme_mentions_every_command():
    readme = (PROJECT_ROOT / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in public_functions(commands) if f"`{name}`" not in readme
    ] == []
