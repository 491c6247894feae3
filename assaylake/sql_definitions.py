"""What the queries return, stated a second time in plain DuckDB SQL so that tests can compare the two.

Each package keeps its definitions in an ``sql`` folder, one ``<name>.sql`` per result. A definition reads the
input tables by their names, and may build on other definitions that it lists in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    listed = re.search(r"^-- uses: (.+)$", _load_definitions()[name], re.MULTILINE)
    graph = {name: listed[1].split(", ") if listed else []}
    for used in graph[name]:
        graph |= _build_dependency_graph(used)
    return graph


def has_definition(name: str) -> bool:
    return name in _load_definitions()


def build_sql(name: str) -> str:
    """One self-contained statement that computes the named result from the input tables."""
    parts = TopologicalSorter(_build_dependency_graph(name)).static_order()
    clauses = ",\n".join(f"{part} AS (\n{_load_definitions()[part]})" for part in parts)
    return f"WITH {clauses}\nSELECT * FROM {name}"
