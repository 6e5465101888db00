"""Reference implementations of the job outputs in DuckDB SQL.

Each `.sql` file in the package defines one result from the input tables and other definitions,
favoring clarity over scalability. The tests validate the Spark jobs against them, and analysts
can use them to verify a figure locally.
"""

import re
from functools import cache
from pathlib import Path
from string import Template

from tieout.functions.text import WHITESPACE
from tieout.operators.columns import MISSING_TOKENS

_CONSTANTS = {
    "missing_tokens": ", ".join(f"'{token}'" for token in MISSING_TOKENS),
    "whitespace": " || ".join(f"chr({ord(character)})" for character in WHITESPACE),
}


def build_query(name: str) -> str:
    """Build a self-contained query for the named result, over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return Template(f"WITH {ctes}\nSELECT * FROM {name}").safe_substitute(_CONSTANTS)


def defined_names() -> set[str]:
    """Return the names of all results that have a SQL definition."""
    return set(_load_sql_files())


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    deps = [
        dep
        for source in sources
        if source in _load_sql_files()
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*deps, name]))
