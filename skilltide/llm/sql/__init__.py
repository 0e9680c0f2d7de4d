"""Reference DuckDB SQL for the corpus queries, over views named after the input tables."""

from __future__ import annotations

from importlib.resources import files


def statement(name: str) -> str:
    """Return the SQL statement for the named function in :mod:`skilltide.llm.queries`."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
