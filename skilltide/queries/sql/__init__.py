"""Reference implementations of the queries in DuckDB SQL over the input tables.

The statements are specifications for reading and testing, and are not meant to run at scale. In a
file, ``${name}`` expands to the statement of that name. Files in ``parts`` are shared fragments,
each of which starts by listing the relations that the enclosing statement must define.
"""

from __future__ import annotations

import json
import re
from html.entities import html5
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Return the SQL for a query or shared fragment, expanding includes recursively."""
    if name == "parts/html_entities":
        entities_json = json.dumps(html5).replace("'", "''")
        return f"SELECT key AS name, value ->> '$' AS characters FROM json_each('{entities_json}')"
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w/]+)\}", lambda match: f"\n{statement(match[1])}\n", template
    )
