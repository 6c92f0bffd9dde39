"""Reference SQL definitions of the queries.

Each ``queries.py`` has a sibling ``sql`` directory that defines the expected results in DuckDB SQL, without regard
for performance. The tests validate the Spark jobs against these statements. ``{{name}}`` in a file is expanded to
the contents of ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a reference SQL definition exists for ``name``."""
    return name in _files()


def get_sql_definition(name: str) -> str:
    """Return the SQL for ``name`` as one statement over the input tables, with includes expanded recursively."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({get_sql_definition(match[1])})", sql
    )
