"""Brute-force DuckDB SQL definitions of the reports, used as an independent check of the Spark jobs.

Statements read the input tables as views. A ``$name`` placeholder expands to the statement in ``sql/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def expand_sql_references(statement: str) -> str:
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"({load_sql_definition(match[1])})", statement
    )


def load_sql_definition(name: str) -> str:
    return expand_sql_references((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def has_sql_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()
