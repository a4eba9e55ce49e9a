"""What the queries return, stated in plain DuckDB SQL with no thought for scale. The tests compare the two."""

from __future__ import annotations

import re
from importlib import resources

SQL_DIR = resources.files(__package__) / "sql"


def load_statement(name: str) -> str:
    """The statement in `sql/<name>.sql`, with each `{other}` expanded to that statement as a subquery."""
    return expand_subqueries((SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(text: str) -> str:
    return re.sub(
        r"\{([a-z_]+)\}", lambda other: f"(\n{load_statement(other.group(1))})", text
    )


def has_statement(name: str) -> bool:
    return (SQL_DIR / f"{name}.sql").is_file()
