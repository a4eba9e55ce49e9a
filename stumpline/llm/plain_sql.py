"""What some of the queries return, stated in plain DuckDB SQL with no thought for scale. The tests compare the two."""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
