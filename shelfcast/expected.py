"""Expected results of the deterministic jobs, implemented independently as DuckDB SQL over the input tables."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIRS = (files("shelfcast.plans") / "sql", files("shelfcast.streaming") / "sql")
_SHARED_VIEWS_PATH = _SQL_DIRS[0] / "shared_views.sql"


def with_shared_views(statement: str) -> str:
    """Prepend the shared views as CTEs so that the statement is self-contained."""
    return f"WITH\n{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"


def expected_sql() -> dict[str, str]:
    """Map each job name to the SQL query that produces its expected rows under the default settings."""
    return {
        sql_file.name.removesuffix(".sql"): with_shared_views(
            sql_file.read_text(encoding="utf-8")
        )
        for sql_dir in _SQL_DIRS
        for sql_file in sorted(sql_dir.iterdir(), key=lambda path: path.name)
        if sql_file.name != _SHARED_VIEWS_PATH.name
    }
