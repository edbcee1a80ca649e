"""Reference implementations of selected queries in plain DuckDB SQL, not designed to scale."""

from __future__ import annotations

from importlib.resources import files


def load_specification(name: str) -> str:
    """Load the query in ``sql/<name>.sql``, which expects its input tables as views."""
    return (files("emberlake.llm") / "sql" / f"{name}.sql").read_text("utf-8")
