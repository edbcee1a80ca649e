"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in each domain's ``sql/`` directory and read the landed tables as views. They
deliberately ignore scalability so that tests can compare the Spark jobs with the simplest formulation.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql_specification(domain: str, name: str) -> str:
    """Load ``<domain>/sql/<name>.sql`` and expand its references into an executable statement."""
    return expand_sql_references(
        domain,
        (files(f"emberlake.plans.{domain}") / "sql" / f"{name}.sql").read_text("utf-8"),
    )


def expand_sql_references(domain: str, statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the domain's statement of that name, as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_specification(domain, match[1])})",
        statement,
    )
