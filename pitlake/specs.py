"""Reference SQL for validating query results against a second engine."""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_spec_sql(name: str) -> str:
    """Load the DuckDB query in the package's ``<name>.sql``, ready to run on the raw tables."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return _INCLUDE.sub(lambda match: f"(\n{load_spec_sql(match[1])})", sql)
