"""Load the DuckDB SQL statements stored alongside the query modules."""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str) -> str:
    """Load `<name>.sql`, recursively inlining its `-- uses:` dependencies as CTEs."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    dependencies = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{statement(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
