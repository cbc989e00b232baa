"""Reference SQL definitions for validating query results on a single machine.

The statements use the DuckDB dialect and read the tables as views. They prioritize readability
over performance. A `-- uses: a, b` header on the first line prepends those shared views as CTEs.
"""

import re
from pathlib import Path

PLANS_DIR = Path(__file__).parent
SHARED_VIEWS_DIR = PLANS_DIR / "shared"
USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")


def load_sql_definitions() -> dict[str, str]:
    """Load all SQL definitions with their shared views resolved, keyed by query name."""
    files = sorted(
        path for path in PLANS_DIR.glob("*/*.sql") if path.parent != SHARED_VIEWS_DIR
    )
    return {path.stem: with_shared_views(path.read_text()) for path in files}


def with_shared_views(sql: str) -> str:
    views: dict[str, str] = {}

    def resolve_dependencies(statement: str) -> str:
        header = USES_PATTERN.match(statement)
        for name in header[1].split(", ") if header else []:
            if name not in views:
                views[name] = resolve_dependencies(
                    (SHARED_VIEWS_DIR / f"{name}.sql").read_text()
                )
        return USES_PATTERN.sub("", statement)

    body = resolve_dependencies(sql)
    if not views:
        return body
    ctes = ",\n".join(f"{name} AS (\n{view_sql})" for name, view_sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"
