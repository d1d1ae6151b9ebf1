"""DuckDB reference queries for cross-checking plan results on small datasets.

`<plan>.sql` reads the tables in a data directory as views with the same names. It may also
reference the CTEs in `shared/`, which `duckdb_sql` prepends to the query.
"""

import re
from importlib.resources import files

# In dependency order: each CTE references only those listed before it.
_SHARED_CTES = (
    "callers",
    "timed_lines",
    "logged_calls",
    "keyed_calls",
    "priced_calls",
    "device_links",
    "backend_routes",
    "listed_lines",
    "feed_outcomes",
    "feed_writes",
    "feed_calls",
    "feed_items",
    "checked_requests",
    "request_scans",
)


def plans_with_sql() -> list[str]:
    return sorted(
        f.name[:-4] for f in files(__name__).iterdir() if f.name.endswith(".sql")
    )


def duckdb_sql(plan_name: str) -> str:
    """Build a self-contained query that returns the same rows as the named plan."""
    query = _read_sql_file(f"{plan_name}.sql")
    ctes = [f"result AS (\n{query})"]
    for name in reversed(_SHARED_CTES):
        if any(re.search(rf"\b{name}\b", cte) for cte in ctes):
            ctes.insert(0, f"{name} AS (\n{_read_sql_file(f'shared/{name}.sql')})")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


def _read_sql_file(relative_path: str) -> str:
    return files(__name__).joinpath(relative_path).read_text(encoding="utf-8")
