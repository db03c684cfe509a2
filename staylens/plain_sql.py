"""Reference SQL (DuckDB dialect) for each result, used as documentation and as a cross-check.

``NAME.sql`` is stored next to the code that computes NAME and queries the input tables. A first
line ``-- uses: a, b`` declares dependencies on other queries, which it can then reference by name.
"""

from functools import cache
from pathlib import Path

DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def names() -> set[str]:
    """Return the names of all results that have a reference query."""
    return set(_load_sql_files())


def get_raw_sql(name: str) -> str:
    """Return the contents of a query's SQL file, which expects its dependencies to exist as tables."""
    return _load_sql_files()[name]


def resolve_dependencies(name: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    first_line = get_raw_sql(name).partition("\n")[0]
    if not first_line.startswith(DEPENDENCY_PREFIX):
        return []
    direct_deps = first_line.removeprefix(DEPENDENCY_PREFIX).replace(",", " ").split()
    return list(
        dict.fromkeys(
            query for dep in direct_deps for query in (*resolve_dependencies(dep), dep)
        )
    )


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{get_raw_sql(cte)})"
        for cte in (*resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
