"""Reference implementations of each job in plain DuckDB SQL over the landed tables.

The queries live in the ``sql`` folder next to the code they mirror. They favor readability over
scalability, and the tests compare each job's output against them. A line like ``-- uses: a, b``
declares dependencies: other queries that this one reads as tables.
"""

from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_DEPENDENCY_PREFIX = "-- uses:"


def build_query(name: str) -> str:
    """Build a self-contained query with all of its dependencies included as CTEs."""
    *dependencies, main_query = _resolve_dependencies(name, {}).items()
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in dependencies
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{main_query[1]})"
        if dependencies
        else main_query[1]
    )


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = SQL_FILES[name].read_text()
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                    _resolve_dependencies(dependency.strip(), resolved)
        resolved[name] = sql
    return resolved
