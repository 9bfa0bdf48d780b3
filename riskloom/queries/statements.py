"""Reference DuckDB SQL that documents and independently verifies query results.

`sql/<query>.sql` corresponds to the query of the same name, and `sql/shared/` contains shared CTEs. A first line
of `-- uses: a, b` declares dependencies on other files, which become available as CTEs with those names.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PATTERN = re.compile(r"-- uses: (.*)\n")


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    query_path = _SQL_DIR / f"{name}.sql"
    sql = (
        query_path if query_path.is_file() else _SQL_DIR / "shared" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    ctes = {}
    if dependency_match := _DEPENDENCY_PATTERN.match(sql):
        for dependency in dependency_match.group(1).split(", "):
            ctes |= _load_with_dependencies(dependency)
    return ctes | {name: sql}
