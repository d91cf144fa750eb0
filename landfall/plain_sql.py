"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each query lives in the ``sql`` directory of its job's package and reads the six raw tables. The queries favour clarity
over speed and share no code with the Spark jobs, which are tested against them. A ``-- uses: a, b`` line declares
dependencies on other queries, which are read as tables.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def load_sql(name: str) -> str:
    """Load the named query with its dependencies inlined."""
    return with_dependencies(find_sql_files()[name].read_text())


def with_dependencies(query: str) -> str:
    """Prepend the query's transitive dependencies as common table expressions."""
    sql_files, dependencies = find_sql_files(), {}

    def collect_dependencies(sql: str) -> None:
        for name in (
            name.strip()
            for line in _USES_PATTERN.findall(sql)
            for name in line.split(",")
        ):
            if name not in dependencies:
                dependency_sql = sql_files[name].read_text()
                collect_dependencies(dependency_sql)
                dependencies[name] = dependency_sql

    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
