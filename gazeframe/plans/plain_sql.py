"""Reference implementations of the queries in plain DuckDB SQL, used to validate their results independently.

Each file in ``sql/`` defines one table and is not optimized for scale. It may reference the raw tables
and the tables defined in other files by name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def load_table_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load each table's SELECT statement in topological order, dependencies first."""
    paths = (
        path
        for directory in (SQL_DIR, *extra_dirs)
        for path in sorted(directory.glob("*.sql"))
    )
    definitions = {path.stem: path.read_text(encoding="utf-8") for path in paths}
    dependencies = {
        name: find_source_tables(sql) & definitions.keys()
        for name, sql in definitions.items()
    }
    return {
        name: definitions[name]
        for name in TopologicalSorter(dependencies).static_order()
    }


def find_source_tables(sql: str) -> set[str]:
    """Return the names that follow FROM or JOIN in a statement."""
    return set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql))


def build_standalone_queries(*extra_dirs: Path) -> dict[str, str]:
    """Build a self-contained query over the raw tables for each table, with its dependencies as CTEs."""
    definitions = load_table_definitions(*extra_dirs)
    dependencies: dict[str, set[str]] = {}
    queries = {}
    for name, sql in definitions.items():
        dependencies[name] = {name}.union(
            *(
                dependencies[source]
                for source in find_source_tables(sql) & definitions.keys()
            )
        )
        ctes = ",\n".join(
            f"{table} AS (\n{definitions[table]})"
            for table in definitions
            if table in dependencies[name]
        )
        queries[name] = f"WITH {ctes}\nSELECT * FROM {name}"
    return queries
