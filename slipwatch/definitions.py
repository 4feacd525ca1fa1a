"""Reference SQL definitions for validating job results on another engine.

Each ``sql/<name>.sql`` file defines one result in the DuckDB dialect, favoring clarity over
scalability. A definition can reference source tables and other definitions by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_definition_names() -> list[str]:
    return list(_load_sql_statements())


def build_definition_sql(name: str, **overrides: str) -> str:
    """Build a self-contained query over the source tables for the named definition."""
    return with_definitions(f"SELECT * FROM {name}", **overrides)


def with_definitions(statement: str, **overrides: str) -> str:
    """Make a statement self-contained by prepending the definitions it depends on as CTEs.

    Keyword arguments override the SQL of a definition, such as ``search_periods``.
    """
    definitions = {**_load_sql_statements(), **overrides}

    def find_dependencies(sql: str) -> list[str]:
        return sorted(set(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)) & set(definitions))

    dependencies = {}
    pending = find_dependencies(statement)
    while pending:
        name = pending.pop()
        dependencies[name] = find_dependencies(definitions[name])
        pending += [dep for dep in dependencies[name] if dep not in dependencies]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{definitions[name]})" for name in cte_names
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if dependencies else statement
    )
