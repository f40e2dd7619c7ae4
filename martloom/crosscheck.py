"""Reference SQL for validating query results against a second engine.

Each package has one DuckDB ``SELECT`` per result in its ``sql`` directory. A statement references
input tables by name and may reference any other statement as ``${name}``.
"""

from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path
from string import Template


@cache
def definitions() -> dict[str, Template]:
    return {
        path.stem: Template(path.read_text("utf-8"))
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def statement(name: str) -> str:
    """Build self-contained SQL for ``name``, including its dependencies as common table expressions."""
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = definitions()[cte_name].get_identifiers()
        pending += [dep for dep in dependencies[cte_name] if dep not in dependencies]
    ctes = [
        f"{cte_name} AS (\n{definitions()[cte_name].substitute({dep: dep for dep in dependencies})})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
