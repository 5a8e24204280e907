"""Load the reference SQL that defines each plan's result independently of the Spark code.

A definition is a DuckDB ``SELECT`` in a ``.sql`` file next to the plan. It can query the input
tables and reference other definitions as tables by their file name.
"""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_definitions(*extra_dirs: Path) -> list[str]:
    """Return the sorted names of all definitions in the library and in ``extra_dirs``."""
    return sorted(_files(_PLANS_DIR, *extra_dirs))


def load_definition(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query with the definition and its dependencies as CTEs."""
    sql_files = _files(_PLANS_DIR, *extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_NAME_PATTERN.findall(sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _files(*directories: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for directory in directories
        for path in directory.rglob("*.sql")
    }
