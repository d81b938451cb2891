"""Predefined queries on an archive folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables also take an `output_folder`, which defaults to scratch space. Where a
query can be expressed in SQL, a DuckDB file next to it provides a simple reference implementation.
The tests validate the Spark code against those files.
"""

import functools
import re
from importlib import resources
from importlib.resources.abc import Traversable


def sql_names() -> list[str]:
    """Return the names of all SQL definitions, including intermediate steps that are not queries."""
    return sorted(_sql_files())


def sql_definition(name: str) -> str:
    """Build a DuckDB query over the archive tables, with the named file and its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _sql_files()[cte_name].read_text(encoding="utf-8")
        for source in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if source in _sql_files() and source not in ctes:
                add_cte(source)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


@functools.cache
def _sql_files() -> dict[str, Traversable]:
    subdirs = [entry for entry in resources.files(__name__).iterdir() if entry.is_dir()]
    files = [
        file
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    ]
    return {file.name.removesuffix(".sql"): file for file in files}
