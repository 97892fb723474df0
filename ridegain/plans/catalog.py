"""Registry of queries by name, and a loader for the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from ridegain.plans import (
    activations,
    attribution,
    behaviour,
    bookkeeping,
    causal,
    counterfactuals,
    population,
    quality,
    report,
    seasons,
    streams,
)

QUERY_MODULES = (
    population,
    activations,
    counterfactuals,
    report,
    bookkeeping,
    attribution,
    seasons,
    behaviour,
    causal,
    quality,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

SQL_FOLDER = resources.files("ridegain.plans") / "sql"


def has_sql(name: str) -> bool:
    """Return whether a reference SQL file with this name exists."""
    return (SQL_FOLDER / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Build the DuckDB statement used to validate a query against the source tables with default settings.

    Each SQL file declares its dependencies on `-- uses:` lines. These are included recursively as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (SQL_FOLDER / f"{cte_name}.sql").read_text()
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
