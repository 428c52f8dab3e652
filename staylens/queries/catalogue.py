"""Registry of the predefined queries and their reference SQL, keyed by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_QUERIES_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _QUERIES_DIR / "shared"


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    packages = [
        module.name
        for module in pkgutil.iter_modules([_QUERIES_DIR], f"{__package__}.")
        if module.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(
            importlib.import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the DuckDB reference SQL by query name. The statements expect views named after the tables.

    A ``{name}`` placeholder expands to the subquery in ``shared/name.sql``.
    """
    return {
        path.stem: _expand_sql_template(path)
        for path in sorted(_QUERIES_DIR.glob("*/*.sql"))
        if path.parent != _SHARED_SQL_DIR
    }


def _expand_sql_template(path: Path) -> str:
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{_expand_sql_template(_SHARED_SQL_DIR / f'{match[1]}.sql')})",
        template,
    )
