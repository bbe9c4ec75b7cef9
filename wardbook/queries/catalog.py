"""Look up queries and their SQL definitions by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from wardbook.queries import (
    analytics,
    cleaning,
    dimensions,
    models,
    quality,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (warehouse, cleaning, dimensions, quality, analytics, models, streams)

_SQL_DIR = files("wardbook.queries") / "sql"


def get_all_queries() -> dict[str, Query]:
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load a query's reference implementation in plain DuckDB SQL, which is not tuned for scale.

    Tests validate the Spark code against these definitions. Each `{{other}}` placeholder expands
    to a subquery loaded from the SQL file of that name.
    """
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])}\n)", sql
    )
