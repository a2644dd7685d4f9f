"""Predefined queries that run the library against a directory of input tables.

Every public function in the topic modules takes `(spark, data_dir)` and returns a DataFrame. Queries that
write data use a new lake in shared scratch storage and return the data read back from it.

Where a query can be expressed in SQL, `sql/<query>.sql` holds the DuckDB equivalent, and the tests compare the two.
"""

import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "publishing",
    "ingest",
    "etl",
    "maintenance",
    "quality",
    "rankings",
    "streams",
    "estimates",
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if getattr(function, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


def load_equivalent_sql(query_name: str) -> str:
    """Load a query's DuckDB SQL, replacing each `$name` with the fragment `sql/shared/<name>.sql`."""
    template = (
        files(__name__).joinpath(f"sql/{query_name}.sql").read_text("utf-8").strip()
    )
    return re.sub(
        r"\$(\w+)",
        lambda match: load_equivalent_sql(f"shared/{match.group(1)}"),
        template,
    )


def list_queries_with_sql() -> list[str]:
    """Return the sorted query names supported by `load_equivalent_sql`."""
    file_names = (file.name for file in files(__name__).joinpath("sql").iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )
