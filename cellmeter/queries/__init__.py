"""Job and report entry points. Each ``query(spark, data_dir)`` reads a ``Dataset`` directory and returns a DataFrame.

Jobs write to a new directory under ``spark.checkpoint.dir`` and return their output. Dates and other parameters
are keyword arguments, with defaults for a February 2021 dataset.

Queries expressible in plain SQL have a DuckDB equivalent in ``sql/<query>.sql``, and tests check that results match.
"""

from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"


def with_input_definitions(statement: str) -> str:
    """Wrap a DuckDB statement with the shared definitions from ``sql/_inputs.sql``."""
    return f"{(_SQL_DIR / '_inputs.sql').read_text()}SELECT * FROM (\n{statement}\n)"


def load_sql(query_name: str) -> str:
    """Load a query's DuckDB statement, which reads from views named after the input tables."""
    return with_input_definitions((_SQL_DIR / f"{query_name}.sql").read_text())


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a DuckDB equivalent."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if not entry.name.startswith("_")
    )
