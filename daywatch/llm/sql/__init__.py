"""DuckDB reference implementations of the corpus queries, to the extent that SQL can express them."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the query in `<name>.sql`, which expects views named after the input tables."""
    return files(__name__).joinpath(f"{name}.sql").read_text()
