"""Reference queries over the input tables, in DuckDB's dialect, for results that can be expressed in plain SQL."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Return the contents of ``sql/<name>.sql``."""
    return (files("playrank.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
