"""The reports over flat tables, stated independently in DuckDB's SQL. Tests compare the two."""

from importlib.resources import files


def read_sql(report: str) -> str:
    return files(__name__).joinpath(f"{report}.sql").read_text(encoding="utf-8")
