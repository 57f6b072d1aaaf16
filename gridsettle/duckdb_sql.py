"""DuckDB statements that state independently what some jobs return.

Each `<name>.sql` file beside a job's code holds one SELECT over the raw tables,
registered as views under their table names. A first line `-- uses: a, b`
names other statements it reads as if they were tables; `statement(name)`
resolves them into one self-contained query with a WITH clause.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    """Names of all statements."""
    return sorted(_files())


def _parse(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    uses: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line.removeprefix("-- uses:").split(",") if u.strip()]
            break
    return uses, text.strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    uses, _ = _parse(name)
    for dep in uses:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """The self-contained SELECT of statement `name`."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    body = _parse(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_parse(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def with_tables(body: str, tables: dict[str, str]) -> str:
    """`body` with some input tables replaced by SELECTs, given as CTEs that shadow the views."""
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in tables.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def register_tables(con, folder: str, tables: list[str]) -> None:
    """Create a DuckDB view per table over `<folder>/<table>.parquet`."""
    for t in tables:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
