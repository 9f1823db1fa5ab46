"""Reference SQL: each table and report stated as plain SQL, used to test the Spark code.

Every ``sql/<name>.sql`` file holds one SELECT over the raw ERP tables and
over other named results; its first line lists those it needs
(``-- needs: a, b``). :func:`reference_sql` expands a name into one
self-contained statement with a ``WITH`` clause in dependency order, with the
build settings written in as literals. The SQL targets DuckDB, which gives an
engine-independent second opinion on every rule.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from erpmart.settings import BuildSettings

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _load(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, body = text.partition("\n")
    if not first.startswith("-- needs:"):
        raise ValueError(f"{name}.sql must start with '-- needs:'")
    needs = tuple(n.strip() for n in first[len("-- needs:") :].split(",") if n.strip())
    return needs, body.strip()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _order(name: str, seen: dict[str, None]) -> None:
    needs, _ = _load(name)
    for dep in needs:
        if dep not in seen:
            _order(dep, seen)
    seen.setdefault(name, None)


def _literals(settings: BuildSettings) -> dict[str, str]:
    return {
        "{AS_OF}": f"DATE '{settings.as_of.isoformat()}'",
        "{LOAD_TS}": f"TIMESTAMP '{settings.load_ts.strftime('%Y-%m-%d %H:%M:%S')}'",
        "{CAL_START}": f"DATE '{settings.calendar_start.isoformat()}'",
        "{CAL_END}": f"DATE '{settings.calendar_end.isoformat()}'",
        "{FISCAL_START_MONTH}": str(settings.fiscal_start_month),
    }


def reference_sql(name: str, settings: BuildSettings | None = None) -> str:
    """One self-contained statement computing ``name`` from the raw tables."""
    seen: dict[str, None] = {}
    _order(name, seen)
    deps = [n for n in seen if n != name]
    _, body = _load(name)
    parts = [f"{dep} AS (\n{_load(dep)[1]}\n)" for dep in deps]
    sql = (f"WITH {', '.join(parts)}\n" if parts else "") + body
    for key, value in _literals(settings or BuildSettings()).items():
        sql = sql.replace(key, value)
    return sql


def all_reference_sql(settings: BuildSettings | None = None) -> dict[str, str]:
    """Reference SQL of every named result that has a file, keyed by name."""
    return {name: reference_sql(name, settings) for name in available() if name != "dim_date"}
