"""DuckDB statements that state what some models and queries return.

They are independent restatements used to test the Spark jobs: each file in
``sql/`` is one relation, written over the raw tables and lists registered
as views under their own names.  A file may start with
``-- requires: a, b`` to use other files' relations, which are then
prepended as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

#: Files that only serve as building blocks for other statements.
HELPERS = {"price_entries", "typed_matches", "typed_teams"}


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _requires(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- requires:"):
            return [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
    return []


def _dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in _requires(_text(name)):
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for relation ``name``."""
    deps = _dependencies(name, [])
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    """Names of all relations with a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in HELPERS)
