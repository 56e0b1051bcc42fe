"""Plain-SQL statements of what the queries return, for checking them.

Each query that can be stated in SQL has a ``<query>.sql`` file beside the
module that implements it. The SQL reads the input tables by name and may use
other queries' results: a first line ``-- uses: a, b`` puts those statements in
a ``WITH`` clause under their own names. The statements are written in a
portable dialect (they run on DuckDB) and use ``lower(strip_accents(rtrim(x)))``
for the case-, accent- and trailing-blank-insensitive comparison.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_index())


def _read(name: str) -> tuple[list[str], str]:
    text = _index()[name].read_text()
    uses: list[str] = []
    lines = text.splitlines()
    if lines and lines[0].startswith("-- uses:"):
        uses = [u.strip() for u in lines[0][len("-- uses:"):].split(",") if u.strip()]
        text = "\n".join(lines[1:])
    return uses, text.strip().rstrip(";")


def _ordered_deps(name: str, seen: list[str]) -> None:
    uses, _ = _read(name)
    for u in uses:
        if u not in seen:
            _ordered_deps(u, seen)
            seen.append(u)


def sql(name: str) -> str:
    """The complete statement for ``name``, with every block it builds on."""
    deps: list[str] = []
    _ordered_deps(name, deps)
    _, body = _read(name)
    if not deps:
        return body
    blocks = ",\n".join(f"{d} AS (\n{_read(d)[1]}\n)" for d in deps)
    head = body.lstrip()
    if head[:5].upper() == "WITH ":
        return f"WITH {blocks},\n{head[5:]}"
    return f"WITH {blocks}\n{body}"
