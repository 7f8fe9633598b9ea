"""SQL restatements of the queries, for checking the Spark plans against an independent engine.

Each ``<name>.sql`` beside the operators states one query's result in plain SQL over
the source tables (as views named after them), with the default run parameters.
Shared building blocks (current lines, monthly summary, profile, ...) live in
``_common.sql`` as named CTEs; a query file lists the ones it needs in its first
line as ``-- uses: a, b, c``.
"""

from __future__ import annotations

import re
from importlib import resources

_PKG = "taxlens.operators.sql"


def _read(name: str) -> str:
    return resources.files(_PKG).joinpath(name).read_text(encoding="utf-8")


def _common_ctes() -> dict[str, str]:
    """Named CTE bodies of _common.sql, split on '-- cte: <name>' markers."""
    text = _read("_common.sql")
    parts = re.split(r"^-- cte: (\w+)\s*$", text, flags=re.M)
    return {parts[i]: parts[i + 1].strip() for i in range(1, len(parts), 2)}


def compose(body: str) -> str:
    """Prefix a query body with the CTEs it declares it uses (in declaration order)."""
    first = body.splitlines()[0] if body else ""
    m = re.match(r"--\s*uses:\s*(.*)$", first)
    if not m:
        return body
    wanted = [w.strip() for w in m.group(1).split(",") if w.strip()]
    ctes = _common_ctes()
    order = [n for n in ctes if n in _closure(wanted, ctes)]
    rest = "\n".join(body.splitlines()[1:]).strip()
    with_clause = ",\n".join(f"{n} AS (\n{ctes[n]}\n)" for n in order)
    if rest.upper().startswith("WITH "):
        return f"WITH {with_clause},\n{rest[5:]}"
    return f"WITH {with_clause}\n{rest}"


def _closure(wanted, ctes):
    """The wanted CTEs and every CTE they reference."""
    seen = set()
    stack = list(wanted)
    while stack:
        n = stack.pop()
        if n in seen:
            continue
        seen.add(n)
        for other in ctes:
            if other not in seen and re.search(rf"\b{other}\b", ctes[n]):
                stack.append(other)
    return seen


def reference_sql(name: str) -> str:
    return compose(_read(f"{name}.sql"))


def reference_sql_texts() -> dict[str, str]:
    """Every query that has a SQL restatement, by query name."""
    out = {}
    for entry in resources.files(_PKG).iterdir():
        fn = entry.name
        if fn.endswith(".sql") and not fn.startswith("_"):
            out[fn[:-4]] = reference_sql(fn[:-4])
    return out
