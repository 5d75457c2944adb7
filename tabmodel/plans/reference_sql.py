"""Reference SQL (DuckDB dialect) stating what several jobs return.

The statements in ``sql/`` run over views named after the raw tables.  A
first line ``-- needs: modelling_table`` makes :func:`reference_sql` put the
modelling-table statement in front as a common table expression.  Tests
compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files("tabmodel.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The runnable statement ``sql/<name>.sql`` with its dependencies inlined."""
    body = _text(name)
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- needs:"):
        needs = [n.strip() for n in first.split(":", 1)[1].split(",")]
        ctes = ", ".join(f"{n} AS ({_text(n)})" for n in needs)
        return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
    return body
