"""Reference SQL (DuckDB dialect) stating what a query returns, one ``.sql`` file per query.

Each file reads the stored tables as views named after them (``posts``,
``corpus_files``, ...). Tests run the SQL with DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL}`` for every query with a reference statement."""
    folder = resources.files("skylark.plans") / "sql"
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in sorted(folder.iterdir(), key=lambda f: f.name)
        if f.name.endswith(".sql")
    }
