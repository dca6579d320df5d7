"""Reference SQL (DuckDB dialect) stating what each fixed-result query returns.

Each ``operators/sql/NAME.sql`` file is a plain filter / group / left-join
statement over views ``offline_log``, ``online_log``, ``test_log`` and
``split_plan``, written independently of the one-pass DataFrame code it
checks.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map each query name to its reference SQL text."""
    folder = resources.files("couponcraft.operators").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
