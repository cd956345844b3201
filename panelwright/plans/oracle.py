"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` file computes, over the input tables registered as
views under their own names, exactly what the job of the same name returns.
The test suite runs both and compares them; a job without such a file is
checked by other means (round trips, brute force, laws).
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    folder = resources.files("panelwright.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
