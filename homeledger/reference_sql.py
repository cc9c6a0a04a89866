"""Reference SQL of the jobs, for checking them against an independent engine (DuckDB).

Each job that has one keeps it in a ``.sql`` file beside its module, named after the job. The
SQL reads the input tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    out = {}
    for package in ("homeledger.operators", "homeledger.plans"):
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
