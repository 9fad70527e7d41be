"""Reference SQL (DuckDB dialect) stating what some jobs return.

A job with a reference statement has a ``<job>.sql`` file beside the module
that computes it, or an upper-case constant named after it in a
``*_reference`` module there.  Each statement reads the feed's tables as views named
``bars``, ``responses``, ``watchlist`` and ``replay_lines`` and returns the
rows the job must return; the tests run both and compare.
"""

from __future__ import annotations

import importlib
from importlib import resources

_PACKAGES = ["barsmith.operators", "barsmith.sources"]


# Shared CTE chains in reference modules, not statements of their own.
_SHARED = {"PARSED", "BATCHES", "FOLD", "FIRST_BATCH", "METRICS_OVER_MERGED", "FINAL_STATE", "CSV_PARSED", "FILE_RULES"}


def oracle_statements() -> dict[str, str]:
    """Job name to SQL text, for every job that has a reference statement."""
    out = {}
    for package in _PACKAGES:
        for f in resources.files(package).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[: -len(".sql")]] = f.read_text()
            elif f.name.endswith("_reference.py"):
                module = importlib.import_module(f"{package}.{f.name[:-3]}")
                for name, value in vars(module).items():
                    if name.isupper() and not name.startswith("_") and isinstance(value, str) and name not in _SHARED:
                        out[name.lower()] = value
    return dict(sorted(out.items()))
