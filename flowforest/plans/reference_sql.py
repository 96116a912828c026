"""Reference SQL of the reports, for checking them against an independent engine.

Each ``sql/<report>.sql`` file states in plain SQL (DuckDB dialect, over views named after
the tables) what the report of the same name in :mod:`flowforest.plans.catalog` returns.
Reports without an exact answer (trained forests, approximate quantiles, text exports)
have no file.
"""

from __future__ import annotations

from importlib import resources

TABLES = ("flow_records", "capture_lines", "feature_manifest", "verdicts", "feature_scores")


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of one report."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
