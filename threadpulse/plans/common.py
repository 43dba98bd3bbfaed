"""Shared job settings."""

from __future__ import annotations

from importlib import resources

# Reporting time at which the published table snapshot is read: lookbacks of
# the trend jobs end here (2026-01-01 00:30:00 UTC, epoch 1767227400).
REPORT_AS_OF = "2026-01-01 00:30:00"


def oracle_sql(job: str) -> str:
    """The DuckDB SQL stating a job's result, stored beside the job as ``<job>.sql``."""
    return resources.files("threadpulse.plans").joinpath(f"{job}.sql").read_text()


def oracle_jobs() -> list[str]:
    """Names of the jobs that have an oracle SQL file."""
    return sorted(p.name[:-4] for p in resources.files("threadpulse.plans").iterdir()
                  if p.name.endswith(".sql"))
