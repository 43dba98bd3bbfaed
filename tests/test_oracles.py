"""Every job that has oracle SQL beside it matches DuckDB over the same tables,
on the regular tables and on the copy with nulls, repeats and duplicate keys."""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.oracle import check_against_sql
from threadpulse.plans import common

PLAN_MODULES = ("trends", "reports", "distributions", "curation", "cleaning", "scoring",
                "maintenance", "cycle", "analysis")


def _jobs():
    found = {}
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"threadpulse.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


JOBS = _jobs()
ORACLE_JOBS = [name for name in common.oracle_jobs() if name in JOBS]


def _tolerance(name):
    return dict(rel=1e-2, abs_tol=1e-6) if name.endswith("kde") else dict(rel=1e-9, abs_tol=1e-9)


def test_every_oracle_has_a_job():
    assert set(common.oracle_jobs()) <= set(JOBS)


@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_job_matches_oracle(spark, sf001, name):
    check_against_sql(JOBS[name](spark, sf001), common.oracle_sql(name), sf001, **_tolerance(name))


@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_job_matches_oracle_on_odd_rows(spark, odd_dir, name):
    check_against_sql(JOBS[name](spark, odd_dir), common.oracle_sql(name), odd_dir, **_tolerance(name))
