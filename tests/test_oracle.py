"""Every job with a SQL statement gives the same rows as DuckDB on the test tables.

Statements live beside the jobs as ``<JOB>_SQL`` constants in the ``*_sql``
modules; the job of the same name (lower-cased) is looked up in the module the
statements describe.
"""

from __future__ import annotations

import importlib

import pytest

from conftest import table_folder
from oracle import assert_same

MODULES = ["feed_jobs", "trend_jobs", "report_jobs", "publish_jobs", "upkeep_jobs"]


def _pairs():
    for mod in MODULES:
        sql = importlib.import_module(f"feedloom.plans.{mod}_sql")
        for name in sorted(vars(sql)):
            if name.endswith("_SQL") and not name.startswith("_"):
                yield mod, name[:-4].lower(), getattr(sql, name)


def _job(name: str):
    for mod in MODULES:
        fn = getattr(importlib.import_module(f"feedloom.plans.{mod}"), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


PAIRS = list(_pairs())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_sql(spark, folder, mod, name, sql):
    path = table_folder(folder)
    assert_same(_job(name)(spark, path), path, sql)
