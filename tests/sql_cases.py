"""Test cases for each built-in job ``name`` with a ``NAME_SQL`` reference query in its module."""

import importlib
import pkgutil
from collections.abc import Callable, Sequence

import pytest

from featuresieve import queries


def jobs_with_sql() -> list[tuple[Callable, str]]:
    jobs = []
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = vars(importlib.import_module(module_info.name))
        for name, job in members.items():
            if getattr(job, "__module__", None) == module_info.name and name.islower():
                if sql := members.get(f"{name.upper()}_SQL"):
                    jobs.append((job, sql))
    return jobs


def sql_cases(fixtures: Sequence[str], excluded_jobs: Sequence[Callable] = ()) -> list:
    """Return (tables, sql) per fixture and job, ordered so a job's runs avoid output conflicts."""
    return [
        pytest.param(
            tables,
            sql,
            id=f"{job.__name__}-{tables}",
            marks=pytest.mark.job(function=job, tables=tables),
        )
        for tables in fixtures
        for job, sql in jobs_with_sql()
        if job not in excluded_jobs
    ]
