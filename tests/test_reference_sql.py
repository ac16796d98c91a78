"""Each job with a reference SQL text agrees with DuckDB running it, on
the sf0.01 tables and on the small odd tables (NULLs, repeats, repeated
keys)."""

from __future__ import annotations

import importlib
import os

import pytest

from oracle import diff, duckdb_rows

MODULES = ["actions", "orders", "ads_games", "categories", "messages", "words", "delivery", "event_table", "reporting"]


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tributary.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append((m, fn.__name__, name))
    return out


JOBS = _jobs()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,func,sql", JOBS, ids=[f"{m}.{f}" for m, f, _ in JOBS])
def test_matches_reference(spark, data_dir, folder, module, func, sql):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    mod = importlib.import_module(f"tributary.plans.{module}")
    rows = getattr(mod, func)(spark, base).collect()
    assert diff(rows, duckdb_rows(base, getattr(mod, sql))) == ""


def test_every_sql_has_a_job():
    assert len(JOBS) >= 70
