"""Physical-plan checks: no nested-loop or Cartesian joins, and no Python
evaluation in jobs built only from Spark SQL expressions."""

from __future__ import annotations

import importlib
import os

import pytest

# Jobs whose result is computed by Spark SQL alone (Python would be a regression).
MODULES = ["actions", "orders", "ads_games", "categories", "messages", "words"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tributary.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append((m, fn.__name__))
    return out


JOBS = _jobs()


@pytest.mark.parametrize("module,func", JOBS, ids=[f"{m}.{f}" for m, f in JOBS])
def test_plan_shape(spark, data_dir, module, func):
    mod = importlib.import_module(f"tributary.plans.{module}")
    df = getattr(mod, func)(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_range_lookup_is_an_equi_join(spark, data_dir):
    from tributary.plans.actions import ip_province_lookup

    plan = ip_province_lookup(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_scans_prune_columns(spark, data_dir):
    from tributary.plans.orders import running_sum_per_user

    plan = running_sum_per_user(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "province" not in plan and "latitude" not in plan
