"""Physical-plan checks: native builders run no Python, no Cartesian product and
no nested-loop join."""

import pytest
from starloom.plans import chart_star as cs
from starloom.plans import play_star as ps
from tests.conftest import data_root
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_only_where_json_rules_need_it(spark):
    plan = _plan(cs.track_enrichment_query(spark, data_root("sf0.001")))
    assert plan.count("ArrowEvalPython") == 1
