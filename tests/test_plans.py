"""Plan properties and independence from partitioning and input order."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from helpers import  scale_dir
from tidemark import jobs

PLANNED = [
    "utr_current",
    "ct_current",
    "utr_details",
    "retrieval_board",
    "superseded_records",
    "serial_history",
    "repair_counts",
    "visit_instrument_counts",
    "heavy_deployment_keys",
    "top_edited_deployments",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    assert "EvalPython" not in plan
    assert "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["utr_current", "gtp_current", "adcp_current", "ct_current"])
def test_current_state_limits_before_the_shuffle(spark, name):
    plan = _plan(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan
