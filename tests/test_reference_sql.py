"""Every query with reference SQL returns the same rows as DuckDB runs it."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck_for, scale_dir
from tidemark import jobs
from tidemark.plans.sql import available, reference_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", [n for n in available() if hasattr(jobs, n)])
def test_matches_reference_sql(spark, name, scale):
    base = scale_dir(scale)
    df = getattr(jobs, name)(spark, base)
    assert_same_rows(df, duck_for(base), reference_sql(name))
