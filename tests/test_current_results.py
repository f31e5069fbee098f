"""The stored current results: one row per result, summaries that follow late corrections,
and loads that leave other ranges alone.  All loads are made up for the tests."""

import datetime as dt
import os
import random

import pytest

from assay_spark.operators import results
from fixtures import T0, lims_frame


def load(spark, *versions):
    """Versions (result_id, text, day loaded)."""
    return lims_frame(spark, [(rid, 1, rid, "s", "2024-01-01", "a", "tap", "ug/L", "10", None, "X", 1, text, T0 + dt.timedelta(days=day)) for rid, text, day in versions])


def files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_results_are_summarised_without_a_second_reduction(spark):
    valid = results.valid_among_current(load(spark, (1, "9", 0), (2, "ND", 0)))
    assert "Exchange" not in plan(valid) and [r.measurement for r in valid.collect()] == [9.0]
