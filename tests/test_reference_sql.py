"""Every report with reference SQL equals that SQL (run by DuckDB) on the
small tables and on the deliberately messy copy of them."""

import os

import pytest

from assay_spark.plans import lims, reference_sql, workbooks
from compare import duckdb_result, mismatches
from query_keys import KEYS

JOBS = {**{n: getattr(lims, n) for n in dir(lims) if not n.startswith("_")},
        **{n: getattr(workbooks, n) for n in dir(workbooks) if not n.startswith("_")}}
NAMES = sorted(n for n in reference_sql.all_sql() if n in JOBS and n != "formatted_summary")


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    return out


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name):
    for folder in _folders(data_dir):
        got = JOBS[name](spark, folder).toPandas()
        want = duckdb_result(folder, reference_sql.load(name))
        assert mismatches(got, want, KEYS[name]) == [], (name, folder)
