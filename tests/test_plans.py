"""Physical plans: one scan of the results, pruned columns, no Python in the hot path."""

import os

from assay_spark.plans import lims
from assay_spark.sources import tables
from assay_spark.sources import workbook as wb


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_report_plan(spark, data_dir):
    df = lims.validation_report(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "lims_results" in line]
    assert len(scans) == 1
    # only the columns the report needs are read
    assert "notes" not in scans[0] and "sample_index" not in scans[0]


def test_summary_aggregates_before_its_shuffle(spark, data_dir):
    """Below the exchange of groups only partial statistics are left, not single results."""
    plan = _plan(lims.summary_by_level(spark, os.path.join(data_dir, "sf0.001")))
    groups = plan.index("hashpartitioning(study_id")
    assert "partial_avg(measurement" in plan[groups:] and "partial_avg(measurement" not in plan[:groups]


def test_analyst_comparison_reads_the_results_once(spark, data_dir):
    plan = _plan(lims.analyst_precision_comparison(spark, os.path.join(data_dir, "sf0.001")))
    assert sum("FileScan parquet" in line for line in plan.splitlines()) == 1


def test_issues_read_the_cells_twice(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    cells, studies = tables.sheet_cells(spark, folder), tables.studies(spark, folder)
    scans = lambda df: sum("FileScan parquet" in line and "sheet_cells" in line for line in _plan(df).splitlines())
    # Once for the outlines, which are written first, and once for the rest.
    assert scans(wb.study_outline(cells)) == scans(wb.ingest_issues(cells, studies)) == 1
    assert scans(wb.unpivot_measurements(cells)) == 2
