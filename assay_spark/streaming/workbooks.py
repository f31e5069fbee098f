"""Continuous validation of workbook studies as they land in the upload area.

New studies arrive as a stream of study records (ordered by arrival); each
micro-batch validates exactly the studies it brings, as a whole, with the
same code as the batch job.  Because a study's result depends only on its
own sheets, appending per-batch output is exact: a later study never
changes an earlier one.  Outputs are written per batch id, so a replay
after a restart rewrites the same folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from assay_spark.operators import summary
from assay_spark.plans import workbooks as wbp
from assay_spark.sources import workbook as wb
from assay_spark.streaming import store

TABLES = ("issues", "summary", "evaluation")


def validate_new_studies(spark: SparkSession, new_studies: DataFrame, cells: DataFrame, out_dir: str, batch_id: int) -> None:
    """Validate one batch of arriving studies and append its output tables."""
    new_studies = new_studies.persist()
    ids = new_studies.select("study_id").distinct()
    # The batch's cells are read once and reused by every step below.
    c = cells.join(ids, "study_id", "left_semi").persist()
    try:
        store.write_batch(wb.ingest_issues(c, new_studies), os.path.join(out_dir, "issues"), batch_id)
        issues = spark.read.parquet(store.batch_folder(os.path.join(out_dir, "issues"), batch_id))
        good = wb.matrix_layout_studies(new_studies).join(wb.error_studies(issues), "study_id", "left_anti")
        valid = wbp.workbook_valid(c).join(good, "study_id", "left_semi")
        store.write_batch(summary.level_summary(valid), os.path.join(out_dir, "summary"), batch_id)
        summ = spark.read.parquet(store.batch_folder(os.path.join(out_dir, "summary"), batch_id))
        store.write_batch(wbp.matrix_report(summ, c, new_studies), os.path.join(out_dir, "evaluation"), batch_id)
    finally:
        c.unpersist()
        new_studies.unpersist()


def start_workbook_stream(spark: SparkSession, studies_dir: str, schema: StructType, cells: DataFrame, out_dir: str, checkpoint: str, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Stream of arriving study records -> per-batch validation output."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(studies_dir)
    workbook_only = stream.where("source = 'workbook'")
    return (
        workbook_only.writeStream.foreachBatch(
            lambda df, bid: validate_new_studies(spark, df, cells, out_dir, bid)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_output(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """All committed batches of one output table."""
    return store.read_batches(spark, os.path.join(out_dir, table))
