"""Continuous validation of .xlsx workbooks as they land in a folder.

The stream reads the files themselves.  Each micro-batch decodes and validates the
files it brings, each once and by itself, so no earlier file is read again.  Tables
are written under the batch's number: a batch that runs again after a restart
writes the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assay_spark.plans.uploads import validate_decoded
from assay_spark.sources.workbook_files import stream_workbook_folder
from assay_spark.streaming import store


def start_upload_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Validates all files not seen yet, then stops; start it again from the same checkpoint for later ones."""

    def validate(batch: DataFrame, batch_id: int) -> None:
        verdicts = validate_decoded(batch, store.batch_folder(f"{out_dir}/tables", batch_id))
        store.write_batch(verdicts, f"{out_dir}/verdicts", batch_id)

    cells = stream_workbook_folder(spark, folder, f"{checkpoint}/files")
    return cells.writeStream.foreachBatch(validate).option("checkpointLocation", f"{checkpoint}/progress").trigger(availableNow=True).start()


def read_verdicts(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The verdicts of all files validated so far; None before the first."""
    return store.read_batches(spark, f"{out_dir}/verdicts")


def read_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """One of the tables behind the verdicts, such as ``issues`` or ``summary``, of all files so far."""
    done = store.committed_batches(spark, f"{out_dir}/verdicts")
    return spark.read.parquet(*(f"{store.batch_folder(f'{out_dir}/tables', i)}/{name}" for i in done)) if done else None
