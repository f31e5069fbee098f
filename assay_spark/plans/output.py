"""Writing report tables.

Tables are written whole with ``mode("overwrite")``: Spark's commit protocol
publishes task output only when the job commits, so a job stopped half-way
and started again rewrites the table instead of appending a second copy of
any study's rows.  Callers read the written table back, which also cuts the
lineage -- later steps and lost executors restart from the table, not from
the raw inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``folder/name`` and return the written table."""
    path = os.path.join(folder, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
