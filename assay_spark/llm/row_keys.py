"""Keys that tell the rows of a table apart, whatever its columns hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay_spark.plans.output import write_table
from assay_spark.session import work_path


def file_position() -> Column:
    """A row's place in the Parquet files that a table is read from."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))


def with_row_key(docs: DataFrame, row: Column | None = None) -> tuple[DataFrame, str]:
    """``docs`` with ``row`` under a new name, and that name; without ``row`` the rows are numbered
    and written, since numbers given while reading may change from one reading to the next."""
    name = "row_key" + "_" * sum(c.lower().startswith("row_key") for c in docs.columns)
    if row is not None:
        return docs.withColumn(name, row), name
    return write_table(docs.withColumn(name, F.monotonically_increasing_id()), work_path(docs.sparkSession, "row_keys"), "rows"), name
