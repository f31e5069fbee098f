"""Small hand-built inputs with the schemas of the real tables.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LIMS_SCHEMA = (
    "result_id long, study_id long, row_no long, sample_index string, analysis_date string, analyst string, "
    "sample_type string, units string, level_text string, notes string, compound string, compound_pos int, "
    "result_text string, loaded_at timestamp_ntz"
)
LIMITS_SCHEMA = "limit_id long, study_id long, row_no long, criterion string, level_text string, compound string, limit_text string"
GLOBAL_SCHEMA = "row_no long, criterion string, limit_text string"
CELLS_SCHEMA = "study_id long, sheet string, row_no long, col_no int, value string"
STUDIES_SCHEMA = (
    "study_id long, study_path string, source string, lab_code string, method_code string, "
    "criteria_layout string, received_at timestamp_ntz, file_bytes long"
)
T0 = dt.datetime(2024, 1, 1)

# The golden study: (row, date, analyst, sample, level, notes, Alpha, PM2.5, Empty)
GOLDEN_ROWS = [
    (1, "2024-01-02", "a1", "river", "10", None, "9", "7", "ND"),
    (2, "2024-01-02", "a1", "river", "10", None, "10", "ND", None),
    (3, "2024-01-03", "a2", "tap", "10", None, "11", "8", None),
    (4, "2024-01-03", "a1", "river", "50", None, "60", "<0.5", None),
    (5, "2024-01-04", "a1", "tap", "0", "blank", "0", "1", None),
    (6, "2024-01-04", None, "tap", "0", "blank", "0", "3", None),
    (7, "2024-01-05", "a2", "tap", "QC", None, "5", "5", None),
]
GOLDEN_COMPOUNDS = ["Alpha", "PM2.5", "Empty"]
# (row, criterion, level, Alpha, PM2.5)
GOLDEN_CRITERIA = [
    (2, "%RSD max", "10", "5", "15"),
    (3, "%RSD max", "10", "10", None),
    (4, "%RSD max", "50", "10", "10"),
    (5, "Mean % Recovery max", "10", "120", "120"),
    (6, "Mean % Recovery max", "50", "120", "120"),
    (7, "Mean % Recovery min", "10", "80", "80"),
    (8, "%Uexp (k=2) max", "10", "30", "30"),
    (9, "%Uexp (k=2) max", "10", None, "tbd"),
    (10, "%RSD max", "all", "1", "1"),
]


def lims_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LIMS_SCHEMA)


def golden_lims(spark: SparkSession, study_id: int = 1) -> DataFrame:
    out, rid = [], study_id * 1000
    for row, date, analyst, sample, level, notes, *values in GOLDEN_ROWS:
        for pos, (compound, value) in enumerate(zip(GOLDEN_COMPOUNDS, values), start=1):
            rid += 1
            out.append((rid, study_id, row, str(row), date, analyst, sample, "ug/L", level, notes, compound, pos, value, T0))
    return lims_frame(spark, out)


def golden_limits(spark: SparkSession, study_id: int = 1) -> DataFrame:
    out, lid = [], study_id * 1000
    for row, crit, level, alpha, pm in GOLDEN_CRITERIA:
        for compound, text in (("Alpha", alpha), ("PM2.5", pm)):
            lid += 1
            out.append((lid, study_id, row, crit, level, compound, text))
    return spark.createDataFrame(out, LIMITS_SCHEMA)


def golden_cells(spark: SparkSession, study_id: int = 1) -> list[tuple]:
    """The golden study as workbook cells (measurement, criteria and info sheets)."""
    headers = ["Index", "Date", "Analyst", "Sample", "Units", "Level", "Notes", *GOLDEN_COMPOUNDS]
    cells = [(study_id, "Validation data", 1, i + 1, h) for i, h in enumerate(headers)]
    for row, date, analyst, sample, level, notes, *values in GOLDEN_ROWS:
        vals = [str(row), date, analyst, sample, "ug/L", level, notes, *values]
        for i, v in enumerate(vals):
            if v is not None:
                cells.append((study_id, "Validation data", row + 1, i + 1, v))
    crit_headers = ["Criterion", "Level", "Alpha", "PM2.5"]
    cells += [(study_id, "Criteria", 1, i + 1, h) for i, h in enumerate(crit_headers)]
    for row, crit, level, alpha, pm in GOLDEN_CRITERIA:
        for i, v in enumerate([crit, level, alpha, pm]):
            if v is not None:
                cells.append((study_id, "Criteria", row, i + 1, v))
    cells += [
        (study_id, "Info", 1, 1, "Project Name"), (study_id, "Info", 1, 2, "Demo"),
        (study_id, "Info", 2, 1, ""),
        (study_id, "Info", 3, 1, "Method ID"), (study_id, "Info", 3, 2, "M-1"),
        (study_id, "Info", 4, 1, "Reviewer"),
    ]
    return cells


def studies_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, STUDIES_SCHEMA)


def study(study_id: int, source: str = "workbook", layout: str | None = "matrix", file_bytes: int | None = 1000) -> tuple:
    return (study_id, f"uploads/{study_id}.xlsx", source, "lab-01", "M-1", layout, T0, file_bytes)
