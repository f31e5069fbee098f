"""Workbook studies held as decoded cells: headers, compounds, measurements,
criteria, project info and the quarantine table of ingest issues.

A workbook arrives as cells ``(study_id, sheet, row_no, col_no, value)``.
Sheets are read by exact name.  Rows are rebuilt with one aggregate per
sheet (a map ``col_no -> text`` per spreadsheet row, bounded by the sheet
width) and widened or unpivoted against a per-study layout row -- one
small row per study -- so no cell table is joined to itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay_spark.functions.text import REQUIRED_HEADERS, blank_to_null, normal_header, number, trim_ws
from assay_spark.plans.output import write_table
from assay_spark.session import work_path

DATA_SHEET = "Validation data"
CRITERIA_SHEET = "Criteria"
INFO_SHEET = "Info"

# Output names of the metadata columns, by required header.
META_COLUMNS = {
    "Index": "sample_index",
    "Date": "analysis_date",
    "Analyst": "analyst",
    "Sample": "sample_type",
    "Units": "units",
    "Notes": "notes",
    "Level": "level_text",
}
LAYOUT_COLUMNS = {name: f"c_{name.lower()}" for name in REQUIRED_HEADERS}

ERROR, WARNING = "error", "warning"


def has_content(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


def workbook_studies(studies: DataFrame) -> DataFrame:
    return studies.where(F.col("source") == "workbook")


def sheet(cells: DataFrame, name: str) -> DataFrame:
    return cells.where(F.col("sheet") == name)


def sheet_rows(cells: DataFrame, name: str, min_row: int = 1) -> DataFrame:
    """Rows of one sheet as ``(study_id, row_no, cells: map<col_no, text>)``.

    Empty texts read as null.  Every stored cell makes its row exist, even
    an empty one.
    """
    return (
        sheet(cells, name)
        .where(F.col("row_no") >= min_row)
        .groupBy("study_id", "row_no")
        .agg(F.map_from_entries(F.collect_list(F.struct("col_no", blank_to_null("value")))).alias("cells"))
    )


def cell(col_no: Column | str | int) -> Column:
    """Text of the cell at ``col_no`` of a row built by :func:`sheet_rows`."""
    key = F.lit(col_no) if isinstance(col_no, int) else (F.col(col_no) if isinstance(col_no, str) else col_no)
    return F.try_element_at(F.col("cells"), key)


# --- Measurement sheet -------------------------------------------------------


def header_cells(cells: DataFrame) -> DataFrame:
    """Row 1 of the measurement sheet, non-empty cells only."""
    return sheet(cells, DATA_SHEET).where((F.col("row_no") == 1) & has_content("value")).select(
        "study_id", "col_no", "value"
    )


def _required_name(norm: Column) -> Column:
    expr = None
    for name in REQUIRED_HEADERS:
        expr = (F.when(norm == name.lower(), name) if expr is None else expr.when(norm == name.lower(), name))
    return expr


def normalize_headers(cells: DataFrame) -> DataFrame:
    """Required headers matched case-insensitively after trimming; the later
    column wins when a name is spelled twice."""
    h = header_cells(cells).withColumn("required_name", _required_name(normal_header("value")))
    return (
        h.where(F.col("required_name").isNotNull())
        .groupBy("study_id", "required_name")
        .agg(F.max_by(F.struct("col_no", "value"), "col_no").alias("_w"))
        .select("study_id", "required_name", F.col("_w.col_no").alias("col_no"), F.col("_w.value").alias("raw_header"))
    )


def study_outline(cells: DataFrame) -> DataFrame:
    """One row per study, from one aggregate over ``cells``: which sheets it has, the
    width of its Criteria header, the column of each required header (null when
    absent), ``complete`` if all are there, the compound columns and ``repeated``,
    the compound names given more than once.

    Compounds are named header cells right of Notes that are not required names.
    The arrays are bounded by the sheet width, not by the data.
    """
    on = lambda name: F.col("sheet") == name
    in_header = (F.col("row_no") == 1) & has_content("value")
    header = F.struct("col_no", normal_header("value").alias("normal"), trim_ws("value").alias("compound"))
    found = cells.groupBy("study_id").agg(
        F.bool_or(on(DATA_SHEET)).alias("has_data"),
        F.bool_or(on(INFO_SHEET)).alias("has_info"),
        F.bool_or(on(CRITERIA_SHEET)).alias("has_criteria"),
        F.count_if(on(CRITERIA_SHEET) & in_header).alias("n_header"),
        F.array_sort(F.collect_list(F.when(on(DATA_SHEET) & in_header, header))).alias("headers"),
    )
    # The later column wins when a required name is spelled twice.
    column = lambda name: F.array_max(F.filter("headers", lambda h: h["normal"] == name.lower())["col_no"])
    placed = found.select("*", *[column(name).alias(c) for name, c in LAYOUT_COLUMNS.items()])
    compounds = F.filter("headers", lambda h: (
        (h["col_no"] > F.col("c_notes")) & (h["compound"] != "") & ~h["normal"].isin([n.lower() for n in REQUIRED_HEADERS])))
    complete = F.forall(F.array(*LAYOUT_COLUMNS.values()), lambda c: c.isNotNull())
    listed = placed.withColumn("complete", complete).withColumn("compounds", F.when(F.col("complete"), F.transform(
        compounds, lambda h, i: F.struct((i + 1).alias("compound_pos"), h["col_no"].alias("col_no"), h["compound"].alias("compound")))))
    names = listed.withColumn("names", F.array_sort("compounds.compound"))
    repeated = F.array_distinct(F.filter("names", lambda name, i: name == F.get("names", i - 1)))
    return names.withColumn("repeated", repeated).drop("headers", "names")


def _missing_names() -> Column:
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(n)) for n, c in LAYOUT_COLUMNS.items()]))


def missing_columns(cells: DataFrame) -> DataFrame:
    """Required columns absent from each measurement sheet, in required order."""
    return (
        study_outline(sheet(cells, DATA_SHEET)).where(~F.col("complete"))
        .select("study_id", F.array_join(_missing_names(), ", ").alias("missing"), F.size(_missing_names()).cast("int").alias("n_missing"))
    )


def complete_outline(cells: DataFrame) -> DataFrame:
    """Outlines of studies whose measurement sheet has all seven required headers."""
    return study_outline(sheet(cells, DATA_SHEET).where(F.col("row_no") == 1)).where("complete")


def discover_compounds(cells: DataFrame) -> DataFrame:
    """Compound columns: named header cells right of Notes that are not required names."""
    return complete_outline(cells).select("study_id", "repeated", F.inline("compounds")).select(
        "study_id", "col_no", "compound_pos", "compound", F.array_contains("repeated", F.col("compound")).alias("is_duplicate"))


def study_layout(cells: DataFrame) -> DataFrame:
    """Per analysable study: metadata columns and the compound list.

    Studies with a duplicate compound name are left out.
    """
    return complete_outline(cells).where(F.size("repeated") == 0).select("study_id", *LAYOUT_COLUMNS.values(), "compounds")


def body_rows(cells: DataFrame) -> DataFrame:
    """Measurement-sheet body rows (row_no > 1 with at least one stored cell)."""
    return sheet_rows(cells, DATA_SHEET, min_row=2)


def ingest_measurements(cells: DataFrame, studies: DataFrame) -> DataFrame:
    """Every body cell tagged with its column header, rows padded to the header width."""
    hdr = header_cells(cells).groupBy("study_id").agg(
        F.array_sort(F.collect_list(F.struct("col_no", F.col("value").alias("header")))).alias("_hdr")
    )
    wb = workbook_studies(studies).select("study_id")
    rows = body_rows(cells).join(hdr, "study_id").join(wb, "study_id", "left_semi")
    return rows.select("study_id", "row_no", "cells", F.explode("_hdr").alias("_h")).select(
        "study_id", "row_no", F.col("_h.col_no").alias("col_no"), F.col("_h.header").alias("header"),
        cell("_h.col_no").alias("value"),
    )


def unpivot_measurements(cells: DataFrame) -> DataFrame:
    """One row per body row and compound column, missing cells kept, no coercion."""
    lay = study_layout(cells)
    rows = body_rows(cells).join(lay, "study_id")
    meta = [cell(LAYOUT_COLUMNS[h]).alias(out) for h, out in META_COLUMNS.items()]
    return rows.select("study_id", "row_no", "cells", *meta, F.explode("compounds").alias("_c")).select(
        "study_id", "row_no",
        F.col("_c.compound").alias("compound"),
        F.col("_c.compound_pos").alias("compound_pos"),
        "sample_index", "analysis_date", "analyst", "sample_type", "units", "notes", "level_text",
        cell("_c.col_no").alias("raw_value"),
    )


def valid_workbook_measurements(long_rows: DataFrame) -> DataFrame:
    """Coerced long rows with a numeric measurement and level."""
    return long_rows.select(
        "study_id", "row_no", "compound", "compound_pos", "analyst", "sample_type", "analysis_date", "units",
        number("level_text").alias("level"), number("raw_value").alias("measurement"),
    ).where(F.col("level").isNotNull() & F.col("measurement").isNotNull())


# --- Info and Criteria sheets ------------------------------------------------


def drop_blank_rows(cells: DataFrame) -> DataFrame:
    """Info and Criteria rows with at least one cell holding text."""
    return (
        cells.where(F.col("sheet").isin(INFO_SHEET, CRITERIA_SHEET) & has_content("value"))
        .groupBy("study_id", "sheet", "row_no")
        .agg(F.count(F.lit(1)).cast("int").alias("n_cells"))
    )


def project_info(cells: DataFrame) -> DataFrame:
    """Headerless Info sheet as ordered (property, value) rows; blank rows removed."""
    rows = sheet(cells, INFO_SHEET).where(F.col("col_no").isin(1, 2) & has_content("value"))
    return rows.groupBy("study_id", "row_no").agg(
        F.max(F.when(F.col("col_no") == 1, F.col("value"))).alias("property"),
        F.max(F.when(F.col("col_no") == 2, F.col("value"))).alias("value"),
    )


def applied_criteria(cells: DataFrame) -> DataFrame:
    """Criteria matrices as exported: one row per body row and compound column.

    Column 1 is the criterion (trimmed), column 2 the level (coerced; rows
    without one dropped), each further header cell a compound (trimmed).
    Duplicated keys and raw limit texts are kept.
    """
    crit = sheet(cells, CRITERIA_SHEET)
    hdr = crit.where((F.col("row_no") == 1) & has_content("value"))
    matrix_studies = hdr.groupBy("study_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    compounds = (
        hdr.where(F.col("col_no") >= 3)
        .groupBy("study_id")
        .agg(F.collect_list(F.struct("col_no", trim_ws("value").alias("compound"))).alias("_comps"))
    )
    rows = (
        crit.where((F.col("row_no") > 1) & has_content("value"))
        .groupBy("study_id", "row_no")
        .agg(F.map_from_entries(F.collect_list(F.struct("col_no", "value"))).alias("cells"))
        .join(matrix_studies.select("study_id"), "study_id", "left_semi")
        .join(compounds, "study_id")
        .select("study_id", "row_no", "cells", "_comps",
                trim_ws(cell(1)).alias("criterion"), number(cell(2)).alias("level"))
        .where(F.col("level").isNotNull())
    )
    # Row maps hold only cells with text, so an absent key is an empty cell.
    return rows.select(
        "study_id", "row_no", "criterion", "level", "cells", F.explode("_comps").alias("_c")
    ).select(
        "study_id", "row_no", F.col("_c.col_no").alias("col_no"), "criterion", "level",
        F.col("_c.compound").alias("compound"), cell("_c.col_no").alias("raw_limit"),
    )


def unpivot_criteria(applied: DataFrame) -> DataFrame:
    """Long limits: blank cells dropped, then limits coerced (text stays as null)."""
    return applied.where(F.col("raw_limit").isNotNull() & (trim_ws("raw_limit") != "")).select(
        "study_id", "row_no", "col_no", "criterion", "level", "compound",
        number("raw_limit").alias("limit_value"),
    )


def matrix_layout_studies(studies: DataFrame) -> DataFrame:
    return workbook_studies(studies).where(
        F.col("criteria_layout").isNull() | (F.col("criteria_layout") == "matrix")
    ).select("study_id")


def global_layout_studies(studies: DataFrame) -> DataFrame:
    return workbook_studies(studies).where(F.col("criteria_layout") == "global").select("study_id")


def matrix_limits_long(cells: DataFrame, studies: DataFrame) -> DataFrame:
    """Long limits of matrix-layout studies, ready for last-row-wins resolution."""
    return unpivot_criteria(applied_criteria(cells)).join(matrix_layout_studies(studies), "study_id", "left_semi")


def ingest_criteria_matrix(cells: DataFrame, studies: DataFrame) -> DataFrame:
    """One limit per (study, compound, level, criterion): greatest row_no wins,
    ties by greatest col_no; a winning text erases and stays null."""
    long = matrix_limits_long(cells, studies)
    return (
        long.groupBy("study_id", "compound", "level", "criterion")
        .agg(F.max_by("limit_value", F.struct("row_no", "col_no")).alias("limit_value"))
    )


def global_criteria_rows(cells: DataFrame, studies: DataFrame) -> DataFrame:
    """Headerless global Criteria rows of global-layout studies: trimmed
    criterion (non-empty), raw limit text and its row."""
    crit = sheet(cells, CRITERIA_SHEET).where(F.col("col_no").isin(1, 2))
    rows = crit.groupBy("study_id", "row_no").agg(
        F.max(F.when(F.col("col_no") == 1, blank_to_null("value"))).alias("_c1"),
        F.max(F.when(F.col("col_no") == 2, blank_to_null("value"))).alias("limit_text"),
    )
    return (
        rows.join(global_layout_studies(studies), "study_id", "left_semi")
        .select("study_id", "row_no", trim_ws("_c1").alias("criterion"), "limit_text")
        .where(F.col("criterion").isNotNull() & (F.col("criterion") != ""))
    )


def ingest_global_criteria(cells: DataFrame, studies: DataFrame) -> DataFrame:
    """One limit per (study, criterion name), the greatest row_no winning."""
    rows = global_criteria_rows(cells, studies)
    return (
        rows.groupBy("study_id", "criterion")
        .agg(F.max_by(F.struct("row_no", "limit_text"), "row_no").alias("_w"))
        .select("study_id", "criterion", F.col("_w.row_no").alias("row_no"), F.col("_w.limit_text").alias("limit_text"))
        .withColumn("limit_value", number("limit_text"))
    )


# --- Issues ------------------------------------------------------------------


def body_checks(cells: DataFrame, outlines: DataFrame) -> DataFrame:
    """Per study whether a body row has a numeric level (``level_ok``), whether one also has
    a numeric measurement (``data_ok``), and whether a limit read without a header is text
    (``limit_bad``)."""
    in_data = F.col("sheet") == DATA_SHEET
    read = cells.where((in_data & (F.col("row_no") > 1)) | ((F.col("sheet") == CRITERIA_SHEET) & (F.col("col_no") == 2)))
    read = read.select("study_id", "sheet", "row_no", "col_no", (trim_ws("value") != "").alias("filled"), number("value").isNotNull().alias("numeric"))
    columns = outlines.select("study_id", "c_level", F.col("compounds.col_no").alias("measured"))
    rows = read.join(columns, "study_id").groupBy("study_id", "sheet", "row_no").agg(
        F.bool_or(in_data & F.col("numeric") & (F.col("col_no") == F.col("c_level"))).alias("level"),
        F.bool_or(in_data & F.col("numeric") & F.array_contains("measured", F.col("col_no"))).alias("measurement"),
        F.bool_or(~in_data & F.col("filled") & ~F.col("numeric") & (F.col("col_no") == 2)).alias("text_limit"),
    )
    return rows.groupBy("study_id").agg(
        F.bool_or("level").alias("level_ok"),
        F.bool_or(F.col("level") & F.col("measurement")).alias("data_ok"),
        F.bool_or("text_limit").alias("limit_bad"),
    )


def _issue(code: str, severity: str, when: Column, detail: Column) -> Column:
    return F.when(when, F.struct(F.lit(code).alias("code"), F.lit(severity).alias("severity"), detail.alias("detail")))


def ingest_issues(cells: DataFrame, studies: DataFrame) -> DataFrame:
    """Quarantine table: one row per (workbook study, issue code).

    Errors (the study is excluded from every result): unreadable_workbook,
    data_sheet_missing, missing_columns, duplicate_compounds.  Warnings:
    no_compounds, no_valid_levels, no_valid_data, info_missing,
    criteria_missing, criteria_malformed.  Data-sheet checks stop at the
    first data-sheet error.  The cells are read twice: for one outline per
    study, which is written as a small table, and for the checks of its rows.
    """
    outlines = write_table(study_outline(cells), work_path(cells.sparkSession, "ingest_issues"), "outlines")
    s = (
        workbook_studies(studies).select("study_id", "criteria_layout")
        .join(outlines, "study_id", "left")
        .join(body_checks(cells, outlines), "study_id", "left")
    )
    holds = lambda name: F.coalesce(F.col(name), F.lit(False))
    readable, has_data = F.col("has_data").isNotNull(), holds("has_data")
    dup = F.coalesce(F.size("repeated"), F.lit(0)) > 0
    chain_ok = has_data & holds("complete") & ~dup
    matrix = F.col("criteria_layout").isNull() | (F.col("criteria_layout") == "matrix")
    malformed = holds("has_criteria") & (
        (matrix & (F.col("n_header") < 2)) | ((F.col("criteria_layout") == "global") & holds("limit_bad"))
    )
    candidates = F.array(
        _issue("unreadable_workbook", ERROR, ~readable, F.lit("workbook has no decodable cells")),
        _issue("data_sheet_missing", ERROR, readable & ~has_data, F.lit(f"no sheet named '{DATA_SHEET}'")),
        _issue("missing_columns", ERROR, has_data & ~holds("complete"),
               F.concat(F.lit("missing required columns: "), F.array_join(_missing_names(), ", "))),
        _issue("duplicate_compounds", ERROR, has_data & holds("complete") & dup,
               F.concat(F.lit("compound names repeated after trimming: "), F.array_join("repeated", ", "))),
        _issue("no_compounds", WARNING, chain_ok & (F.size("compounds") == 0), F.lit("no compound column right of Notes")),
        _issue("no_valid_levels", WARNING, chain_ok & ~holds("level_ok"),
               F.lit("no body row has a numeric level")),
        _issue("no_valid_data", WARNING, chain_ok & (F.size("compounds") > 0) & ~holds("data_ok"),
               F.lit("no cell has a numeric measurement and level")),
        _issue("info_missing", WARNING, readable & ~holds("has_info"), F.lit(f"no sheet named '{INFO_SHEET}'")),
        _issue("criteria_missing", WARNING, readable & ~holds("has_criteria"),
               F.lit(f"no sheet named '{CRITERIA_SHEET}'")),
        _issue("criteria_malformed", WARNING, malformed,
               F.when(matrix, F.lit("criteria matrix header has fewer than two cells"))
               .otherwise(F.lit("a global limit is not a number"))),
    )
    return (
        s.select("study_id", F.explode(F.filter(candidates, lambda x: x.isNotNull())).alias("_i"))
        .select("study_id", "_i.code", "_i.severity", "_i.detail")
    )


def error_studies(issues: DataFrame) -> DataFrame:
    return issues.where(F.col("severity") == ERROR).select("study_id").distinct()
