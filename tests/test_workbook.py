"""Workbook sheets: header matching, compounds, issues and the xlsx codec."""

from assay_spark.sources import workbook as wb
from assay_spark.sources.xlsx import decode_workbook, encode_workbook
from fixtures import CELLS_SCHEMA, studies_frame, study

REQ = ["Index", "Date", "Analyst", "Sample", "Units", "Level", "Notes"]


def sheet_cells(spark, rows):
    return spark.createDataFrame(rows, CELLS_SCHEMA)


def data_sheet(study_id, headers, body=()):
    cells = [(study_id, "Validation data", 1, i + 1, h) for i, h in enumerate(headers)]
    for r, values in enumerate(body, start=2):
        cells += [(study_id, "Validation data", r, i + 1, v) for i, v in enumerate(values) if v is not None]
    return cells


def test_header_quirks(spark):
    # made-up headers with odd spacing and case
    headers = ["  iNdEx ", "Date", "Analyst", "sample\t", "Units", "level", "Notes", "LEVEL", "Co", "CO", "101"]
    cells = sheet_cells(spark, data_sheet(1, headers, [["1", "d", "a", "tap", "u", "5", None, "10", "1", "2", "3"]]))
    found = {r.required_name: (r.col_no, r.raw_header) for r in wb.normalize_headers(cells).collect()}
    assert found["Index"] == (1, "  iNdEx ") and found["Sample"] == (4, "sample\t") and found["Level"] == (8, "LEVEL")
    comps = sorted((r.compound_pos, r.compound, r.is_duplicate) for r in wb.discover_compounds(cells).collect())
    assert comps == [(1, "Co", False), (2, "CO", False), (3, "101", False)]
    long = wb.unpivot_measurements(cells).collect()
    assert {r.level_text for r in long} == {"10"} and len(long) == 3


def test_missing_columns_in_required_order(spark):
    cells = sheet_cells(spark, data_sheet(1, ["Index", "Date", "Analyst", "Sample", "Level", "X"]))
    row = wb.missing_columns(cells).first()
    assert (row.missing, row.n_missing) == ("Units, Notes", 2)


def test_issue_codes(spark):
    good = data_sheet(1, [*REQ, "A"], [["1", "d", "a", "s", "u", "10", None, "9.5"]])
    no_comp = data_sheet(2, REQ, [["1", "d", "a", "s", "u", "10", None]])
    dup = data_sheet(3, [*REQ, "A", " A "], [["1", "d", "a", "s", "u", "10", None, "1", "2"]])
    other = [(4, "Sheet1", 1, 1, "x")]
    text_levels = data_sheet(6, [*REQ, "A"], [["1", "d", "a", "s", "u", "QC", None, "1"]])
    crit_bad = [(1, "Criteria", 1, 1, "Criterion")]
    info = [(i, "Info", 1, 1, "P") for i in (1, 2, 3, 4, 6)]
    cells = sheet_cells(spark, good + no_comp + dup + other + text_levels + crit_bad + info)
    studies = studies_frame(spark, [study(i) for i in (1, 2, 3, 4, 5, 6)])
    got = {(r.study_id, r.code, r.severity) for r in wb.ingest_issues(cells, studies).collect()}
    crit_missing = {(i, "criteria_missing", "warning") for i in (2, 3, 4, 6)}
    assert got == crit_missing | {
        (1, "criteria_malformed", "warning"),
        (2, "no_compounds", "warning"),
        (3, "duplicate_compounds", "error"),
        (4, "data_sheet_missing", "error"),
        (5, "unreadable_workbook", "error"),
        (6, "no_valid_levels", "warning"),
        (6, "no_valid_data", "warning"),
    }


def test_xlsx_round_trip_keeps_every_character():
    # made-up cell texts, including characters XML cannot hold directly
    values = ["a", "  pad ", "tab\there", "nb\xa0sp", "_x0041_", "cr\r\nlf", "ctl\x0bx", "µg/L", "<0.5", "&<>\"'"]
    book = encode_workbook([("Validation data", [(1, i + 1, v) for i, v in enumerate(values)]), ("Info", [(3, 2, 1.5)])])
    cells = list(decode_workbook(book))
    assert [c[3] for c in cells[: len(values)]] == values
    assert cells[-1] == ("Info", 3, 2, "1.5")


def test_corrupt_file_is_quarantined(spark, tmp_path):
    from assay_spark.plans.uploads import decode_upload_folder

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "7.xlsx").write_bytes(encode_workbook([("Info", [(1, 1, "P"), (1, 2, "V")])]))
    (tmp_path / "in" / "8.xlsx").write_bytes(b"\0" * 64)
    out = decode_upload_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in out["cells"].collect()) == [(7, "Info", 1, 1, "P"), (7, "Info", 1, 2, "V")]
    assert [(r.study_id, r.code) for r in out["issues"].collect()] == [(8, "unreadable_workbook")]
