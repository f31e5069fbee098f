"""Folders of workbooks: odd names, missing references, dates and corrupt files.

All files are made up for the tests, some deliberately corrupt.
"""

import cProfile
import datetime as dt
import io
import re
import zipfile

import pytest

from assay_spark.plans import uploads, workbooks
from assay_spark.sources.workbook_files import CellStreamReader, deal
from assay_spark.sources.xlsx import build_workbooks, date_text, decode_workbook, encode_workbook
from assay_spark.streaming import uploads as upload_stream
from fixtures import golden_cells, studies_frame, study
from test_golden import EXPECTED_EVALUATION


def golden_book(spark):
    sheets = {}
    for _, sheet, row, col, value in golden_cells(spark):
        is_date = sheet == "Validation data" and col == 2 and row > 1
        sheets.setdefault(sheet, []).append((row, col, dt.date.fromisoformat(value) if is_date else value))
    return encode_workbook(list(sheets.items()))


def without_references(book):
    """The same workbook with no row numbers or cell references."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            new.writestr(name, re.sub(r'<(row|c) r="[A-Z0-9]+"', r"<\1", text) if "sheet" in name else text)
    return out.getvalue()


def test_every_file_is_reported(spark, tmp_path):
    book = golden_book(spark)
    plain = encode_workbook([("S", [(1, 1, "a"), (1, 2, "b"), (2, 1, dt.date(2024, 1, 31))])])
    assert list(decode_workbook(without_references(plain))) == [("S", 1, 1, "a"), ("S", 1, 2, "b"), ("S", 2, 1, "2024-01-31")]
    for name, content in {"Lab A 100% (final).xlsx": book, "7.XLSX": book, "broken.xlsx": b"\0", "cut.xlsx": book[:900], "plain.xlsx": without_references(plain),
                          "_draft.xlsx": book, "sub/.x.xlsx": book, "notes.txt": b"no workbook"}.items():
        (tmp_path / "in" / "sub").mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    rows = uploads.validate_upload_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    for name in ("Lab A 100% (final).xlsx", "7.XLSX", "_draft.xlsx", ".x.xlsx"):
        assert sorted(tuple(r)[1:] for r in rows if r.file_name == name) == EXPECTED_EVALUATION
    assert len(rows) == 4 * len(EXPECTED_EVALUATION)
    table = lambda name: spark.read.parquet(str(tmp_path / "out" / name))
    errors = {(r.study_id.rsplit("/", 1)[-1], r.code) for r in table("issues").where("severity = 'error'").collect()}
    assert errors == {("broken.xlsx", "unreadable_workbook"), ("cut.xlsx", "unreadable_workbook"), ("plain.xlsx", "data_sheet_missing")}
    assert {r[0] for r in table("measurements").select("analysis_date").distinct().collect()} == {f"2024-01-0{d}" for d in range(2, 6)}
    assert len(list((tmp_path / "out" / "files").glob("*.[xX]*"))) == 4

    out = uploads.decode_upload_folder(spark, str(tmp_path / "in"), str(tmp_path / "decoded"))
    assert {r[0] for r in out["cells"].select("study_id").distinct().collect()} == {7}
    assert sorted(r.code for r in out["issues"].collect()) == ["unknown_study"] * 4 + ["unreadable_workbook"] * 2


def test_stream_takes_every_file_once(spark, tmp_path):
    book, folder = golden_book(spark), tmp_path / "in"
    run = lambda: upload_stream.start_upload_stream(spark, str(folder), str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    for names in (["_a.xlsx", "b.xlsx"], [], ["sub/.c.XLSX", "cut.xlsx"]):  # a start without new files changes nothing
        for name in names:
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(book[:900] if name == "cut.xlsx" else book)
        run()
    rows = upload_stream.read_verdicts(spark, str(tmp_path / "out")).collect()
    assert sorted(tuple(r) for r in rows) == sorted((name, *row) for name in ("_a.xlsx", "b.xlsx", ".c.XLSX") for row in EXPECTED_EVALUATION)
    issues = upload_stream.read_table(spark, str(tmp_path / "out"), "issues").where("severity = 'error'")
    assert [(r.study_id.rsplit("/", 1)[-1], r.code) for r in issues.collect()] == [("cut.xlsx", "unreadable_workbook")]


def test_report_workbooks_are_written(spark, tmp_path):
    spark.createDataFrame(golden_cells(spark), "study_id long, sheet string, row_no long, col_no int, value string").write.parquet(str(tmp_path / "sheet_cells.parquet"))
    studies_frame(spark, [study(1)]).write.parquet(str(tmp_path / "studies.parquet"))
    reports = workbooks.report_workbooks(spark, str(tmp_path))
    row = reports.collect()[0]
    assert row.sheet_names == ["Project_Info", "Summary_Statistics", "Applied_Criteria", "Validation_Evaluation"]
    folder = reports.inputFiles()[0].removeprefix("file://").rsplit("/workbooks/", 1)[0]
    with open(f"{folder}/files/1.xlsx", "rb") as file:
        content = file.read()
    assert content == row.content
    cells = {cell[:3]: cell[3] for cell in decode_workbook(content)}
    assert list(dict.fromkeys(sheet for sheet, _, _ in cells)) == row.sheet_names
    assert cells["Summary_Statistics", 6, 4] == repr(0.5**0.5)  # SD of 7 and 8, unrounded
    assert cells["Validation_Evaluation", 3, 7] == "PASS"


@pytest.mark.parametrize("serial, text", [("45322", "2024-01-31"), ("45322.5", "2024-01-31 12:00:00"), ("61", "1900-03-01"), ("1", "1900-01-01"), ("0.25", "06:00:00"), ("-1", "-1"), ("1e99", "1e99")])
def test_day_numbers(serial, text):
    assert date_text(serial) == text


def test_workbooks_are_built_in_many_small_tasks(spark):
    """Few bytes of cells are not joined into one task, however many cells they hold."""
    cells = spark.range(100).selectExpr("id AS study_id", "'S' AS sheet")
    books = build_workbooks(cells, lambda pdf: pdf[["study_id"]], "study_id long")
    assert books.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) and books.count() == 100


def test_files_of_a_large_folder_share_tasks():
    names = [f"{i}.xlsx" for i in range(64_000)]
    parts = deal(names)
    assert sorted(name for part in parts for name in part.names) == sorted(names)
    assert len(parts) == 1000 and len(deal(names[:150])) == 150 and len(deal(names[:5000], alone=True)) == 5000


def test_files_that_arrive_together_share_tasks(tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(450):
        (tmp_path / "in" / f"{i}.xlsx").touch()
    reader = CellStreamReader({"path": str(tmp_path / "in"), "index": str(tmp_path / "index")})
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert len(parts) == 200 and len({name for part in parts for name in part.names}) == 450


def test_plain_texts_are_decoded_in_few_steps():
    """Most cells hold plain text; the others keep every character."""
    odd = ["a&b", "<0.5", "_x0041_", "a\rb", " 1 ", "\x01"]
    book = encode_workbook([("S", [(row, 1, odd[row] if row < len(odd) else f"text {row}") for row in range(1, 2001)])])
    profile = cProfile.Profile()
    cells = profile.runcall(lambda: list(decode_workbook(book)))
    assert [text for *_, text in cells[:6]] == [*odd[1:], "text 6"] and len(cells) == 2000
    assert sum(entry.callcount for entry in profile.getstats()) < 35 * len(cells)
