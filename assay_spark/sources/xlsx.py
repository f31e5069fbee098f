"""Reading and writing .xlsx workbooks inside Spark tasks.

An .xlsx file is a zip of XML parts.  Decoding needs only the workbook part
(sheet names), its relationships (sheet part paths), the shared strings, the
styles that mark dates and each sheet's ``<c>`` cells.  Writing produces the
minimal set of parts a spreadsheet application opens.  Both run per file
inside tasks: a workbook cannot be split, so one file is the unit of work and
the decoded cells leave the task as Arrow batches.

Texts keep every character: characters XML 1.0 cannot carry (and carriage
returns, which XML parsers fold) are written as ``_xHHHH_`` escapes, the
spreadsheet convention, and decoded back.
"""

from __future__ import annotations

import datetime as dt
import functools
import io
import itertools
import numbers
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from typing import IO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

CELL_SCHEMA = "path string, sheet string, row_no long, col_no int, value string, error string"

_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE = re.compile("[\x00-\x08\x0b\x0c\x0d\x0e-\x1f\ufffe\uffff]|_x[0-9A-Fa-f]{4}_")
_SPECIAL = re.compile(f"[&<>]|{_NEEDS_ESCAPE.pattern}")


@functools.lru_cache(4096)
def column_letters(col_no: int) -> str:
    letters = ""
    while col_no > 0:
        col_no, rem = divmod(col_no - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


@functools.lru_cache(4096)
def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _escape_text(text: str) -> str:
    if not _SPECIAL.search(text):  # most texts
        return text

    def repl(m: re.Match) -> str:
        s = m.group(0)
        if s.startswith("_x"):
            return "_x005F_" + s[1:]
        return "_x%04X_" % ord(s)

    return escape(_NEEDS_ESCAPE.sub(repl, text))


def _unescape_text(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


@functools.lru_cache(4096)
def _name(tag: str) -> str:
    """A tag or attribute name without its namespace: strict and transitional files differ only there."""
    return tag.rsplit("}", 1)[-1]


def _parts(elem: ET.Element | None, name: str) -> list[ET.Element]:
    return [] if elem is None else [child for child in elem if _name(child.tag) == name]


def _part(elem: ET.Element | None, name: str) -> ET.Element | None:
    for child in () if elem is None else elem:
        if _name(child.tag) == name:
            return child
    return None


def _text_of(elem: ET.Element) -> str:
    """Text of a shared or inline string, rich runs included, reading aids left out."""
    if len(elem) == 1 and _name(elem[0].tag) == "t":  # no rich text, as in most cells
        return _unescape_text(elem[0].text or "")
    runs = [t for run in _parts(elem, "r") for t in _parts(run, "t")]
    return _unescape_text("".join(t.text or "" for t in _parts(elem, "t") + runs))


# --- decoding -----------------------------------------------------------------

# Number formats that spreadsheets show as dates or times without defining them in the file.
BUILT_IN_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_NOT_FORMAT_LETTERS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


def _relations(zf: zipfile.ZipFile, part: str) -> list[tuple[str, str, str]]:
    """(id, kind, path) of the parts that ``part`` refers to; the file itself is the part ''."""
    folder, base = posixpath.split(part)
    root = ET.fromstring(zf.read(posixpath.join(folder, "_rels", base + ".rels")))
    return [(r.get("Id"), r.get("Type").rsplit("/", 1)[-1], posixpath.normpath(posixpath.join("/", folder, r.get("Target"))).lstrip("/"))
            for r in root if r.get("TargetMode") != "External"]


def _date_styles(styles: ET.Element) -> set[int]:
    """Indexes of the cell styles that show a number as a date or time."""
    codes = {int(f.get("numFmtId")): _NOT_FORMAT_LETTERS.sub("", f.get("formatCode", "")) for f in _parts(_part(styles, "numFmts"), "numFmt")}
    dates = BUILT_IN_DATE_FORMATS - set(codes) | {i for i, code in codes.items() if re.search("[ymdhs]", code.lower())}
    return {i for i, style in enumerate(_parts(_part(styles, "cellXfs"), "xf")) if int(style.get("numFmtId", 0)) in dates}


def date_text(serial: str, from_1904: bool = False) -> str:
    """ISO text of a day number: ``2024-01-31``, with a time if it has one.

    Numbers below one are times of day; what is no day number stays as it is.
    """
    try:
        days, seconds = divmod(round(float(serial) * 86400), 86400)
        # Spreadsheets count a 29 February 1900, so later days lie one further on.
        first = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30 if days > 60 else 31)
        moment = first + dt.timedelta(days=days, seconds=seconds)
    except (ValueError, OverflowError):
        return serial
    if days < 0:
        return serial
    if days == 0 and not from_1904:
        return moment.time().isoformat()
    return moment.isoformat(sep=" ") if seconds else moment.date().isoformat()


def decode_workbook(data: bytes) -> Iterator[tuple[str, int, int, str]]:
    """Yield ``(sheet, row_no, col_no, text)`` for every non-empty cell, sheet by sheet and row by row."""
    zf = zipfile.ZipFile(io.BytesIO(data))
    book = {kind: path for _, kind, path in _relations(zf, "")}["officeDocument"]
    relations = _relations(zf, book)
    by_kind, by_id = {kind: path for _, kind, path in relations}, {rid: path for rid, _, path in relations}
    shared = [_text_of(si) for si in _parts(ET.fromstring(zf.read(by_kind["sharedStrings"])), "si")] if "sharedStrings" in by_kind else []
    dates = _date_styles(ET.fromstring(zf.read(by_kind["styles"]))) if "styles" in by_kind else set()
    root = ET.fromstring(zf.read(book))
    settings = _part(root, "workbookPr")
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    for sheet in _parts(_part(root, "sheets"), "sheet"):
        part = by_id[next(v for k, v in sheet.attrib.items() if _name(k) == "id")]
        with zf.open(part) as xml:
            for row_no, col_no, cell in _sheet_cells(xml):
                text = _cell_text(cell, shared, dates, from_1904)
                if text:
                    yield sheet.get("name"), row_no, col_no, text


def _sheet_cells(xml: IO[bytes]) -> Iterator[tuple[int, int, ET.Element]]:
    """Cells with their places; rows and cells without a reference follow the one before them."""
    row_no = 0
    for _, row in ET.iterparse(xml):
        if _name(row.tag) != "row":
            continue
        row_no, col_no = int(row.get("r") or row_no + 1), 0
        for cell in _parts(row, "c"):
            ref = cell.get("r")
            col_no = column_number(_REF.match(ref)[1]) if ref else col_no + 1
            yield row_no, col_no, cell
        row.clear()


def _cell_text(cell: ET.Element, shared: list[str], dates: set[int], from_1904: bool) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        text = _part(cell, "is")
        return None if text is None else _text_of(text)
    value = _part(cell, "v")
    if value is None or not value.text:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    if kind == "d":
        return value.text.removesuffix("T00:00:00").replace("T", " ")
    if kind == "str":
        return _unescape_text(value.text)
    return date_text(value.text, from_1904) if kind == "n" and int(cell.get("s", 0)) in dates else value.text


CELLS_A_BATCH = 20_000
_BATCH_SCHEMA = pa.schema([("path", pa.string()), ("sheet", pa.string()), ("row_no", pa.int64()), ("col_no", pa.int32()), ("value", pa.string()), ("error", pa.string())])


def _file_rows(path: str, read: Callable[[], bytes]) -> Iterator[tuple]:
    error = None
    try:
        for cell in decode_workbook(read()):
            yield (path, *cell, None)
    except Exception as exc:  # a corrupt upload must not stop the job
        error = f"{type(exc).__name__}: {exc}"
    yield path, None, None, None, None, error


def decoded_batches(path: str, read: Callable[[], bytes]) -> Iterator[pa.RecordBatch]:
    """A file's cells, then one row without a sheet that closes the file and holds its error,
    if any.  Cells leave in batches, never as a whole file."""
    rows = _file_rows(path, read)
    while some := list(itertools.islice(rows, CELLS_A_BATCH)):
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*some), _BATCH_SCHEMA)], schema=_BATCH_SCHEMA)


# --- encoding -----------------------------------------------------------------

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    "{sheets}</Types>"
)
_SHEET_TYPE = (
    '<Override PartName="/xl/worksheets/sheet{i}.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{PKG_REL_NS}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)

# Style 0 is plain, style 1 shows a day number as a date.
_STYLES = (
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<styleSheet xmlns="{MAIN_NS}"><fonts count="1"><font/></fonts>'
    '<fills count="1"><fill/></fills><borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
)


def _text_xml(ref: str, text: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_escape_text(text)}</t></is></c>'


def _cell_xml(row_no: int, col_no: int, value) -> str:
    ref = f"{column_letters(col_no)}{row_no}"
    if isinstance(value, str):  # most cells
        return _text_xml(ref, value)
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, numbers.Integral):
        return f'<c r="{ref}"><v>{int(value)}</v></c>'
    if isinstance(value, numbers.Real):
        return f'<c r="{ref}"><v>{float(value)!r}</v></c>'
    if isinstance(value, dt.date):
        return f'<c r="{ref}" s="1"><v>{(value - dt.date(1899, 12, 30)).days}</v></c>'
    return _text_xml(ref, str(value))


def encode_workbook(sheets: list[tuple[str, Iterable[tuple[int, int, object]]]]) -> bytes:
    """Build an .xlsx from ``[(sheet name, [(row_no, col_no, value), ...]), ...]``.

    Strings become inline text cells, ints and floats numeric cells written
    with their shortest round-trip form (unrounded), dates after February 1900
    date cells; None is left empty.
    """
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", _CONTENT_TYPES.format(
            sheets="".join(_SHEET_TYPE.format(i=i + 1) for i in range(len(sheets)))))
        zf.writestr("_rels/.rels", _ROOT_RELS)
        zf.writestr("xl/styles.xml", _STYLES)
        sheet_entries, rel_entries = [], []
        for i, (name, cells) in enumerate(sheets, start=1):
            sheet_entries.append(f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>')
            rel_entries.append(
                f'<Relationship Id="rId{i}" '
                'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
                f'Target="worksheets/sheet{i}.xml"/>'
            )
            by_row: dict[int, list[tuple[int, object]]] = {}
            for r, c, v in cells:
                if v is None or (isinstance(v, float) and v != v):
                    continue
                by_row.setdefault(int(r), []).append((int(c), v))
            rows_xml = "".join(
                f'<row r="{r}">' + "".join(_cell_xml(r, c, v) for c, v in sorted(by_row[r], key=lambda x: x[0])) + "</row>"
                for r in sorted(by_row)
            )
            zf.writestr(
                f"xl/worksheets/sheet{i}.xml",
                '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
        zf.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>{"".join(sheet_entries)}</sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            f'<Relationships xmlns="{PKG_REL_NS}">{"".join(rel_entries)}<Relationship Id="styles" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/></Relationships>',
        )
    return buf.getvalue()


def build_workbooks(cells: DataFrame, build: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Runs ``build`` on each study's cells.

    Cells compress to a few bytes, so adaptive execution, which goes by compressed size,
    would join very many of them into one task.  Dealing them into a given number of
    partitions keeps the tasks small.
    """
    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartition(parts, "study_id").groupBy("study_id").applyInPandas(build, schema)


def open_storage(folder: str) -> tuple[FileSystem, str]:
    """The storage that holds a folder, on any that Arrow knows by its address, and the folder's path there."""
    return FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if re.match("file:/[^/]", folder) else folder)


def save_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` as the file ``file_name`` of a folder.  A task that runs again
    writes the same files."""

    def save(rows: Iterable[Row]) -> None:
        storage, root = open_storage(folder)
        storage.create_dir(root)
        for row in rows:
            with storage.open_output_stream(posixpath.join(root, row.file_name)) as out:
                out.write(row.content)

    files.select("file_name", "content").foreachPartition(save)
