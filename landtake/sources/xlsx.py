"""Spreadsheet (XLSX) sink as a Spark Python data source.

Each write task streams its partition into its own workbook (one sheet, heading row first),
so rows never pass through the driver. A workbook is a zip of a few XML parts; strings are
written inline, so IDs and phone numbers stay text with their leading zeros. A partition larger
than a sheet's row limit continues in a further workbook. Tasks write into a staging folder of the
same file system, which all executors share; the commit moves the workbooks of successful tasks out
of it and removes it, and so does a failed job.
"""

from __future__ import annotations

import json
import uuid
import zipfile
from dataclasses import dataclass
from xml.sax.saxutils import escape

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from landtake.session import ship_package

FORMAT = "landtake_xlsx"
MAX_ROWS = 1_048_576  # rows per sheet, heading included

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>'
)
_SHEET_HEAD = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
)
_SHEET_TAIL = "</sheetData></worksheet>"


def _cell(value) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, bool):
        return f'<c t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f"<c><v>{value!r}</v></c>"
    text = escape(str(value))
    return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _row(values) -> str:
    return "<row>" + "".join(_cell(v) for v in values) + "</row>"


class _Sink:
    """Only what a zip archive needs of a stream that can't go back."""

    def __init__(self, stream):
        self.write, self.flush = stream.write, stream.flush


class _Book:
    """One workbook being streamed to a file system."""

    def __init__(self, files: fs.FileSystem, path: str, headings: list[str]):
        self.path = path
        self.stream = files.open_output_stream(path)
        self.zip = zipfile.ZipFile(_Sink(self.stream), "w", compression=zipfile.ZIP_DEFLATED)
        self.zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self.zip.writestr("_rels/.rels", _ROOT_RELS)
        self.zip.writestr("xl/workbook.xml", _WORKBOOK)
        self.zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self.sheet = self.zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self.sheet.write(_SHEET_HEAD.encode())
        self.rows = 0
        self.add(headings)

    def add(self, values) -> None:
        self.sheet.write(_row(values).encode())
        self.rows += 1

    def close(self) -> None:
        self.sheet.write(_SHEET_TAIL.encode())
        self.sheet.close()
        self.zip.close()
        self.stream.close()


def write_workbooks(rows, folder: str, stem: str, headings: list[str], max_rows: int = MAX_ROWS,
                    files: fs.FileSystem | None = None) -> list[str]:
    """Streams rows into as many workbooks as the sheet row limit needs; returns their paths."""
    files = files or fs.LocalFileSystem()
    files.create_dir(folder, recursive=True)
    written: list[str] = []
    book = None
    for row in rows:
        if book is None or book.rows >= max_rows:
            if book is not None:
                book.close()
            book = _Book(files, f"{folder}/{stem}-{len(written):03d}.xlsx", headings)
            written.append(book.path)
        book.add(list(row))
    if book is not None:
        book.close()
    return written


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path in it of a URI or a plain local path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


@dataclass
class Workbooks(WriterCommitMessage):
    """Staged workbooks of one successful task."""

    paths: list[str]


class XlsxDataSource(DataSource):
    """``df.write.format("landtake_xlsx").option("path", p).option("headings", json_list)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return XlsxWriter(self.options, schema)


class XlsxWriter(DataSourceWriter):
    def __init__(self, options, schema):
        self.path = options["path"].rstrip("/")
        self.staging = f"_staging-{uuid.uuid4().hex}"
        self.headings = json.loads(options["headings"]) if "headings" in options else schema.fieldNames()
        self.max_rows = int(options.get("max_rows", MAX_ROWS))

    def write(self, iterator) -> WriterCommitMessage:
        from pyspark import TaskContext

        files, folder = _place(self.path)
        task = TaskContext.get()
        attempt = f"{folder}/{self.staging}/{task.taskAttemptId()}"
        return Workbooks(write_workbooks(iterator, attempt, f"part-{task.partitionId():05d}", self.headings, self.max_rows, files))

    def commit(self, messages) -> None:
        files, folder = _place(self.path)
        files.create_dir(f"{folder}/{self.staging}", recursive=True)
        staged = [path for m in messages if m is not None for path in m.paths]
        for path in staged:
            files.move(path, f"{folder}/{path.rsplit('/', 1)[1]}")
        if not staged:  # an empty result still gets its heading row
            _Book(files, f"{folder}/part-00000-000.xlsx", self.headings).close()
        files.delete_dir(f"{folder}/{self.staging}")

    def abort(self, messages) -> None:
        files, folder = _place(self.path)
        if files.get_file_info(f"{folder}/{self.staging}").type == fs.FileType.Directory:
            files.delete_dir(f"{folder}/{self.staging}")


def register(spark) -> None:
    ship_package(spark)
    spark.dataSource.register(XlsxDataSource)


def read_workbook(path: str) -> list[list[str | None]]:
    """Reads the first sheet of a workbook written by this sink back as rows of cell texts."""
    import xml.etree.ElementTree as ET

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    with zipfile.ZipFile(path) as z:
        root = ET.fromstring(z.read("xl/worksheets/sheet1.xml"))
    out = []
    for row in root.iter(f"{{{ns['m']}}}row"):
        values = []
        for c in row.findall("m:c", ns):
            t = c.find("m:is/m:t", ns)
            v = c.find("m:v", ns)
            values.append(t.text if t is not None else (v.text if v is not None else None))
        out.append(values)
    return out
