"""Exported spreadsheets (.xlsx) read from storage and decoded on the executors.

Spark lists and reads the files as binary content, from any store it can reach;
each task decodes the workbooks it holds (a workbook is a zip of XML parts and
cannot be split, so parallelism is across files) and emits one row per
spreadsheet line, a few thousand at a time.  The decoded lines are written once,
so no later step unzips a workbook again.  The header row is kept as the
workbook's header, and every other line is laid out in contract order by exact
header name, so a workbook that lacks a column, or spells one differently,
yields nulls there and is rejected later by the header check.  Only empty cells
are null; text such as 'NA' stays text.  The result has the shape of the
``invoice_workbooks`` and ``einvoice_rows`` tables.
"""

from __future__ import annotations

import io
import logging
import posixpath
import re
import zipfile
from collections.abc import Iterator
from operator import itemgetter
from typing import IO
from xml.etree import ElementTree
from xml.sax.saxutils import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import preset
from ledgerflow.operators.contract import check_contract
from ledgerflow.session import fresh_folder
from ledgerflow.sources.tables import ExportTables

log = logging.getLogger(__name__)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PACKAGE_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

LINE_SCHEMA = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("line", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


# Lines sent to Spark at a time.
_LINES_TOGETHER = 5_000
# Characters that XML cannot hold are written as _x and four hexadecimal digits.
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
# Bytes of a sheet decoded at a time.
_BYTES_TOGETHER = 1 << 20
# The parts of a sheet that are read without building a tree: what comes before the rows and after them, the start of a
# row, and a cell with its column, kind and value or text (after a >, so that an empty text differs from none).  Any other markup is caught by the last group.
_SHEET_START = re.compile(rb"""\s*(?:<\?xml(?:(?!encoding)[^>])*(?:encoding=["'](?i:utf-8)["'][^>]*)?>\s*)?<worksheet\b[^>]*>(?:(?!<sheetData|<!)[\s\S])*<sheetData>""")
_SHEET_END = re.compile(rb"\s*</sheetData>(?:(?!<row\b)[\s\S])*</worksheet>\s*$")
_ROW_START = re.compile(r"\s*<row(?: [^<>]*[^<>/])?>")
_CELL = re.compile(
    r"""<c(?: r="([A-Z]+)[0-9]+")?(?: s="[0-9]+")?(?: t="(\w+)")?(?:/>|>(?:<v>([^<]*)</v>|<is><t(?: xml:space="preserve")?(>[^<]*)</t></is>)</c>)|(<)"""
)


def _text(element) -> str:
    """The text of a string item: its own or that of its formatted runs, without reading aids."""
    runs = [element, *element.findall(f"{_MAIN}r")]
    text = "".join(t.text or "" for run in runs for t in run.findall(f"{_MAIN}t"))
    return _ESCAPED.sub(lambda code: chr(int(code[1], 16)), text) if "_x" in text else text


def _column_number(reference: str) -> int:
    number = 0
    for char in reference:
        if not char.isalpha():
            break
        number = number * 26 + (ord(char.upper()) - ord("A") + 1)
    return number - 1


def _first_sheet(archive: zipfile.ZipFile) -> tuple[str, str]:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet = next(workbook.iter(f"{_MAIN}sheet"))
    relation_id = sheet.get(f"{_REL}id")
    relations = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in relations.iter(f"{_PACKAGE_REL}Relationship") if r.get("Id") == relation_id)
    part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return sheet.get("name"), part


class _NotPlain(Exception):
    """A sheet with markup that only a full XML parser reads."""


def _plain_lines(sheet: IO[bytes], shared: list[str]) -> Iterator[list[str | None]]:
    """The lines of a sheet whose rows hold nothing but simple cells, as exports do; raises :class:`_NotPlain` at anything else."""
    rest, started = b"", False
    while piece := sheet.read(_BYTES_TOGETHER):
        rest += piece
        if not started:
            found = _SHEET_START.match(rest)
            if not found:
                raise _NotPlain
            rest, started = rest[found.end() :], True
        end = rest.rfind(b"</row>") + 6
        if end > 5:
            try:
                rows = rest[:end].decode("utf-8").replace("\r\n", "\n").replace("\r", "\n")
            except UnicodeDecodeError:
                raise _NotPlain from None
            rest = rest[end:]
            for row in rows.split("</row>")[:-1]:
                yield _plain_cells(row, shared)
    if not _SHEET_END.match(rest):
        raise _NotPlain


def _plain_cells(row: str, shared: list[str]) -> list[str | None]:
    start = _ROW_START.match(row)
    if not start:
        raise _NotPlain
    line: list[str | None] = []
    for position, (column, kind, value, text, other) in enumerate(_CELL.findall(row, start.end())):
        if other or not column and position != len(line):
            raise _NotPlain
        if column:
            at = _column_number(column)
            if at < len(line):
                raise _NotPlain
            line.extend([None] * (at - len(line)))
        if kind == "inlineStr" and text:
            text = _unescaped(text[1:]) if "&" in text else text[1:]
            line.append(_ESCAPED.sub(lambda code: chr(int(code[1], 16)), text) if "_x" in text else text)
        elif kind == "inlineStr" or not value:
            line.append(None)
        elif kind == "s":
            line.append(shared[int(value)])
        else:
            line.append(_unescaped(value) if "&" in value else value)
    return line


def _unescaped(text: str) -> str:
    if "&#" in text:
        raise _NotPlain
    return unescape(text, {"&quot;": '"', "&apos;": "'"})


def _parsed_lines(sheet: IO[bytes], shared: list[str]) -> Iterator[list[str | None]]:
    """The lines of any sheet."""
    for _, row in ElementTree.iterparse(sheet):
        if row.tag != f"{_MAIN}row":
            continue
        cells: dict[int, str | None] = {}
        for position, cell in enumerate(row.iter(f"{_MAIN}c")):
            reference = cell.get("r")
            column = _column_number(reference) if reference else position
            kind = cell.get("t")
            value = cell.find(f"{_MAIN}v")
            if kind == "inlineStr":
                inline = cell.find(f"{_MAIN}is")
                cells[column] = _text(inline) if inline is not None else None
            elif value is None or value.text is None:
                cells[column] = None
            elif kind == "s":
                cells[column] = shared[int(value.text)]
            else:
                cells[column] = value.text
        width = max(cells) + 1 if cells else 0
        yield [cells.get(i) for i in range(width)]
        row.clear()


def decode_workbook(content: bytes) -> tuple[str, list[list[str | None]]]:
    """The first sheet's name and its lines as text cells (None for empty cells)."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared = [_text(item) for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
    name, part = _first_sheet(archive)
    try:
        with archive.open(part) as sheet:
            return name, list(_plain_lines(sheet, shared))
    except _NotPlain:
        with archive.open(part) as sheet:
            return name, list(_parsed_lines(sheet, shared))


def _laid_out(lines: list[list[str | None]]) -> Iterator[tuple[int, list[str | None]]]:
    """The header as line 0, then every line that is not blank, with its cells in contract order."""
    if not lines:
        return
    position: dict[str, int] = {}
    for i, name in enumerate(lines[0]):
        if name is not None:
            position.setdefault(name, i)
    places = [position.get(name, -1) for name in preset.EXPORT_HEADERS]
    yield 0, lines[0]
    in_order, last = itemgetter(*places), max(places)
    complete = min(places) >= 0
    for number, line in enumerate(lines[1:], start=1):
        if any(line):
            whole = complete and len(line) > last
            yield number, list(in_order(line)) if whole else [line[i] if 0 <= i < len(line) else None for i in places]


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for workbook_id, content in zip(batch.column(0), batch.column(1)):
            sheet_name, lines = decode_workbook(content.as_py())
            rows = list(_laid_out(lines))
            for start in range(0, len(rows), _LINES_TOGETHER):
                numbers, cells = zip(*rows[start : start + _LINES_TOGETHER])
                columns = [pa.array([value] * len(numbers), kind) for value, kind in ((workbook_id.as_py(), pa.int64()), (sheet_name, pa.string()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(numbers, pa.int64()), pa.array(cells, pa.list_(pa.string()))], names=LINE_SCHEMA.names)


def read_workbook_files(spark: SparkSession, path: str, workbook_id: Column | None = None) -> ExportTables:
    """Workbook and line tables decoded from the ``.xlsx`` files under ``path``.

    The workbook id is a hash of the file path unless ``workbook_id`` derives
    one, unique per file, from the column ``path``.  The export time is the
    file's modification time; the requested period is unknown (null).  The
    lookups of the returned tables are left empty for the caller to set.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", True).load(path)
        .withColumn("workbook_id", F.xxhash64("path") if workbook_id is None else workbook_id.cast("long"))
    )
    meta = files.select("workbook_id", F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("modificationTime").alias("exported_at"))
    folder = fresh_folder(spark, "workbook-lines")
    files.select("workbook_id", "content").mapInArrow(_decode_files, LINE_SCHEMA).write.parquet(folder)
    lines = spark.read.schema(LINE_SCHEMA).parquet(folder)
    headers = lines.filter(F.col("line") == 0).select("workbook_id", "sheet_name", F.col("cells").alias("header"))
    workbooks = meta.join(headers, "workbook_id", "left").select(
        "workbook_id", "file_name", "exported_at",
        F.lit(None).cast("date").alias("period_from"), F.lit(None).cast("date").alias("period_to"),
        "sheet_name", "header",
    )
    cells = {column: F.col("cells")[i] for i, column in enumerate(preset.EXPORT_COLUMNS)}
    values = [(cell.try_cast("double") if column in preset.AMOUNT_COLUMNS else cell).alias(column) for column, cell in cells.items()]
    rows = lines.filter(F.col("line") > 0).select(*values, "workbook_id")
    return ExportTables(
        rows=rows, workbooks=workbooks, categories=spark.createDataFrame([], preset.DOCUMENT_CATEGORY_SCHEMA),
        labels=spark.createDataFrame([], preset.CATEGORY_LABEL_SCHEMA),
        payment_terms=spark.createDataFrame([], preset.PAYMENT_TERMS_SCHEMA),
    )


def lines_of_accepted_workbooks(tables: ExportTables) -> DataFrame:
    """The lines of every workbook whose header holds exactly the contract's columns.

    Each rejected workbook is reported: its missing and extra columns are
    written to a table of their own, which the log names.
    """
    spark = tables.rows.sparkSession
    folder = fresh_folder(spark, "checked-headers")
    check_contract(tables.workbooks).write.parquet(folder)
    checked = spark.read.parquet(folder)
    rejected = checked.filter(~F.col("accepted"))
    count = rejected.count()
    if count:
        log.warning("%d workbooks not read; their missing and extra columns are in %s where accepted is false", count, folder)
    return tables.rows.join(checked.filter("accepted").select("workbook_id"), "workbook_id", "left_semi").select("workbook_id", *preset.EXPORT_COLUMNS)
