"""Decoding exported .xlsx files built by the test (all names and amounts are made up)."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

import pytest

from ledgerflow import preset
from ledgerflow.operators.contract import check_contract
from ledgerflow.sources import workbooks
from ledgerflow.sources.workbooks import decode_workbook, read_workbook_files

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _column(index: int) -> str:
    letters = ""
    index += 1
    while index:
        index, rest = divmod(index - 1, 26)
        letters = chr(65 + rest) + letters
    return letters


def write_xlsx(path: str, sheet_name: str, lines: list[list]) -> None:
    """A minimal workbook: text as shared strings, numbers as numbers, None as a missing cell."""
    shared: list[str] = []
    rows = []
    for r, line in enumerate(lines, start=1):
        cells = []
        for c, value in enumerate(line):
            ref = f"{_column(c)}{r}"
            if value is None:
                continue
            if isinstance(value, str):
                if value not in shared:
                    shared.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
        rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(rows)}</sheetData></worksheet>'
    strings = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("xl/workbook.xml", (
            f'<workbook xmlns="{MAIN}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>'))
        archive.writestr("xl/_rels/workbook.xml.rels", (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/></Relationships>'))
        archive.writestr("xl/worksheets/sheet1.xml", sheet)
        archive.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{strings}</sst>')


def _line(**values):
    row = dict.fromkeys(preset.EXPORT_HEADERS)
    row.update(values)
    return row


def test_decode_keeps_text_and_sparse_cells():
    folder = tempfile.mkdtemp(prefix="xlsx-")
    path = os.path.join(folder, "one.xlsx")
    write_xlsx(path, "Hoja1", [["a", "b", "c"], ["000123", None, 19.5], [None, None, None]])
    with open(path, "rb") as f:
        name, lines = decode_workbook(f.read())
    assert name == "Hoja1"
    assert lines[0] == ["a", "b", "c"]
    assert lines[1] == ["000123", None, "19.5"]


def test_read_workbook_files(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-")
    header = list(reversed(preset.EXPORT_HEADERS))
    first = _line(**{"Tipo de documento": "Factura electrónica", "CUFE/CUDE": "abc", "Folio": "000123",
                     "Fecha Emisión": "2-1-2026", "Total": 119000, "IVA": 19000, "Grupo": "Emitido", "Divisa": "NA"})
    write_xlsx(os.path.join(folder, "good.xlsx"), "Hoja1", [header, [first[h] for h in header]])
    broken = [h for h in preset.EXPORT_HEADERS if h != "Grupo"] + ["Observaciones"]
    second = _line(**{"Tipo de documento": "Nomina Individual", "Folio": "7", "Fecha Emisión": "31-02-2026"})
    write_xlsx(os.path.join(folder, "bad.xlsx"), "Sheet1", [broken, [second.get(h) for h in broken]])
    tables = read_workbook_files(spark, folder)
    rows = {r["folio"]: r for r in tables.rows.collect()}
    good = rows["000123"]
    assert (good["cufe_cude"], good["fecha_emision"], good["total"], good["iva"], good["grupo"], good["divisa"]) == (
        "abc", "2-1-2026", 119000.0, 19000.0, "Emitido", "NA")
    assert rows["7"]["grupo"] is None
    verdict = {r["file_name"]: r for r in check_contract(tables.workbooks).collect()}
    assert verdict["good.xlsx"]["accepted"]
    assert verdict["bad.xlsx"]["missing"] == ["Grupo"] and verdict["bad.xlsx"]["extra"] == ["Observaciones"]
    names = {r["file_name"]: r["sheet_name"] for r in tables.workbooks.collect()}
    assert names == {"good.xlsx": "Hoja1", "bad.xlsx": "Sheet1"}


def _sheet(rows: str) -> bytes:
    return f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<worksheet xmlns="{MAIN}"><cols/><sheetData>{rows}</sheetData><pageMargins/></worksheet>'.encode()


PLAIN_CELLS = (
    '<c r="A1" s="2" t="s"><v>1</v></c><c r="C1"><v>1.5</v></c>', '<c t="inlineStr"><is><t>a &lt;&amp;&quot;\r\nb_x0001_</t></is></c><c/>',
    '<c t="inlineStr"/><c t="inlineStr"><is><t></t></is></c><c><v></v></c><c t="str"><v> é </v></c>', "",
)
OTHER_CELLS = (
    '<c r="A1"><f>1+1</f><v>2</v></c>', '<c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c>', "<c><v>&#49;</v></c>",
    "<!-- <c><v>1</v></c> --><c><v>2</v></c>", "<c><v><![CDATA[3]]></v></c>", '<c r="B1"><v>2</v></c><c r="A1"><v>1</v></c>',
)


def test_plain_sheets_are_read_without_a_tree_and_alike():
    sheet = _sheet("".join(f'<row r="1">{cells}</row>' for cells in PLAIN_CELLS) * 20_000)
    assert list(workbooks._plain_lines(io.BytesIO(sheet), ["x", "y"])) == list(workbooks._parsed_lines(io.BytesIO(sheet), ["x", "y"]))


@pytest.mark.parametrize("cells", OTHER_CELLS)
def test_other_sheets_go_to_the_xml_parser(cells):
    with pytest.raises(workbooks._NotPlain):
        list(workbooks._plain_lines(io.BytesIO(_sheet(f"<row>{cells}</row>")), []))
