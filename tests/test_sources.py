"""Workbook and warehouse sources, read back exactly."""

import io
import sys
import zipfile

import pytest

from gridwatch import schemas
from gridwatch.session import ship_by_value
from gridwatch.sources.workbook import read_workbooks, workbook_rows

ship_by_value(sys.modules[__name__])

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def xlsx(cells_xml: str, shared: list[str]) -> bytes:
    """A minimal made-up workbook with one sheet of the given cells."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="A" sheetId="1" r:id="r1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="r1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{cells_xml}</sheetData></worksheet>')
        z.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
        )
    return buf.getvalue()


SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>CRITICO?</t></is></c></row>'
    '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><v>1.0</v></c><c r="C2"><v>7</v></c></row>'
    '<row r="3"><c r="A3" t="inlineStr"><is><t>BETA</t></is></c><c r="B3" t="b"><v>1</v></c></row>'
    '<row r="4"><c r="B4" t="inlineStr"><is><t></t></is></c></row>'
    '<row r="5"><c r="B5" t="s"><v>2</v></c></row>'
)


def test_workbook_cells():
    rows = workbook_rows(xlsx(SHEET, ["CONJUNTO", "ALFA", "SIM"]))
    assert rows == [("ALFA", "1"), ("BETA", "TRUE"), (None, "SIM")]


def test_workbook_folder_and_bad_file(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.xlsx").write_bytes(xlsx(SHEET, ["CONJUNTO", "ALFA", "SIM"]))
    (good / "b.xlsx").write_bytes(xlsx(SHEET, ["CONJUNTO", "GAMA", "S"]))
    got = sorted(read_workbooks(spark, str(good)).collect(), key=str)
    assert len(got) == 6
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "broken.xlsx").write_bytes(b"not a zip")  # deliberately corrupted for the test
    with pytest.raises(Exception, match="broken.xlsx"):
        read_workbooks(spark, str(bad)).collect()


DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
