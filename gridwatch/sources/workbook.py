"""Reading a folder of criticality workbooks (.xlsx).

Workbooks are read as binary files and decoded inside Spark tasks, one file
per row, with the standard library's zip and XML readers: the first sheet's
first two columns, under the header row CONJUNTO, CRITICO?.  Strings may be
shared or inline; numbers are given as their shortest decimal text (1, not
1.0); booleans as TRUE or FALSE; empty cells and empty text as null.  Rows
whose cells are all empty are skipped.  A file that cannot be read fails
the job with an error naming it.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

import gridwatch
from gridwatch.session import ship_by_value

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_HEADER = ("CONJUNTO", "CRITICO?")


class UnreadableWorkbook(ValueError):
    """A workbook that is not a valid .xlsx file with the expected header."""


def _column(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _number_text(raw: str) -> str:
    value = float(raw)
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    return repr(value)


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(_REL)
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise UnreadableWorkbook("first sheet not found")


def workbook_rows(data: bytes) -> list[tuple[str | None, str | None]]:
    """(conjunto, critico) text of each data row of the first sheet."""
    book = zipfile.ZipFile(io.BytesIO(data))
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in root.findall("m:si", _NS)]
    sheet = ElementTree.fromstring(book.read(_first_sheet(book)))
    rows = []
    for row in sheet.findall("m:sheetData/m:row", _NS):
        cells: list[str | None] = [None, None]
        for cell in row.findall("m:c", _NS):
            col = _column(cell.get("r"))
            if col > 1:
                continue
            kind = cell.get("t", "n")
            value = cell.find("m:v", _NS)
            if kind == "inlineStr":
                text = _text(cell.find("m:is", _NS))
            elif value is None or value.text is None:
                text = None
            elif kind == "s":
                text = shared[int(value.text)]
            elif kind == "b":
                text = "TRUE" if value.text.strip() == "1" else "FALSE"
            elif kind in ("str", "e"):
                text = value.text
            else:
                text = _number_text(value.text)
            cells[col] = text if text != "" else None
        rows.append(tuple(cells))
    if not rows or tuple((c or "").strip().upper() for c in rows[0]) != _HEADER:
        raise UnreadableWorkbook(f"header row is not {_HEADER}")
    return [r for r in rows[1:] if any(c is not None for c in r)]


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                out.extend(workbook_rows(bytes(content)))
            except Exception as exc:
                raise UnreadableWorkbook(f"cannot read workbook {path}: {exc}") from exc
        yield pd.DataFrame(out, columns=["conjunto", "critico"], dtype=object)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data row of every .xlsx workbook in the folder."""
    ship_by_value(gridwatch)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select("path", "content").mapInPandas(_decode, "conjunto string, critico string")
