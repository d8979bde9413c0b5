"""Workbook files to cells: decode .xlsx files into one row per non-empty cell.

Files come from a table with their content or from a folder (Spark's ``binaryFile``
source) and are decoded inside the tasks (``mapInPandas``), one file at a time,
so they are processed in parallel and their cells feed ``ingest_cells`` like any
other cell table. Only plain cell values are decoded: shared and inline strings,
numbers, stored results of formulas, errors and each number's display format.
A file that can't be read gives one row that says why, and the job goes on.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachgrid.sources.workbooks import DATA_SHEET, SHEET_CELLS_SCHEMA

#: Cells of workbook files; ``problem`` says why a file gave none.
FILE_CELLS_SCHEMA = T.StructType([T.StructField("workbook_id", T.LongType()), *SHEET_CELLS_SCHEMA.fields, T.StructField("problem", T.StringType())])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that show dates or times.
_BUILTIN_FORMATS = {14: "dd.mm.yyyy", 15: "d-mmm-yy", 16: "d-mmm", 17: "mmm-yy", 18: "h:mm AM/PM",
                    19: "h:mm:ss AM/PM", 20: "h:mm", 21: "hh:mm:ss", 22: "m/d/yy h:mm"}
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _text(node) -> str:
    """Text of a string item: plain, or in formatted runs; reading aids beside it don't count."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in node.iterfind(path, _NS))


def _styles(z: zipfile.ZipFile) -> list[str | None]:
    if "xl/styles.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode") for f in root.iterfind("m:numFmts/m:numFmt", _NS)}
    out = []
    for xf in root.iterfind("m:cellXfs/m:xf", _NS):
        fmt_id = int(xf.get("numFmtId", "0"))
        out.append(custom.get(fmt_id) or _BUILTIN_FORMATS.get(fmt_id) or "General")
    return out


def decode_workbook(name: str, content: bytes, only: str | None = None) -> list[tuple]:
    """Cells of every sheet of one workbook, or of the sheet ``only``, as sheet-cell tuples."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)]
    styles = _styles(z)
    rels = {r.get("Id"): r.get("Target")
            for r in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")).iterfind("p:Relationship", _NS)}
    rows = []
    sheets = [s for s in ElementTree.fromstring(z.read("xl/workbook.xml")).iterfind("m:sheets/m:sheet", _NS) if only in (None, s.get("name"))]
    if only and not sheets:
        raise LookupError(f"no sheet {only}")
    for sheet in sheets:
        target = rels[sheet.get(_REL_ID)].lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        root = ElementTree.fromstring(z.read(path))
        for c in root.iterfind("m:sheetData/m:row/m:c", _NS):
            match = _CELL_REF.match(c.get("r", ""))
            if not match:
                continue
            col, row_num = match.group(1), int(match.group(2))
            kind, v = c.get("t", "n"), c.find("m:v", _NS)
            value = v.text if v is not None else None
            style = styles[int(c.get("s", "0"))] if styles else "General"
            if kind == "s" and value is not None:
                rows.append((name, sheet.get("name"), row_num, col, "s", shared[int(value)], None, None))
            elif kind in ("inlineStr", "str"):
                text = _text(c.find("m:is", _NS)) if kind == "inlineStr" else (value or "")
                rows.append((name, sheet.get("name"), row_num, col, "s", text, None, None))
            elif kind == "e":
                rows.append((name, sheet.get("name"), row_num, col, "e", value, None, None))
            elif kind != "n":  # booleans and the like: a cell without a value that calls have
                rows.append((name, sheet.get("name"), row_num, col, kind, None, None, None))
            elif value is not None:
                rows.append((name, sheet.get("name"), row_num, col, "n", None, float(value), style))
    return rows


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cell_columns = SHEET_CELLS_SCHEMA.fieldNames()
    for batch in batches:
        for workbook_id, name, content in zip(batch["workbook_id"], batch["file_name"], batch["content"]):
            cells, problem = [], None
            try:
                cells = decode_workbook(name, bytes(content), DATA_SHEET)
            except (zipfile.BadZipFile, zlib.error, EOFError, ElementTree.ParseError, KeyError, IndexError, ValueError, TypeError, RuntimeError) as error:
                problem = f"not a readable workbook: {error}"
            except LookupError as error:
                problem = str(error)
            rows = pd.DataFrame(cells or [(name, *[None] * (len(cell_columns) - 1))], columns=cell_columns)
            rows.insert(0, "workbook_id", workbook_id)
            yield rows.assign(problem=problem or (None if cells else "no cells")).astype({"row_num": "Int32"})


def workbook_file_cells(files: DataFrame) -> DataFrame:
    """Cells of the data sheet of every workbook in ``files`` (workbook_id, file_name, content).

    A workbook without readable cells gives one row with its ``problem``.
    """
    return files.select("workbook_id", "file_name", "content").mapInPandas(_decode_files, FILE_CELLS_SCHEMA)


def read_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the data sheets of all .xlsx workbooks in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    files = files.select(F.lit(None).cast("long").alias("workbook_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
    return workbook_file_cells(files).where("problem is null").select(*SHEET_CELLS_SCHEMA.fieldNames())
