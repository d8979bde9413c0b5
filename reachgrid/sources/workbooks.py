"""Reps' workbooks: typed call rows from the cells of each workbook's 'Input Data' sheet.

The cells arrive as one row per non-empty cell (file, sheet, row, column,
kind, text or number and display format).  The data sheet has a title in row
1, headers in row 2 and one call per row from row 3, in columns B to L.  Each
(file, row) is an independent group, so files are processed in parallel and
rerunning over the same files writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATA_SHEET = "Input Data"
FIRST_DATA_ROW = 3
# Columns B to L of the data sheet, in order.
COLUMN_FIELDS = {
    "B": "rep", "C": "contact_name", "D": "specialty", "E": "product", "F": "visit_date_raw",
    "G": "activity_time", "H": "contact_id", "I": "outcome", "J": "dial_sec", "K": "talk_sec", "L": "call_type",
}
# Day zero of workbook date serials.
SERIAL_EPOCH = "1899-12-30"

SHEET_CELLS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("sheet_name", T.StringType()),
    T.StructField("row_num", T.IntegerType()), T.StructField("col_ref", T.StringType()),
    T.StructField("cell_type", T.StringType()), T.StructField("text_value", T.StringType()),
    T.StructField("num_value", T.DoubleType()), T.StructField("num_format", T.StringType()),
])

INGESTED_COLUMNS = ["file_name", "row_num", "rep", "contact_name", "specialty", "product", "visit_date_raw",
                    "activity_time", "contact_id", "outcome", "dial_sec", "talk_sec", "call_type"]


def _cell(col: str) -> F.Column:
    return F.col(f"c_{col}")


def _text(col: str) -> F.Column:
    c = _cell(col)
    return F.when(c["cell_type"] == "s", c["text_value"])


def _number(col: str) -> F.Column:
    c = _cell(col)
    return F.when(c["cell_type"] == "n", c["num_value"])


def _two(x: F.Column) -> F.Column:
    return F.lpad(x.cast("string"), 2, "0")


def ingest_cells(cells: DataFrame, file_keys: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """One typed call row per data row of each workbook's data sheet; ``file_keys`` tell workbooks apart."""
    data = cells.where((F.col("sheet_name") == DATA_SHEET) & (F.col("row_num") >= FIRST_DATA_ROW)
                       & F.col("col_ref").isin(*COLUMN_FIELDS))
    cell = F.struct("cell_type", "text_value", "num_value")
    wide = data.groupBy(*file_keys, "row_num").agg(
        *[F.max(F.when(F.col("col_ref") == c, cell)).alias(f"c_{c}") for c in COLUMN_FIELDS])
    serial_date = F.date_format(F.date_add(F.to_date(F.lit(SERIAL_EPOCH)), F.floor(_number("F")).cast("int")),
                                "yyyy-MM-dd")
    seconds = F.round(_number("G") * 86400).cast("long")
    clock = F.when(seconds.isNotNull(), F.concat_ws(
        ":", _two(F.floor(seconds / 3600)), _two(F.floor(seconds / 60) % 60), _two(seconds % 60)))
    id_text = _text("H")
    contact_id = F.coalesce(_number("H").cast("long"),
                            F.when(id_text.rlike(r"^[0-9]+$"), id_text.cast("decimal(38,0)").cast("long")))
    return wide.select(
        *file_keys, "row_num",
        _text("B").alias("rep"), _text("C").alias("contact_name"), _text("D").alias("specialty"),
        _text("E").alias("product"),
        F.coalesce(F.when(_cell("F")["cell_type"] == "n", serial_date), _text("F")).alias("visit_date_raw"),
        F.coalesce(F.when(_cell("G")["cell_type"] == "n", clock), _text("G")).alias("activity_time"),
        contact_id.alias("contact_id"), _text("I").alias("outcome"),
        _number("J").alias("dial_sec"), _number("K").alias("talk_sec"), _text("L").alias("call_type"))


INGEST_WORKBOOKS_SQL = r"""WITH d AS (
  SELECT * FROM sheet_cells WHERE sheet_name = 'Input Data' AND row_num >= 3
    AND col_ref IN ('B', 'C', 'D', 'E', 'F', 'G', 'H', 'I', 'J', 'K', 'L')),
w AS (SELECT file_name, row_num,
  max(CASE WHEN col_ref = 'B' AND cell_type = 's' THEN text_value END) AS rep,
  max(CASE WHEN col_ref = 'C' AND cell_type = 's' THEN text_value END) AS contact_name,
  max(CASE WHEN col_ref = 'D' AND cell_type = 's' THEN text_value END) AS specialty,
  max(CASE WHEN col_ref = 'E' AND cell_type = 's' THEN text_value END) AS product,
  max(CASE WHEN col_ref = 'F' AND cell_type = 'n' THEN strftime(DATE '1899-12-30' + CAST(floor(num_value) AS INTEGER), '%Y-%m-%d')
           WHEN col_ref = 'F' AND cell_type = 's' THEN text_value END) AS visit_date_raw,
  max(CASE WHEN col_ref = 'G' AND cell_type = 'n' THEN
        lpad(CAST(CAST(round(num_value * 86400) AS BIGINT) // 3600 AS VARCHAR), 2, '0') || ':' ||
        lpad(CAST((CAST(round(num_value * 86400) AS BIGINT) // 60) % 60 AS VARCHAR), 2, '0') || ':' ||
        lpad(CAST(CAST(round(num_value * 86400) AS BIGINT) % 60 AS VARCHAR), 2, '0')
           WHEN col_ref = 'G' AND cell_type = 's' THEN text_value END) AS activity_time,
  max(CASE WHEN col_ref = 'H' AND cell_type = 'n' THEN CAST(num_value AS BIGINT)
           WHEN col_ref = 'H' AND cell_type = 's' AND regexp_matches(text_value, '^[0-9]+$') THEN TRY_CAST(text_value AS BIGINT) END) AS contact_id,
  max(CASE WHEN col_ref = 'I' AND cell_type = 's' THEN text_value END) AS outcome,
  max(CASE WHEN col_ref = 'J' AND cell_type = 'n' THEN num_value END) AS dial_sec,
  max(CASE WHEN col_ref = 'K' AND cell_type = 'n' THEN num_value END) AS talk_sec,
  max(CASE WHEN col_ref = 'L' AND cell_type = 's' THEN text_value END) AS call_type
  FROM d GROUP BY file_name, row_num)
SELECT * FROM w"""
