"""Small helpers for building test tables and comparing results."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime

import duckdb

from reachgrid.sources.call_log import CALL_LOG_SCHEMA


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6) + 0.0
    return v


def rows(df_or_rows):
    data = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return sorted((tuple(norm(x) for x in r) for r in data), key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return rows(con.execute(sql).fetchall())


def call_rows(spark, records):
    """A call log DataFrame from (visit_id, rep, contact_id, contact_name, specialty, product,
    visit_date_raw, activity_time, outcome, dial_sec, talk_sec) tuples; other columns filled."""
    full = []
    for i, r in enumerate(records):
        exported = r[11] if len(r) > 11 else datetime(2024, 1, 1, 12, 0, 0)
        full.append(tuple(r[:11]) + ("phone", None, "file.xlsx", i + 3, exported))
    return spark.createDataFrame(full, CALL_LOG_SCHEMA)


# The hand-worked log: six made-up calls covering an impossible date, a typed
# dotted date, a namesake, the working-day bounds and a missing talk time.
HAND_LOG = [
    (1, "A", 1, "N1", "S1", "P1", "2023-02-27", "08:00:00", "reached", 1.0, 30.0),
    (2, "A", 1, "N1", "S1", "P2", "29.02.2023", "08:30:59", "missed", 6.9, 0.0),
    (3, "B", 1, "N1", "S1", "P1", "2023-03-01", "19:23:00", "missed", 2.0, 0.0),
    (4, "B", 2, "N2", "S2", "P1", "2023-03-03", "12:00:00", "reached", 3.0, 49.99),
    (5, "A", 3, "N3", "S2", "P2", "15.03.2023", "09:15:00", "missed", 4.0, None),
    (6, "B", 4, "N3", "S1", "P2", "2023-02-27", "10:00:00", "missed", 5.0, 0.0),
]
