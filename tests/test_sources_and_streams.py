"""Update merge semantics, workbook ingest, clean/quarantine, streaming equal to batch, schedules."""

from __future__ import annotations

import datetime as dt
import os
import pathlib
import zipfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from helpers import call_rows, duckdb_rows, rows
from reachgrid.plans import reports, scheduling
from reachgrid.sources.call_log import CALL_COLUMNS, calls_sql, load_current_calls
from reachgrid.sources.updates import UPDATE_SCHEMA, merge_updates
from reachgrid.sources.workbooks import SHEET_CELLS_SCHEMA, ingest_cells
from reachgrid.streaming import jobs as streaming

T0, T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def _update(spark, records):
    """Update rows: an upsert carries a full call, a delete only its id, time and source."""
    full = []
    for visit_id, op, at, outcome in records:
        if op == "delete":
            call = (None,) * 12
        else:
            call = ("A", 1, "N", "S", "P", "2024-01-01", "09:00:00", outcome, 1.0, 2.0, "phone", None)
        full.append((visit_id, op, at) + call + ("sync.json", 1))
    return spark.createDataFrame(full, UPDATE_SCHEMA)


def test_merge_rules(spark):
    log = call_rows(spark, [
        (1, "A", 1, "N", "S", "P", "2024-01-01", "09:00:00", "missed", 1.0, 0.0, T1),
        (2, "A", 1, "N", "S", "P", "2024-01-01", "09:00:00", "missed", 1.0, 0.0, T1),
        (3, "A", 1, "N", "S", "P", "2024-01-01", "09:00:00", "missed", 1.0, 0.0, T1),
        (4, "A", 1, "N", "S", "P", "2024-01-01", "09:00:00", "missed", 1.0, 0.0, T1),
    ])
    updates = _update(spark, [
        (1, "upsert", T0, "reached"),   # stale: older than the log row
        (2, "upsert", T1, "reached"),   # same time: the update wins
        (3, "delete", T2, None),        # deleted
        (5, "upsert", T1, "reached"),   # a call the log never had
        (4, "delete", T1, None), (4, "upsert", T2, "reached"),  # deleted, then brought back
    ])
    got = {r["visit_id"]: (r["outcome"], r["version_source"]) for r in merge_updates(log, updates).collect()}
    assert got == {1: ("missed", "log"), 2: ("reached", "update"), 4: ("reached", "update"),
                   5: ("reached", "update")}
    again = merge_updates(log, updates.unionByName(updates))
    assert rows(again.select("visit_id", "outcome")) == rows(merge_updates(log, updates).select("visit_id", "outcome"))


def test_workbook_cells(spark):
    # A made-up workbook: title row, header row, two data rows and a decoy sheet.
    cells = [
        ("w.xlsx", "Input Data", 1, "A", "s", "Calls", None, None),
        ("w.xlsx", "Input Data", 2, "B", "s", "Representative Name", None, None),
        ("w.xlsx", "Input Data", 3, "A", "n", None, 1.0, "General"),
        ("w.xlsx", "Input Data", 3, "B", "s", "Rep One ", None, None),
        ("w.xlsx", "Input Data", 3, "F", "n", None, 45000.0, "dd.mm.yyyy"),
        ("w.xlsx", "Input Data", 3, "G", "n", None, 0.5 + 30 / 86400, "hh:mm:ss"),
        ("w.xlsx", "Input Data", 3, "H", "s", "2000000000123", None, None),
        ("w.xlsx", "Input Data", 3, "J", "n", None, 4.5, "General"),
        ("w.xlsx", "Input Data", 3, "K", "e", "#VALUE!", None, None),
        ("w.xlsx", "Input Data", 4, "F", "s", "29.02.2023", None, None),
        ("w.xlsx", "Input Data", 4, "H", "n", None, 2000000000124.0, "General"),
        ("w.xlsx", "Summary", 3, "B", "s", "not a call", None, None),
    ]
    out = {r["row_num"]: r for r in ingest_cells(spark.createDataFrame(cells, SHEET_CELLS_SCHEMA)).collect()}
    assert set(out) == {3, 4}
    assert out[3]["rep"] == "Rep One " and out[3]["visit_date_raw"] == "2023-03-15"
    assert out[3]["activity_time"] == "12:00:30" and out[3]["contact_id"] == 2000000000123
    assert out[3]["dial_sec"] == 4.5 and out[3]["talk_sec"] is None
    assert out[4]["visit_date_raw"] == "29.02.2023" and out[4]["contact_id"] == 2000000000124


def _split_log(src_dir: str, out_dir: str, parts: int) -> None:
    table = pq.read_table(os.path.join(src_dir, "call_log.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        # Later parts first: versions arrive out of order.
        pq.write_table(table.slice((parts - 1 - i) * step, step), os.path.join(out_dir, f"call_log_{i:02d}.parquet"))


def test_streams_equal_batch_and_survive_restart(spark, small_dir, scratch):
    _split_log(small_dir, scratch, 4)
    stats = streaming.stream_contact_stats(spark, scratch)
    want = rows(reports.contact_stats(spark, small_dir).select(
        "contact_name", "visits", "successes", "success_rate"))
    assert rows(stats) == want
    assert rows(streaming.stream_contact_stats(spark, scratch)) == want
    clean = streaming.stream_ingest_calls(spark, scratch)
    assert rows(clean) == duckdb_rows(small_dir, calls_sql(streaming.STREAM_INGEST_CALLS_SQL))
    days = streaming.stream_weekday_counts(spark, scratch)
    assert rows(days) == duckdb_rows(small_dir, calls_sql(streaming.STREAM_WEEKDAY_COUNTS_SQL))


def test_small_exports_share_a_batch(spark, small_dir, scratch):
    _split_log(small_dir, scratch, 6)
    first = rows(streaming.stream_contact_stats(spark, scratch))
    changes = f"{streaming.stream_folder(spark, scratch, 'stream_contact_stats')}/changes"
    sets = spark.read.parquet(changes)
    assert sets.select("batch_id").distinct().count() == 1
    assert sets.count() == sets.select("visit_id").distinct().count()
    # A later export, made up for this test: one call changes its contact and its outcome.
    log = pq.read_table(os.path.join(small_dir, "call_log.parquet")).to_pandas()
    call = log.sort_values("exported_at").iloc[-1:].assign(contact_name="Dr. New", outcome="reached")
    call["exported_at"] += pd.Timedelta(days=1)
    pq.write_table(pa.Table.from_pandas(call, pq.read_schema(os.path.join(small_dir, "call_log.parquet")), preserve_index=False),
                   os.path.join(scratch, "call_log_99.parquet"))
    second = rows(streaming.stream_contact_stats(spark, scratch))
    assert ("Dr. New", 1, 1, 1.0) in {tuple(r) for r in second} and len(second) - len(first) in (0, 1)
    assert sum(r[1] for r in second) == sum(r[1] for r in first)


def test_schedule_has_no_violations(spark, small_dir):
    checks = {r["check"]: r["violations"] for r in scheduling.schedule_validation(spark, small_dir).collect()}
    assert checks == {"contact_twice": 0, "rep_slot_twice": 0, "unknown_call": 0, "off_grid": 0,
                      "bookable_left": 0}
    back = scheduling.schedule_roundtrip(spark, small_dir)
    assert rows(back) == rows(scheduling.schedule_calls(spark, small_dir))
    assert back.columns == scheduling.assignment.SCHEDULE_COLUMNS


def test_call_columns_are_declared():
    assert CALL_COLUMNS[0] == "visit_id" and CALL_COLUMNS[-1] == "exported_at" and len(CALL_COLUMNS) == 16


def _workbook(path: str, data_rows: list[list]) -> None:
    """Write a made-up minimal workbook: a decoy sheet, then 'Input Data' with a title row,
    headers in row 2 and data from row 3 in columns B to L."""
    from xml.sax.saxutils import escape

    strings: list[str] = []

    def cell(ref, value, style=0):
        if value is None:
            return ""
        if isinstance(value, bool):
            return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, str):
            strings.append(value)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" s="{style}"><v>{value}</v></c>'

    headers = ["Representative Name", "HCP Name", "Specialty Name", "Product Name", "Date", "Activity Time",
               "HCP Integration ID", "Reach", "Dialing Time (sec)", "Talk Time (sec)", "Call Type"]
    cols = "BCDEFGHIJKL"
    sheet_rows = [f'<row r="1">{cell("A1", "Calls")}</row>',
                  '<row r="2">' + "".join(cell(f"{c}2", h) for c, h in zip(cols, headers)) + "</row>"]
    for i, values in enumerate(data_rows, start=3):
        styles = {"F": 1, "G": 2}
        sheet_rows.append(f'<row r="{i}">' + cell(f"A{i}", i - 2) + "".join(
            cell(f"{c}{i}", v, styles.get(c, 0)) for c, v in zip(cols, values)) + "</row>")
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} {rel}><sheets><sheet name="Summary" sheetId="1" r:id="rId1"/>'
                                      f'<sheet name="Input Data" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {main}><sheetData><row r="3">'
                                               f'<c r="B3" t="inlineStr"><is><t>decoy</t></is></c></row></sheetData></worksheet>')
        body = "".join(sheet_rows)
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {main}><sheetData>{body}</sheetData></worksheet>")
        z.writestr("xl/styles.xml", f'<styleSheet {main}><numFmts count="2"><numFmt numFmtId="164" formatCode="dd.mm.yyyy"/>'
                                    '<numFmt numFmtId="165" formatCode="hh:mm:ss"/></numFmts><cellXfs count="3">'
                                    '<xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {main}>' + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
                   + "</sst>")


def test_workbook_files_round_trip(spark, scratch):
    from reachgrid.sources.xlsx import read_workbook_cells

    # Made-up calls from the hand-worked log: ISO dates as serials, dotted dates as text.
    first = [["A", "N1", "S1", "P1", 44984.0, 0.3333333333, 1, "reached", 1.0, 30.0, "phone"],
             ["A", "N1", "S1", "P2", "29.02.2023", 0.3548495370, 1, "missed", 6.9, 0.0, None]]
    second = [["B ", "N2", "S2", "P1", 44988.0, 0.5, "2", "reached", 3.0, 49.99, "video"]]
    _workbook(os.path.join(scratch, "a.xlsx"), first)
    _workbook(os.path.join(scratch, "b.xlsx"), second)
    cells = read_workbook_cells(spark, scratch)
    got = {(r["file_name"], r["row_num"]): r for r in ingest_cells(cells).collect()}
    assert set(got) == {("a.xlsx", 3), ("a.xlsx", 4), ("b.xlsx", 3)}
    assert got[("a.xlsx", 3)]["visit_date_raw"] == "2023-02-27" and got[("a.xlsx", 3)]["activity_time"] == "08:00:00"
    assert got[("a.xlsx", 4)]["visit_date_raw"] == "29.02.2023" and got[("a.xlsx", 4)]["activity_time"] == "08:30:59"
    assert got[("b.xlsx", 3)]["rep"] == "B " and got[("b.xlsx", 3)]["contact_id"] == 2
    assert got[("a.xlsx", 4)]["call_type"] is None and got[("b.xlsx", 3)]["talk_sec"] == 49.99


def test_schedule_rounds_settle(spark, small_dir):
    history = scheduling.schedule_rounds(spark, small_dir).orderBy("round").collect()
    assert [r["round"] for r in history] == list(range(1, len(history) + 1))
    assert history[-1]["changed_pairs"] == 0
    assert history[-1]["booked_pairs"] == scheduling.schedule_calls(spark, small_dir).count()


def test_streams_read_only_the_columns_they_use(spark, small_dir, scratch, monkeypatch):
    given, run = [], streaming.run_to_end
    monkeypatch.setattr(streaming, "run_to_end", lambda changes, *rest: (given.append(changes.columns), run(changes, *rest)))
    calls = streaming.fold_stream(streaming._call_versions(spark, small_dir), scratch, ["outcome"])
    assert given == [["visit_id", "exported_at", "_rank", "outcome"]]
    assert calls.count() == load_current_calls(spark, small_dir).count()
