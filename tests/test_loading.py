"""Workbook cells, line ids, loads, the feed merge and the JDBC export on made-up rows."""

import datetime as dt
import os
import tempfile
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape

import pytest
from salestar.schema import FEED_SCHEMA, SHEET_ROWS_SCHEMA, STAGING_SCHEMA
from salestar.sources import feed
from salestar.sources.workbooks import read_workbooks

HEADER = ["cd_order", "ts_order", "cd_customer", "ds_store", "ds_province", "cd_sku", "ds_category",
          "vl_full_price", "vl_price", "vl_cost", "qt_ordered_units", "qt_returned_units"]


def sheet(spark, rows):
    return spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)

def _write_xlsx(path, rows):
    # A minimal made-up workbook: inline strings, one sheet plus an unrelated second sheet.
    def sheet_xml(data):
        out = ['<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
        for r, values in data:
            out.append(f'<row r="{r + 1}">')
            for j, v in enumerate(values):
                if v is not None:
                    out.append(f'<c r="{chr(65 + j)}{r + 1}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            out.append("</row>")
        out.append("</sheetData></worksheet>")
        return "".join(out)

    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="r1" Type="t" Target="worksheets/s1.xml"/>'
            '<Relationship Id="r2" Type="t" Target="worksheets/s2.xml"/></Relationships>')
    book = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            '<sheet name="a" sheetId="1" r:id="r1"/><sheet name="b" sheetId="2" r:id="r2"/></sheets></workbook>')
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/worksheets/s1.xml", sheet_xml(rows))
        zf.writestr("xl/worksheets/s2.xml", sheet_xml([(0, ["other", "sheet"])]))


def test_read_workbooks_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="wb-", dir=os.environ.get("TMPDIR", "/tmp"))
    a = [(0, ["h1", "h2", "h3"]), (1, ["  spaced  ", None, "Praça"]), (2, ["x" * 300, "2", None])]
    b = [(0, ["h1", "h2"]), (1, ["1", "2"])]
    _write_xlsx(os.path.join(folder, "up", "a (1).xlsx"), a)
    _write_xlsx(os.path.join(folder, "b.xlsx"), b)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("ignored")
    got = {(r["file_name"], r["row_index"]): r["cells"] for r in read_workbooks(spark, folder).collect()}
    want = {("up/a (1).xlsx", i): c for i, c in a}
    want.update({("b.xlsx", i): c for i, c in b})
    assert got == want


def test_merge_feed_latest_change_wins_and_is_idempotent(spark):
    d = Decimal(1)
    staging = spark.createDataFrame(
        [(1, "O1", None, None, None, None, None, None, d, d, d, 1, 0), (2, "O2", None, None, None, None, None, None, d, d, d, 1, 0)],
        STAGING_SCHEMA,
    )
    t = dt.datetime(2024, 1, 1)
    changes = [
        (10, t, "upsert", 1, "O1-new", None, None, None, None, None, None, d, d, d, 2, 0),
        (11, t, "delete", 1, "O1-new", None, None, None, None, None, None, d, d, d, 2, 0),
        (9, t + dt.timedelta(days=1), "upsert", 1, "O1-late", None, None, None, None, None, None, d, d, d, 3, 0),
        (12, t, "delete", 2, None, None, None, None, None, None, None, None, None, None, None, None),
        (13, t, "upsert", 3, "O3", None, None, None, None, None, None, d, d, d, 1, 0),
        (13, t, "upsert", 3, "O3", None, None, None, None, None, None, d, d, d, 1, 0),
    ]
    feed_df = spark.createDataFrame(changes, FEED_SCHEMA)
    once = feed.merge_line_feed(staging, feed_df)
    got = {r["line_id"]: r["order_id"] for r in once.collect()}
    assert got == {1: "O1-late", 3: "O3"}
    twice = feed.merge_line_feed(once, feed_df)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
