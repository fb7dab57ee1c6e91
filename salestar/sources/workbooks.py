"""Reading a folder of .xlsx workbooks into rows of cell texts, decoded on executors.

Spark lists the folder and ships each file's bytes as one row
(`binaryFile`); `mapInArrow` decodes the first sheet of each workbook inside
the Python worker with the standard library (an .xlsx file is a zip of XML
parts), streaming the sheet XML so a workbook never needs a DOM in memory.
A workbook cannot be split, so parallelism comes from the number of files.
"""

from __future__ import annotations

import io
import re
import zipfile
from itertools import islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.schema import SHEET_ROWS_SCHEMA
from salestar.functions.shipping import by_value

by_value(__name__)

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _unescape(text: str) -> str:
    """Undo the _xHHHH_ escaping spreadsheets use for characters XML cannot carry."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        else:
            break
    return n - 1


def _row_number(ref: str) -> int:
    digits = "".join(ch for ch in ref if ch.isdigit())
    return int(digits)


def _text_of(elem) -> str:
    """Concatenated <t> texts of a string item, skipping phonetic runs."""
    phonetic = {id(t) for run in elem.iter(_q("rPh")) for t in run.iter(_q("t"))}
    return _unescape("".join(t.text or "" for t in elem.iter(_q("t")) if id(t) not in phonetic))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find(f"{_q('sheets')}/{_q('sheet')}")
    rel_id = sheet.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag == _q("si"):
                out.append(_text_of(elem))
                elem.clear()
    return out


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(_q("is"))
        return None if node is None else _text_of(node)
    value = cell.find(_q("v"))
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text.strip() == "1" else "FALSE"
    if kind == "str":
        return _unescape(value.text)
    return value.text


def decode_workbook(data: bytes):
    """Yield (row_index, cells) of the first sheet, cells cut to the header row's width."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared = _shared_strings(zf)
        width, last = None, -1
        with zf.open(_first_sheet_path(zf)) as fh:
            for _, elem in ET.iterparse(fh, events=("end",)):
                if elem.tag != _q("row"):
                    continue
                values: dict[int, str | None] = {}
                implicit = 0
                for cell in elem.iter(_q("c")):
                    ref = cell.get("r")
                    col = _column_index(ref) if ref else implicit
                    implicit = col + 1
                    values[col] = _cell_text(cell, shared)
                index = last = _row_number(elem.get("r")) - 1 if elem.get("r") else last + 1
                elem.clear()
                if width is None:
                    if index != 0:
                        width = 0
                    else:
                        present = [c for c, v in values.items() if v is not None]
                        width = max(present) + 1 if present else 0
                yield index, [values.get(c) for c in range(width)]


def _decode_batches(prefix_length: int):
    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                relative = path.as_py()[prefix_length:].lstrip("/")
                rows = decode_workbook(content.as_py())
                while part := list(islice(rows, 10_000)):
                    indexes, cells = zip(*part)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([relative] * len(part), pa.string()),
                            pa.array(indexes, pa.int32()),
                            pa.array(cells, pa.list_(pa.string())),
                        ],
                        names=["file_name", "row_index", "cells"],
                    )

    return run


def qualified(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the first sheet of every .xlsx under folder: file_name, row_index, cells.

    file_name is the path relative to folder; row_index counts from 0 (the
    header); cells run up to the width of the header row, empty cells NULL.
    Other sheets and files not ending .xlsx are ignored.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    prefix = qualified(spark, folder)
    return files.mapInArrow(_decode_batches(len(prefix)), SHEET_ROWS_SCHEMA).select(
        "file_name", "row_index", F.col("cells")
    )
