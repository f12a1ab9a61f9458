"""Spreadsheet (.xlsx) input as long cells, read file by file on the executors.

An .xlsx file is a zip archive of XML parts: the workbook lists the sheets,
shared strings hold the text, and each sheet holds its cells with an address
such as ``C7``.  Each task opens its files with ``zipfile`` and emits one row
per non-empty cell, so a folder of many workbooks is read in parallel.  A
sheet becomes a table by taking its header row as column names.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

CELL_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()), T.StructField("column", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

_ADDRESS = re.compile(r"([A-Z]+)(\d+)")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _cells(name: str, content: bytes):
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", NS)}
        workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
        for sheet in workbook.find("m:sheets", NS).findall("m:sheet", NS):
            target = targets[sheet.get(f"{{{NS['r']}}}id")].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            data = ElementTree.fromstring(z.read(part))
            for c in data.iter(f"{{{NS['m']}}}c"):
                m = _ADDRESS.match(c.get("r", ""))
                if not m:
                    continue
                kind = c.get("t")
                v = c.find("m:v", NS)
                if kind == "s" and v is not None:
                    value = shared[int(v.text)]
                elif kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
                else:
                    value = v.text if v is not None else None
                if value is None or value == "":
                    continue
                yield (name, sheet.get("name"), int(m.group(2)), _column_number(m.group(1)), value)


def read_workbook_cells(spark: SparkSession, path: str) -> DataFrame:
    """(file, sheet, row, column, value) for every non-empty cell of every .xlsx file under ``path``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))

    def parse(batches):
        for pdf in batches:
            out = [row for name, content in zip(pdf["path"], pdf["content"]) for row in _cells(name, bytes(content))]
            yield pd.DataFrame(out, columns=CELL_SCHEMA.fieldNames())

    return files.mapInPandas(parse, CELL_SCHEMA)


def sheet_table(cells: DataFrame, sheet: str, header_row: int = 1, numeric: list[str] | None = None) -> DataFrame:
    """One sheet of every workbook as a table whose columns are named by ``header_row``.

    Rows above the header are dropped (materials sheets have a title row
    first).  The header names are read once (a short, bounded list) and the
    body is pivoted by column number; ``numeric`` columns are cast to double.
    """
    one = cells.filter(F.col("sheet") == sheet)
    header = {r.column: r.value for r in one.filter(F.col("row") == header_row).select("column", "value").distinct().collect()}
    if not header:
        raise ValueError(f"sheet {sheet!r} has no header in row {header_row}")
    order = sorted(header)
    body = one.filter(F.col("row") > header_row).groupBy("file", "row").pivot("column", order).agg(F.first("value"))
    numeric = set(numeric or [])
    return body.select(*[
        (F.col(f"`{c}`").try_cast("double") if header[c] in numeric else F.col(f"`{c}`")).alias(header[c])
        for c in order])
