"""Ingest a folder of spreadsheet workbooks (.xlsx) into one table.

Files are read as binary rows and parsed in parallel with ``mapInPandas`` -
one workbook per row, using only the standard library's ``zipfile`` and
``xml.etree`` on the Office Open XML parts.  Cells become text columns named
by the header row; cast them with a schema afterwards.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def parse_sheet(content: bytes, sheet: int | str = 0) -> list[list[str | None]]:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = book.find("m:sheets", _NS).findall("m:sheet", _NS)
        chosen = sheets[sheet] if isinstance(sheet, int) else next(s for s in sheets if s.get("name") == sheet)
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == chosen.get(_REL))
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        data = ET.fromstring(z.read(path))
    rows = []
    for row in data.find("m:sheetData", _NS).findall("m:row", _NS):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            v = c.find("m:v", _NS)
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            else:
                text = v.text
            cells[_column_index(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def workbook_scan(spark: SparkSession, glob: str, columns: list[str], sheet: int | str = 0) -> DataFrame:
    """Every workbook matching ``glob``: header row skipped, cells as text in ``columns`` order."""

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = parse_sheet(bytes(content), sheet)
                if not rows:
                    continue
                header = [str(h) if h is not None else "" for h in rows[0]]
                pos = {h: i for i, h in enumerate(header)}
                for r in rows[1:]:
                    out.append([path] + [r[pos[c]] if c in pos and pos[c] < len(r) else None for c in columns])
            yield pd.DataFrame(out, columns=["source_file"] + list(columns))

    files = spark.read.format("binaryFile").load(glob).select("path", "content")
    schema = "source_file string, " + ", ".join(f"`{c}` string" for c in columns)
    return files.mapInPandas(parse, schema).where(F.lit(True))
