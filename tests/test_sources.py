"""Round trips for file sources and sinks, in fresh temporary folders."""

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from tablecraft.sources.files import csv_scan, segment_export
from tablecraft.sources.workbooks import workbook_scan


def test_segment_export_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "ids")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "customer_id long, segment string")
    segment_export(df, "customer_id", "segment", out)
    back = csv_scan(spark, out, "customer_id long, segment string")
    assert sorted((r.customer_id, r.segment) for r in back.collect()) == [(1, "a"), (2, "b"), (3, "a")]
    assert sorted(n for n in os.listdir(out) if n.startswith("segment=")) == ["segment=a", "segment=b"]


def test_csv_blank_fields_are_missing(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        fh.write("a,b\n1,\n2,x\n")
    rows = csv_scan(spark, folder).orderBy("a").collect()
    assert rows[0].b is None and rows[1].b == "x"


def _xlsx(path, header, rows):
    """A minimal made-up workbook with one sheet and inline strings."""
    def cell(ref, v):
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    lines = []
    for i, r in enumerate([header] + rows, start=1):
        cells = "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r))
        lines.append(f'<row r="{i}">{cells}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(lines)}</sheetData></worksheet>')


def test_workbook_folder_ingestion(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    _xlsx(os.path.join(folder, "a.xlsx"), ["Invoice", "Quantity"], [["536365", 6], ["536366", 2]])
    _xlsx(os.path.join(folder, "b.xlsx"), ["Quantity", "Invoice"], [[1, "C536379"]])
    df = workbook_scan(spark, os.path.join(folder, "*.xlsx"), ["Invoice", "Quantity"])
    got = sorted((r.Invoice, r.Quantity) for r in df.collect())
    assert got == [("536365", "6"), ("536366", "2"), ("C536379", "1")]
    assert df.select(F.countDistinct("source_file")).first()[0] == 2
