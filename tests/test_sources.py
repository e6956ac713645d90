"""Round trips through CSV, workbooks, JSON audit records and stage tables keep every value."""

from __future__ import annotations

import tempfile
from datetime import datetime

from cellarsync.sources.audit import read_audit, write_audit
from cellarsync.sources.csv import read_csv, write_csv
from cellarsync.sources.stages import StageStore
from cellarsync.sources.workbook import read_workbooks, write_workbooks

# Made-up cells covering quoting, spacing and control characters.
ODD_TEXT = [" padded ", "tab\tinside", "line\nbreak", "cr\r\nlf", 'quote "inside"', "comma, here", "",
            None, "no-break space", "_x0041_ literal", "é&amp;<tag>", "\x01ctl"]


def test_csv_round_trip_keeps_text(spark):
    rows = [(i, t, datetime(2026, 11, 15, 8, 0, 0, 123456)) for i, t in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, "id bigint, txt string, ts timestamp")
    folder = tempfile.mkdtemp(prefix="csv-")
    write_csv(df, f"{folder}/plain")
    write_csv(df, f"{folder}/bom", bom=True)
    for sub in ("plain", "bom"):
        back = read_csv(spark, f"{folder}/{sub}", "id bigint, txt string, ts timestamp").collect()
        assert sorted(map(tuple, back), key=lambda r: r[0]) == rows
    with open(next(__import__("glob").iglob(f"{folder}/bom/part-*.csv")), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"


def test_workbook_round_trip(spark):
    rows = [(i, t, float(i) + 0.5, i * 1000) for i, t in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, "id bigint, txt string, price double, big bigint")
    folder = tempfile.mkdtemp(prefix="wb-")
    manifest = write_workbooks(df, folder, ["id", "txt", "price", "big"], order_by=["id"], max_rows=5,
                               partitions=2).collect()
    assert sum(r.rows for r in manifest) == len(rows)
    assert all(r.rows <= 5 for r in manifest)
    back = read_workbooks(spark, folder, ["id", "txt", "price", "big"]).collect()
    got = sorted(((int(r.id), r.txt, float(r.price), r.big) for r in back), key=lambda r: r[0])
    want = [(i, (t if t != "" else None), p, str(b)) for i, t, p, b in rows]
    assert got == want
    files = sorted(r.file for r in manifest)
    firsts = [min(int(r.id) for r in back if r.source_file == f) for f in files]
    assert firsts == sorted(firsts)


def test_audit_and_stage_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="audit-")
    df = spark.createDataFrame([("erp", "raw_rows", 5), ("web", "raw_rows", 7)], "stage string, metric string, value bigint")
    write_audit(df, f"{folder}/m")
    assert sorted(read_audit(spark, f"{folder}/m", "stage string, metric string, value bigint").collect()) == sorted(
        df.collect())
    store = StageStore(spark, f"{folder}/stages")
    assert not store.is_complete("t")
    store.write(df, "t")
    store.write(df, "t")
    assert store.is_complete("t") and store.read("t").count() == 2


def _shared_strings_workbook(path: str) -> None:
    """A workbook as spreadsheet tools write it: shared strings, rich-text runs, gaps, a boolean."""
    import zipfile

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    strings = ["product_id", "price", "stock_status", "instock", "out", "of stock", " 42 "]
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in strings[:4])
    sst += "<si><r><t>out</t></r><r><t xml:space=\"preserve\"> of stock</t></r></si>"
    sst += "<si><t xml:space=\"preserve\"> 42 </t></si>"
    sheet = (
        f'<worksheet {ns}><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2"><v>4115</v></c><c r="B2"><v>12.5</v></c><c r="C2" t="s"><v>3</v></c></row>'
        '<row r="5"><c r="A5" t="s"><v>5</v></c><c r="C5" t="s"><v>4</v></c></row>'
        '<row r="6"><c r="A6" t="b"><v>1</v></c><c r="B6" t="str"><v>N/A</v></c></row>'
        '</sheetData></worksheet>'
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="Feuil1" sheetId="1" r:id="rId7"/>'
                                      '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        z.writestr("xl/worksheets/data.xml", sheet)


def test_workbook_reader_handles_shared_strings_and_gaps(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    _shared_strings_workbook(f"{folder}/erp_001.xlsx")
    rows = read_workbooks(spark, folder, ["product_id", "price", "stock_status"]).collect()
    got = sorted((r.source_file, r.source_row, r.product_id, r.price, r.stock_status) for r in rows)
    assert got == [
        ("erp_001.xlsx", 2, "4115", "12.5", "instock"),
        ("erp_001.xlsx", 5, " 42 ", None, "out of stock"),
        ("erp_001.xlsx", 6, "1", "N/A", None),
    ]
