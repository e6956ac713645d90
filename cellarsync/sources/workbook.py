"""Spreadsheet workbooks read and written on executors.

Extracts arrive as ``.xlsx`` workbooks.  No Spark data source reads them, so a
directory of workbooks is loaded with the ``binaryFile`` source and each file
is decoded by ``mapInArrow`` on an executor: files are read in parallel,
rows stream out in Arrow batches, and only the requested columns are kept.
Shared strings, inline strings and sparse cells are handled; every cell comes
back as text (``_xHHHH_`` escapes decoded), empty cells as null.

Writing is the reverse: rows are range-partitioned and sorted, each task
streams its partition into one workbook (a new one every ``max_rows`` data
rows) through ``pyarrow``'s file systems, and the job returns a manifest of
``(file, rows)``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree.ElementTree import iterparse
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellarsync.session import ship_package

SHEET_ROW_LIMIT = 1_048_576
MAX_DATA_ROWS = SHEET_ROW_LIMIT - 1
NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_CONTROL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\r]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


# ----------------------------------------------------------------- helpers ---

def column_letter(index: int) -> str:
    """0 -> A, 25 -> Z, 26 -> AA."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def encode_text(text: str) -> str:
    """XML-escape and protect characters XML cannot carry as ``_xHHHH_``."""
    text = _CONTROL.sub(lambda m: f"_x{ord(m.group(0)):04X}_", text)
    return escape(text)


def decode_text(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _number_text(value) -> str:
    if isinstance(value, bool):
        return "1" if value else "0"
    if isinstance(value, int):
        return str(value)
    text = repr(float(value))
    return text[:-2] if text.endswith(".0") else text


# ------------------------------------------------------------------ writer ---

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/></Types>'
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'officeDocument" Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
)


def _workbook_xml(sheet: str) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'<sheets><sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )


def _row_xml(row_number: int, values: list) -> str:
    cells = []
    for i, v in enumerate(values):
        if v is None:
            continue
        ref = f"{column_letter(i)}{row_number}"
        if isinstance(v, str):
            cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{encode_text(v)}</t></is></c>')
        elif isinstance(v, (bool, int, float)):
            t = ' t="b"' if isinstance(v, bool) else ""
            cells.append(f'<c r="{ref}"{t}><v>{_number_text(v)}</v></c>')
        else:
            cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{encode_text(str(v))}</t></is></c>')
    return f'<row r="{row_number}">{"".join(cells)}</row>'


class _WorkbookStream:
    """One workbook being written: a zip whose sheet part is streamed row by row."""

    def __init__(self, fs, path: str, sheet: str, header: list[str]):
        self.out = fs.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.out, "w", compression=zipfile.ZIP_DEFLATED)
        self.zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self.zip.writestr("_rels/.rels", _ROOT_RELS)
        self.zip.writestr("xl/workbook.xml", _workbook_xml(sheet))
        self.zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self.sheet = io.TextIOWrapper(self.zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True),
                                      encoding="utf-8")
        self.sheet.write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                         '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
        self.sheet.write(_row_xml(1, header))
        self.rows = 0

    def write(self, row_number: int, values: list) -> None:
        self.sheet.write(_row_xml(row_number, values))
        self.rows += 1

    def close(self) -> None:
        self.sheet.write("</sheetData></worksheet>")
        self.sheet.close()
        self.zip.close()
        self.out.close()


def _resolve(root: str):
    from pyarrow import fs as pafs

    if root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root[len("file:"):]
    elif "://" not in root:
        root = "file://" + posixpath.abspath(root)
    filesystem, base = pafs.FileSystem.from_uri(root)
    filesystem.create_dir(base, recursive=True)
    return filesystem, base


def write_workbooks(df: DataFrame, root: str, columns: list[str], sheet: str = "Sheet1", prefix: str = "part",
                    order_by: list[str] | None = None, file_column: str | None = None,
                    row_column: str | None = None, max_rows: int = MAX_DATA_ROWS,
                    partitions: int | None = None) -> DataFrame:
    """Write ``columns`` of ``df`` as workbooks under ``root``; returns the manifest (file, rows).

    By default rows are range-partitioned on ``order_by`` and each partition
    becomes ``{prefix}-{partition}-{k}.xlsx``, so file-name order is row order.
    With ``file_column`` each distinct value names its own workbook, and
    ``row_column`` places each row at that sheet row; a null there makes no row,
    so a file can have just its header.
    """
    spark = df.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keep = columns + [c for c in (file_column, row_column) if c and c not in columns]
    data = df.select(*keep)
    if file_column:
        order = [file_column] + ([row_column] if row_column else [])
        data = data.repartition(n, file_column).sortWithinPartitions(*order)
    else:
        data = data.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)

    def write(batches):
        from pyspark import TaskContext

        fs, base = _resolve(root)
        part = TaskContext.get().partitionId()
        files, counts = [], []
        current, current_name, shard, next_row = None, None, 0, 2

        def close():
            if current is not None:
                current.close()
                files.append(current_name)
                counts.append(current.rows)

        for batch in batches:
            for rec in batch.to_pylist():
                if file_column:
                    name = str(rec[file_column])
                    if name != current_name:
                        close()
                        current, current_name, next_row = _WorkbookStream(fs, f"{base}/{name}", sheet, columns), name, 2
                elif current is None or current.rows >= max_rows:
                    close()
                    current_name = f"{prefix}-{part:05d}-{shard:03d}.xlsx"
                    current, shard, next_row = _WorkbookStream(fs, f"{base}/{current_name}", sheet, columns), shard + 1, 2
                if row_column and rec[row_column] is None:
                    continue
                row_number = int(rec[row_column]) if row_column else next_row
                current.write(row_number, [rec[c] for c in columns])
                next_row = row_number + 1
        close()
        yield pa.RecordBatch.from_pydict({"file": files, "rows": counts},
                                         schema=pa.schema([("file", pa.string()), ("rows", pa.int64())]))

    manifest = data.mapInArrow(write, "file string, rows bigint")
    manifest.write.mode("overwrite").json(f"{root.rstrip('/')}/_manifest")
    return spark.read.schema("file string, rows bigint").json(f"{root.rstrip('/')}/_manifest")


# ------------------------------------------------------------------ reader ---

def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    sheet_rid = None
    for _, el in iterparse(zf.open("xl/workbook.xml")):
        if el.tag == f"{NS}sheet":
            sheet_rid = el.get(f"{REL_NS}id")
            break
    target = None
    for _, el in iterparse(zf.open("xl/_rels/workbook.xml.rels")):
        if el.tag == f"{PKG_REL_NS}Relationship" and el.get("Id") == sheet_rid:
            target = el.get("Target")
            break
    if target is None:
        return "xl/worksheets/sheet1.xml"
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    for _, el in iterparse(zf.open("xl/sharedStrings.xml")):
        if el.tag == f"{NS}si":
            out.append("".join(t.text or "" for t in el.iter(f"{NS}t")))
            el.clear()
    return out


def iter_sheet_rows(content: bytes):
    """Yield (row_number, {column_index: text}) for the first sheet of a workbook."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(zf)
    for _, el in iterparse(zf.open(_first_sheet_path(zf))):
        if el.tag != f"{NS}row":
            continue
        row_number = int(el.get("r"))
        cells, pos = {}, 0
        for c in el.iter(f"{NS}c"):
            ref = c.get("r")
            col = column_index(_CELL_REF.match(ref).group(1)) if ref else pos
            pos = col + 1
            kind = c.get("t", "n")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{NS}t"))
            else:
                v = c.find(f"{NS}v")
                text = None if v is None else (v.text or "")
                if kind == "s" and text is not None:
                    text = strings[int(text)]
            if text is not None:
                cells[col] = decode_text(text)
        yield row_number, cells
        el.clear()


def read_workbook_headers(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """One row per workbook under ``path``: file_name, landed_at, byte_size and header, the texts of its first row."""
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))

    def decode(batches):
        for batch in batches:
            first = [next(iter_sheet_rows(content), (1, {}))[1] for content in batch.column("content").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "file_name": [posixpath.basename(p) for p in batch.column("path").to_pylist()],
                "landed_at": batch.column("modificationTime"), "byte_size": batch.column("length"),
                "header": pa.array([[cells[i] for i in sorted(cells)] for cells in first], pa.list_(pa.string()))})

    return files.mapInArrow(decode, "file_name string, landed_at timestamp, byte_size bigint, header array<string>")


FILES = "path string, modificationTime timestamp, length bigint, content binary"


def stream_workbook_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The workbooks that land under ``path`` as a stream of whole files, for ``decode_workbooks``."""
    reader = spark.readStream.format("binaryFile").schema(FILES).option("pathGlobFilter", "*.xlsx")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("recursiveFileLookup", "true").load(path)


def decode_workbooks(files: DataFrame, columns: list[str], batch_rows: int = 10_000) -> DataFrame:
    """The rows of workbooks given as (path, content), as text: (source_file, source_row, *columns).

    Columns that a workbook's header lacks are null on its rows.
    """
    ship_package(files.sparkSession)
    schema = pa.schema([("source_file", pa.string()), ("source_row", pa.int64())] + [(c, pa.string()) for c in columns])

    def decode(batches):
        buf = {name: [] for name in schema.names}

        def flush():
            out = pa.RecordBatch.from_pydict(buf, schema=schema)
            for v in buf.values():
                v.clear()
            return out

        for batch in batches:
            for rec in batch.to_pylist():
                name = posixpath.basename(rec["path"])
                header = None
                for row_number, cells in iter_sheet_rows(rec["content"]):
                    if header is None:
                        header = {text: col for col, text in cells.items()}
                        continue
                    buf["source_file"].append(name)
                    buf["source_row"].append(row_number)
                    for c in columns:
                        text = cells.get(header[c]) if c in header else None
                        buf[c].append(text if text != "" else None)
                    if len(buf["source_file"]) >= batch_rows:
                        yield flush()
        if buf["source_file"]:
            yield flush()

    ddl = "source_file string, source_row bigint, " + ", ".join(f"`{c}` string" for c in columns)
    return files.select("path", "content").mapInArrow(decode, ddl)


def read_workbooks(spark: SparkSession, path: str, columns: list[str], pattern: str = "*.xlsx",
                   batch_rows: int = 10_000) -> DataFrame:
    """Read every workbook under ``path`` into (source_file, source_row, *columns) as text."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    return decode_workbooks(files, columns, batch_rows)


__all__ = ["decode_workbooks", "stream_workbook_files", "read_workbook_headers", "read_workbooks", "write_workbooks", "MAX_DATA_ROWS"]
