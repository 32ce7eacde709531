"""Spreadsheet ingest and export as Spark jobs.

:func:`read_workbooks` ingests a folder of ``.xlsx`` / ``.ods`` workbooks: the
files are listed and read with the ``binaryFile`` source, and each file's
first sheet is decoded on an executor (``mapInArrow``) into rows of the
caller's schema, its first row being the header.  Nothing passes through the
driver.

:func:`write_workbooks` writes one ``.xlsx`` per group of a result, header
first, no index column, and characters spreadsheets reject removed.  A group
larger than one sheet's row limit is split into numbered parts after a
skew-safe numbering.  Rows are written as they arrive, so a task holds one batch
of them, whatever the size of its files.  It returns a manifest (group values, part, path, rows).  Executors write the
files directly, so the output folder must be storage every executor mounts.

Both formats are zip archives of XML and are handled with the standard
library (``zipfile``, ``xml.etree``); shared strings, inline strings, serial
dates and repeated or sparse cells are supported.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import os
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import BinaryIO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from crmlens.functions.text import CONTROL_CHARS_PATTERN, strip_control_chars
from crmlens.operators.relational import rank_within
from crmlens.session import local_path

# One worksheet holds 1,048,576 rows; one is the header.
SHEET_ROW_LIMIT = 1_048_575
BATCH_ROWS = 10_000
# Day zero of spreadsheet serial dates (1900 date system, as spreadsheets count it).
SERIAL_EPOCH = dt.datetime(1899, 12, 30)

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_NS_TABLE = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
_NS_OFFICE = "{urn:oasis:names:tc:opendocument:xmlns:office:1.0}"
_NS_TEXT = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_CONTROL = re.compile(CONTROL_CHARS_PATTERN)


# Decoding --------------------------------------------------------------------------------------


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _xlsx_rows(data: bytes) -> Iterator[list]:
    """Rows of the first worksheet of an .xlsx file as lists of raw cell values."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_NS_MAIN}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_NS_MAIN}t")))
        sheet_path = "xl/worksheets/sheet1.xml"
        if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
            first = ET.fromstring(z.read("xl/workbook.xml")).find(f"{_NS_MAIN}sheets/{_NS_MAIN}sheet")
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            if first is not None:
                rid = first.get(f"{_NS_REL}id")
                for rel in rels.iter(f"{_NS_PKG_REL}Relationship"):
                    if rel.get("Id") == rid:
                        target = rel.get("Target").lstrip("/")
                        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        with z.open(sheet_path) as sheet:
            for _, row in ET.iterparse(sheet):
                if row.tag != f"{_NS_MAIN}row":
                    continue
                values: dict[int, object] = {}
                marked = False  # an empty text stands in rows that were written without any value
                for pos, c in enumerate(row.iter(f"{_NS_MAIN}c")):
                    ref = _CELL_REF.match(c.get("r") or "")
                    col = _column_index(ref.group(1)) if ref else pos
                    kind = c.get("t", "n")
                    v = c.find(f"{_NS_MAIN}v")
                    if kind == "s" and v is not None:
                        values[col] = shared[int(v.text)]
                    elif kind == "inlineStr":
                        values[col] = "".join(t.text or "" for t in c.iter(f"{_NS_MAIN}t"))
                        marked = True
                    elif kind == "b" and v is not None:
                        values[col] = v.text == "1"
                    elif kind in ("str", "e", "d") and v is not None:
                        values[col] = v.text
                    elif v is not None and v.text is not None:
                        values[col] = _number(v.text)
                row.clear()
                if not marked and not any(v is not None and v != "" for v in values.values()):
                    continue
                width = max(values) + 1
                yield [values.get(i) for i in range(width)]


def _ods_rows(data: bytes) -> Iterator[list]:
    """Rows of the first table of an .ods file as lists of raw cell values."""
    with zipfile.ZipFile(io.BytesIO(data)) as z, z.open("content.xml") as content:
        depth_tables = 0
        for event, el in ET.iterparse(content, events=("start", "end")):
            if el.tag == f"{_NS_TABLE}table":
                if event == "start":
                    depth_tables += 1
                elif depth_tables == 1:
                    return
                continue
            if event != "end" or el.tag != f"{_NS_TABLE}table-row" or depth_tables != 1:
                continue
            cells: list = []
            for c in el:
                if c.tag not in (f"{_NS_TABLE}table-cell", f"{_NS_TABLE}covered-table-cell"):
                    continue
                repeat = int(c.get(f"{_NS_TABLE}number-columns-repeated", "1"))
                kind = c.get(f"{_NS_OFFICE}value-type")
                if kind in ("float", "percentage", "currency"):
                    value: object = float(c.get(f"{_NS_OFFICE}value"))
                elif kind == "date":
                    value = c.get(f"{_NS_OFFICE}date-value")
                elif kind == "boolean":
                    value = c.get(f"{_NS_OFFICE}boolean-value") == "true"
                elif kind is None:
                    value = None
                else:
                    value = "\n".join("".join(p.itertext()) for p in c.iter(f"{_NS_TEXT}p"))
                cells.extend([value] * repeat)
            while cells and cells[-1] is None:
                cells.pop()
            rows = int(el.get(f"{_NS_TABLE}number-rows-repeated", "1"))
            el.clear()
            if not cells:
                continue
            for _ in range(rows):
                yield list(cells)


def _number(text: str) -> int | float:
    """A cell's number; whole numbers stay exact beyond the digits of a float."""
    return int(text) if re.fullmatch(r"-?\d+", text) else float(text)


def _number_text(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else repr(x)


def _convert(value, field: StructField):
    """One raw cell value as the field's type; '' is missing."""
    if value is None or value == "":
        return None
    t = field.dataType
    if isinstance(t, StringType):
        return _number_text(value) if isinstance(value, float) else str(value)
    if isinstance(t, (TimestampNTZType, TimestampType, DateType)):
        if isinstance(value, (int, float)):
            stamp = SERIAL_EPOCH + dt.timedelta(days=value)
        else:
            stamp = pd.Timestamp(str(value).strip()).to_pydatetime()
        return stamp.date() if isinstance(t, DateType) else stamp.replace(tzinfo=None)
    if isinstance(t, (LongType, IntegerType)):
        return value if isinstance(value, int) else int(_number(str(value).strip()))
    if isinstance(t, (DoubleType, FloatType)):
        return float(value)
    if isinstance(t, DecimalType):
        import decimal

        return decimal.Decimal(str(value))
    if isinstance(t, BooleanType):
        return value if isinstance(value, bool) else str(value).strip().lower() in ("1", "true", "yes")
    return value


def sheet_batches(path: str, content: bytes, schema: StructType, path_column: str | None = None) -> Iterator[pa.RecordBatch]:
    """The rows of a workbook's first sheet in batches of ``schema``."""
    rows = _ods_rows(content) if path.lower().endswith(".ods") else _xlsx_rows(content)
    header = next(rows, None)
    if header is None:
        return
    names = {str(h).strip().lower(): i for i, h in enumerate(header) if h is not None}
    missing = [f.name for f in schema if f.name.lower() not in names and f.name != path_column]
    if missing:
        raise ValueError(f"{path}: sheet lacks column(s) {', '.join(missing)}")
    kinds, out = to_arrow_schema(schema), []

    def value(row: list, field: StructField):
        if field.name == path_column:
            return path
        at = names[field.name.lower()]
        return _convert(row[at] if at < len(row) else None, field)

    for row in rows:
        out.append({f.name: value(row, f) for f in schema})
        if len(out) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(out, kinds)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, kinds)


def read_workbooks(
    spark: SparkSession, path: str, schema: StructType, path_column: str | None = None
) -> DataFrame:
    """Ingest every .xlsx and .ods workbook under ``path`` into one table of ``schema``.

    Columns are matched to the header by name, ignoring case and surrounding
    blanks; a workbook lacking a schema column is rejected.  Text columns
    receive numbers as text (``912345678``, never ``912345678.0``), so keys
    such as phones are never read as numbers.  With ``path_column`` the
    source file of every row is kept in that (string) column of ``schema``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.{xlsx,ods,XLSX,ODS}")
        .load(path)
        .select("path", "content")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                yield from sheet_batches(name.as_py(), content.as_py(), schema, path_column)

    return files.mapInArrow(decode, schema)


# Encoding --------------------------------------------------------------------------------------


def _column_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and value != value):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value}</v></c>'
    text = escape(_CONTROL.sub("", str(value)), {"\r": "&#13;"})
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def write_xlsx(out: BinaryIO, columns: Sequence[str], rows: Iterable[Sequence]) -> int:
    """Write a one-sheet .xlsx workbook, a header row and then the rows as they come; returns their number."""
    written = 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            "</Types>",
        )
        z.writestr(
            "_rels/.rels",
            '<?xml version="1.0" encoding="UTF-8"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        )
        z.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            'relationships/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        with z.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(
                b'<?xml version="1.0" encoding="UTF-8"?>'
                b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            )
            header = "".join(_cell(f"{_column_letters(i)}1", c) for i, c in enumerate(columns))
            sheet.write(f'<row r="1">{header}</row>'.encode())
            letters = [_column_letters(i) for i in range(len(columns))]
            for written, row in enumerate(rows, start=1):
                r = written + 1
                cells = "".join(_cell(f"{letter}{r}", _plain(v)) for letter, v in zip(letters, row, strict=True))
                sheet.write(f'<row r="{r}">{cells or _cell(f"A{r}", "")}</row>'.encode())
            sheet.write(b"</sheetData></worksheet>")
    return written


def _plain(v):
    """Cell value of a pandas/Arrow value: dates and decimals as text, numbers as numbers."""
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f" if v.microsecond else "%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    if v.__class__.__name__ == "Decimal":
        return str(v)
    return v


def _safe(value) -> str:
    text = "null" if value is None else str(value)
    return re.sub(r"[^\w.\-]+", "_", text)[:40] or "_"


def file_name(prefix: str, keys: Sequence, part: int) -> str:
    """``<prefix>[_<group>-<hash>][_part<n>].xlsx``.

    The group part is readable but lossy, so a hash of the exact group
    values keeps groups that differ only in punctuation apart.  The first
    part of a group has no part suffix.
    """
    name = prefix
    if keys:
        digest = hashlib.sha1(repr([None if k is None else str(k) for k in keys]).encode()).hexdigest()
        name += "_" + "_".join(_safe(k) for k in keys) + "-" + digest
    if part:
        name += f"_part{part:05d}"
    return name + ".xlsx"


def write_workbooks(
    df: DataFrame,
    folder: str,
    by: Sequence[str] = (),
    prefix: str = "part",
    rows_per_file: int = SHEET_ROW_LIMIT,
    order: Sequence | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Write one .xlsx per group of ``by`` (or one for all rows) under ``folder``.

    Returns a manifest with the group values, ``part``, ``path`` and ``rows``.
    Text has the characters spreadsheets reject removed.  Groups above
    ``rows_per_file`` rows continue in further parts.
    """
    target_folder = local_path(folder)
    if target_folder is None:
        raise ValueError(f"workbook export writes through the file system; {folder!r} is not a mounted path")
    by = list(by)
    data_cols = [c for c in df.columns if c not in by and c not in set(drop)]
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    cleaned = df.select(*[strip_control_chars(F.col(c)).alias(c) if c in text_cols else F.col(c) for c in df.columns])
    order = list(order) if order else [F.col(c).asc_nulls_first() for c in data_cols]
    numbered = rank_within(cleaned, by, order, "_row")
    chunked = numbered.withColumn("_part", F.floor((F.col("_row") - 1) / rows_per_file).cast("bigint"))
    manifest_schema = StructType(
        [df.schema[c] for c in by]
        + [StructField("part", LongType()), StructField("path", StringType()), StructField("rows", LongType())]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in [*by, "_part"]), strict=True)
            yield from zip(keys, zip(*(batch.column(c).to_pylist() for c in data_cols), strict=True), strict=True)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(target_folder, exist_ok=True)
        for key, group in groupby(rows(batches), key=lambda row: row[0]):
            target = os.path.join(target_folder, file_name(prefix, key[:-1], key[-1]))
            # A task that is repeated or runs twice never leaves a broken file under the final name.
            unfinished = f"{target}.{uuid.uuid4().hex}"
            with open(unfinished, "wb") as out:
                written = write_xlsx(out, data_cols, (values for _, values in group))
            os.replace(unfinished, target)
            record = dict(zip([*by, "part"], key, strict=True)) | {"path": target, "rows": written}
            yield pa.RecordBatch.from_pylist([record], to_arrow_schema(manifest_schema))

    file_keys = [F.col(c) for c in [*by, "_part"]]
    return chunked.repartition(*file_keys).sortWithinPartitions(*file_keys, "_row").mapInArrow(write_files, manifest_schema)


__all__ = ["read_workbooks", "sheet_batches", "write_workbooks", "write_xlsx", "SHEET_ROW_LIMIT"]
