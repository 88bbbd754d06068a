"""Sinks: column-oriented JSON per document and spreadsheet workbooks per document.

Workbooks are written by the task that holds their rows, through Arrow's file
system layer, so the same code writes to a local disk, HDFS or object storage.
"""

from __future__ import annotations

import io
import math
import uuid
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.functions.time import date_and_time

from kpiforge.operators.ordering import positions_within

# Data rows per workbook: a sheet holds 1,048,576 rows and one is the header.
MAX_SHEET_ROWS = 1_048_575
SHEET_NAME = "Datos"
WRITE_CHUNK = 20_000


def column_json(df: DataFrame, key: str, order: str) -> DataFrame:
    """One JSON object per ``key``: every other column mapped to its values in ``order``.

    NaN and null become JSON null; timestamps are written as ``yyyy-MM-dd HH:mm:ss``.
    The object of one key is one value, so it is built in the task that holds that key.
    """
    cols = [c for c in df.columns if c != key]
    prepared = []
    for f in df.schema.fields:
        if f.name == key:
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = date_and_time(c)
        prepared.append(c.alias(f.name))
    rows = df.select(F.col(key), F.col(order).alias("_order"), F.struct(*prepared).alias("_row"))
    grouped = rows.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_order", "_row"))).alias("_rows"))
    obj = F.struct(*[F.transform("_rows", _field_of(c)).alias(c) for c in cols])
    return grouped.select(key, F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def _field_of(name: str):
    def pick(r):
        return r["_row"][name]

    return pick


def write_column_json(objects: DataFrame, path: str) -> None:
    """One text line per document: its column-oriented JSON object; ``path`` must not exist yet."""
    objects.select("json").write.mode("errorifexists").text(path)


def _cell_xml(ref: str, v) -> str:
    if v is None:
        return ""
    if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, (int, float)):
        return f'<c r="{ref}"><v>{v!r}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(v))}</t></is></c>'


def _column_letters(j: int) -> str:
    s = ""
    j += 1
    while j:
        j, r = divmod(j - 1, 26)
        s = chr(65 + r) + s
    return s


def workbook_bytes(header: Sequence[str], rows: Sequence[Sequence]) -> bytes:
    """A workbook with one sheet named Datos: a header row, then the rows; empty values stay blank."""
    letters = [_column_letters(j) for j in range(len(header))]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as z:
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            "</Types>",
        )
        z.writestr(
            "_rels/.rels",
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            "</Relationships>",
        )
        z.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<sheets><sheet name="{SHEET_NAME}" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            'Target="worksheets/sheet1.xml"/></Relationships>',
        )
        with z.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(
                b'<?xml version="1.0" encoding="UTF-8"?><worksheet '
                b'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            )
            head = "".join(_cell_xml(f"{letters[j]}1", h) for j, h in enumerate(header))
            sheet.write(f'<row r="1">{head}</row>'.encode())
            chunk = []
            for i, row in enumerate(rows):
                n = i + 2
                cells = "".join(_cell_xml(f"{letters[j]}{n}", v) for j, v in enumerate(row))
                chunk.append(f'<row r="{n}">{cells}</row>')
                if len(chunk) >= WRITE_CHUNK:
                    sheet.write("".join(chunk).encode())
                    chunk = []
            sheet.write("".join(chunk).encode())
            sheet.write(b"</sheetData></worksheet>")
    return buf.getvalue()


def _write_bytes(path: str, data: bytes) -> None:
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    parent = inner.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    with filesystem.open_output_stream(inner) as out:
        out.write(data)


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder with the scheme and host that Spark resolves it to, as a URI with slashes."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    full = path.getFileSystem(conf).makeQualified(path).toString()
    return full.replace("file:/", "file:///", 1) if not full.startswith("file://") else full


def export_workbooks(df: DataFrame, key: str, order: str, out_dir: str) -> DataFrame:
    """Write each ``key``'s rows, all columns, in ``order``, as workbooks of at most 1,048,575 data rows.

    Returns (key, part, n_rows, path), one row per workbook written.  Rows are
    numbered per key with a distributed ranking and cut into parts, so a key
    with many rows is written by several tasks, one workbook each.  Every call
    writes into a new ``run-<id>`` folder under ``out_dir``, so earlier exports
    are never replaced; a retried task rewrites only its own workbook.
    """
    header = list(df.columns)
    numbered = positions_within(df, [key], [order], name="_pos")
    parts = numbered.withColumn("_part", F.floor(F.col("_pos") / F.lit(MAX_SHEET_ROWS)).cast("int"))
    base = f"{_qualified(df.sparkSession, out_dir).rstrip('/')}/run-{uuid.uuid4().hex}"
    key_type = df.schema[key].dataType.simpleString()

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos", kind="stable")
        k = pdf[key].iloc[0]
        part = int(pdf["_part"].iloc[0])
        values = pdf[header].astype(object).where(pdf[header].notna(), None)
        rows = [[_plain(v) for v in r] for r in values.itertuples(index=False, name=None)]
        path = f"{base}/{key}={k}/part-{part:05d}.xlsx"
        _write_bytes(path, workbook_bytes(header, rows))
        return pd.DataFrame({key: [k], "part": [part], "n_rows": [len(rows)], "path": [path.removeprefix("file://")]})

    return parts.groupBy(key, "_part").applyInPandas(
        write, f"{key} {key_type}, part int, n_rows long, path string"
    )


def _plain(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if hasattr(v, "item"):
        return v.item()
    return v
