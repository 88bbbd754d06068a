"""One CSV file of any size as a grid, read by many tasks in ranges that end at line breaks.

Spark's text reader cuts the file into ranges.  A first pass settles what holds for
the whole file: encoding, delimiter, width, and how many rows each range gives.  The
second splits the lines and numbers them from there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.session import checkpoint
from kpiforge.sources import decoders

BATCH_ROWS = 4096


def _lines(batch: pa.RecordBatch, encoding: str) -> Iterator[tuple[int, str]]:
    """(start of its range, text) of every line that isn't empty."""
    for start, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        line = raw.decode(encoding).removesuffix("\r")
        if line:
            yield start, line


def _line_shapes(encoding: str):
    """Per range, how many lines have how many fields under each delimiter (0: no field list)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[int, str, int]] = Counter()
        for batch in batches:
            for start, line in _lines(batch, encoding):
                for d in decoders.CSV_DELIMITERS:
                    counts[start, d, len(decoders.split_line(line, d) or ())] += 1
        rows = [(*key, n) for key, n in counts.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("start", "delimiter", "width", "n"), r)) for r in rows], pa.schema(
            [("start", pa.int64()), ("delimiter", pa.string()), ("width", pa.int32()), ("n", pa.int64())]
        ))

    return run


def _rows(encoding: str, delimiter: str, width: int):
    """Cells of every kept line, with its place among those of its range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place = None, 0
        for batch in batches:
            for k in range(0, len(batch), BATCH_ROWS):
                starts, places, cells = [], [], []
                for start, line in _lines(batch.slice(k, BATCH_ROWS), encoding):
                    fields = decoders.split_line(line, delimiter)
                    if fields is None or len(fields) > width:
                        continue
                    last, place = start, place + 1 if start == last else 0
                    starts.append(start)
                    places.append(place)
                    cells.append(fields + [None] * (width - len(fields)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(starts, pa.int64()), pa.array(places, pa.int64()), pa.array(cells, pa.list_(pa.string()))], ["start", "place", "cells"]
                )

    return run


def read_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """``row_idx`` and ``cells`` of one CSV file, by the rules that hold for small ones.

    The file is UTF-8, or Latin-1 if any line isn't valid UTF-8.  Empty lines, lines with
    an open quote and lines with more fields than the first kept one are left out; shorter
    ones are filled with nulls.  A file without a line gives no rows.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    start = F.col("_metadata.file_block_start")
    valid = text.agg(F.coalesce(F.bool_and(F.is_valid_utf8("value")), F.lit(True))).first()[0]
    encoding = "utf-8" if valid else "latin-1"
    lines = text.select(start.alias("start"), F.col("value").cast("binary").alias("value"))

    shapes = checkpoint(lines.mapInArrow(_line_shapes(encoding), "start long, delimiter string, width int, n long"))
    totals = shapes.where("width > 1").groupBy("delimiter", "width").agg(F.sum("n").alias("n")).orderBy(F.desc("n")).limit(100).collect()
    delimiter = decoders.best_delimiter({(r.delimiter, r.width): r.n for r in totals})
    usable = shapes.where((F.col("delimiter") == delimiter) & (F.col("width") > 0))
    first_range = usable.agg(F.min("start")).first()[0]
    if first_range is None:
        return spark.createDataFrame([], "row_idx long, cells array<string>")
    width = _first_width(lines.where(F.col("start") == first_range), encoding, delimiter)

    # One row per range of the file.
    counts = usable.where(F.col("width") <= width).groupBy("start").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    rows = lines.mapInArrow(_rows(encoding, delimiter, width), "start long, place long, cells array<string>")
    return rows.join(offsets, "start").select((F.col("offset") + F.col("place")).alias("row_idx"), "cells")


def _first_width(lines: DataFrame, encoding: str, delimiter: str) -> int:
    """Fields of the first line of a range that has a field list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, line in _lines(batch, encoding):
                fields = decoders.split_line(line, delimiter)
                if fields is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([len(fields)], pa.int32())], ["width"])
                    return

    return lines.mapInArrow(run, "width int").first()[0]
