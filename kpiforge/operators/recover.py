"""Recover named tables from raw grids of many documents in one distributed job.

A grid is every row of one (doc_id, table_idx), ordered by row_idx.  The steps:

1. ``clean_cells``: CSV cells are trimmed and dirty digit strings become numbers.
2. ``row_profile``: per row, empty, number-like and text cells, and the edge columns.
3. ``main_block``: the tallest block between blank rows, starting at a row with text.
4. ``header_depth``: how many leading block rows are header rows.
5. ``flatten_headers`` and ``unique_names``: one unique column name per position.
6. ``promote_table``: body cells in long format under their names; ``table_catalog`` lists them.

Blocks come from running counts of blank rows in chunks, never from a window over
a whole grid, and rows meet what is known about their grid or run in chunks, so a
grid holding a large share of all rows is still spread over many tasks.  Whole rows
are only moved by a number of tasks that grows with them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.numbers import clean_cell, trim_ws
from kpiforge.operators.ordering import rows_before
from kpiforge.session import shuffle_partitions

GRID = ["doc_id", "table_idx"]
ROW = ["doc_id", "table_idx", "row_idx"]
CHUNK = ["doc_id", "table_idx", "chunk"]
CHUNK_BITS = 13  # 8,192 row indexes
ROWS_PER_TASK = 250_000


def blank_cell(x: Column) -> Column:
    """No number (null or NaN) and no text once trimmed."""
    no_num = x["num"].isNull() | F.isnan(x["num"])
    no_text = x["text"].isNull() | (trim_ws(x["text"]) == "")
    return no_num & no_text


def number_like(x: Column) -> Column:
    """A non-blank cell holding a number, or text with an ASCII digit."""
    has_num = x["num"].isNotNull() & ~F.isnan(x["num"])
    return ~blank_cell(x) & (has_num | F.coalesce(x["text"].rlike("[0-9]"), F.lit(False)))


def clean_cells(grid: DataFrame) -> DataFrame:
    """Clean the cells of CSV rows; rows of other formats pass unchanged."""
    return grid.withColumn(
        "cells",
        F.when(F.lower(F.col("ext")) == "csv", F.transform("cells", clean_cell)).otherwise(F.col("cells")),
    )


def flag_blank_rows(grid: DataFrame) -> DataFrame:
    """``valid`` is true when at least one cell holds something."""
    return grid.select(*ROW, F.coalesce(F.exists("cells", lambda x: ~blank_cell(x)), F.lit(False)).alias("valid"))


def _flagged(cells: Column) -> Column:
    """Cells with their blank and number-like flags, each worked out once per cell."""
    def flag(x: Column) -> Column:
        blank = blank_cell(x)
        has_num = x["num"].isNotNull() & ~F.isnan(x["num"])
        digit = F.coalesce(x["text"].rlike("[0-9]"), F.lit(False))
        return F.struct(
            x["text"].isNotNull().alias("t"), blank.alias("b"), (~blank & (has_num | digit)).alias("n")
        )

    return F.transform(cells, flag)


def row_profile(grid: DataFrame) -> DataFrame:
    """Counts of empty, number-like and text cells per row, and first and last non-blank positions."""
    flagged = grid.withColumn("_f", _flagged(F.col("cells")))
    filled = F.transform("_f", lambda f: ~f["b"])
    first = F.array_position(filled, F.lit(True)) - 1
    last = F.size("_f") - F.array_position(F.reverse(filled), F.lit(True))
    empty = F.size(F.filter("_f", lambda f: f["b"]))
    numeric = F.size(F.filter("_f", lambda f: f["n"]))
    return flagged.withColumns(
        {
            "n_empty": empty.cast("int"),
            "n_numeric": numeric.cast("int"),
            "n_text": (F.size("_f") - empty - numeric).cast("int"),
            "valid": F.coalesce(F.exists("_f", lambda f: ~f["b"]), F.lit(False)),
            "has_text": F.coalesce(F.exists("_f", lambda f: f["t"]), F.lit(False)),
            "first_cell": F.when(first >= 0, first).cast("int"),
            "last_cell": F.when(first >= 0, last).cast("int"),
        }
    ).withColumn("is_data", F.col("n_numeric") >= 2).drop("_f")


def profile_rows(grid: DataFrame) -> DataFrame:
    prof = row_profile(clean_cells(grid))
    return prof.select(*ROW, "n_empty", "n_numeric", "n_text", "is_data")


def _tasks(grid: DataFrame) -> int:
    """Tasks to deal whole rows to: those of any shuffle, or more where each would get too many rows."""
    return max(shuffle_partitions(grid.sparkSession), -(-grid.count() // ROWS_PER_TASK))


def _numbered_rows(grid: DataFrame, tasks: int) -> DataFrame:
    """Cleaned, profiled rows with a global position."""
    def profile(rows: DataFrame) -> DataFrame:
        return row_profile(clean_cells(rows)).select(
            *ROW, "cells", "valid", "has_text", "is_data", "first_cell", "last_cell"
        )

    return rows_before(grid.select(*ROW, "ext", "cells"), ROW, "pos", partitions=tasks, prepare=profile)


def _runs(numbered: DataFrame) -> DataFrame:
    """The filled rows without their cells, with a run id (blank rows so far) and their ``part``, a chunk of positions."""
    rows = numbered.select(*ROW, "valid", "has_text", "first_cell", "last_cell", "pos", F.shiftright("pos", CHUNK_BITS).alias("part"))
    blank = F.when(F.col("valid"), 0).otherwise(1)
    # One row per chunk, so a single ordered window will do.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = rows.groupBy("part").agg(F.sum(blank).alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    so_far = F.sum(blank).over(Window.partitionBy("part").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    counted = rows.withColumn("so_far", so_far).join(F.broadcast(offsets), "part")
    return counted.where("valid").withColumn("run", F.col("before") + F.col("so_far")).drop("valid", "before", "so_far")


RUN = [*GRID, "run"]


def _candidates(numbered: DataFrame) -> DataFrame:
    """The rows of every run from its first row with text on."""
    filled = _runs(numbered)
    parts = filled.groupBy(*RUN, "part").agg(F.min(F.when(F.col("has_text"), F.col("row_idx"))).alias("first"))
    starts = parts.groupBy(*RUN).agg(F.min("first").alias("block_first"))
    known = parts.drop("first").join(starts, RUN)
    return filled.join(known, [*RUN, "part"]).where(F.col("row_idx") >= F.col("block_first"))


def _blocks(numbered: DataFrame) -> DataFrame:
    """Best block of each grid: (doc_id, table_idx, first_row, last_row, n_rows, first_col, last_col, start_pos)."""
    blocks = _candidates(numbered).groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("row_idx").alias("first_row"),
        F.max("row_idx").alias("last_row"),
        F.min("first_cell").alias("first_col"),
        F.max("last_cell").alias("last_col"),
        F.min("pos").alias("start_pos"),
    ).where(F.col("n_rows") >= 2)
    best = blocks.groupBy(*GRID).agg(
        F.max_by(
            F.struct("first_row", "last_row", "n_rows", "first_col", "last_col", "start_pos"),
            F.struct(F.col("n_rows"), -F.col("first_row")),
        ).alias("b")
    )
    # One row per grid, which later stages ask for several times.
    return best.select(*GRID, "b.*").persist(StorageLevel.MEMORY_AND_DISK)


def main_block(grid: DataFrame) -> DataFrame:
    """Per grid with a block: its first and last row, height and the trimmed column range."""
    b = _blocks(_numbered_rows(grid, _tasks(grid)))
    return b.select(
        *GRID, "first_row", "last_row", F.col("n_rows").cast("long"),
        F.col("first_col").cast("int"), F.col("last_col").cast("int"),
    )


def _per_chunk(known: DataFrame, blocks: DataFrame) -> DataFrame:
    """``known``, which has one row per grid, once for every chunk of the grid's block."""
    ends = [F.shiftright(c, CHUNK_BITS) for c in ("first_row", "last_row")]
    chunks = blocks.select(*GRID, F.explode(F.sequence(*ends)).alias("chunk"))
    return chunks.join(known, GRID)


def _meet(rows: DataFrame, known: DataFrame, tasks: int) -> DataFrame:
    """Whole rows joined with what is known about their chunk."""
    if tasks > shuffle_partitions(rows.sparkSession):
        rows = rows.repartition(tasks, *CHUNK)
    return rows.join(known, CHUNK)


def _block_rows(numbered: DataFrame, blocks: DataFrame, tasks: int) -> DataFrame:
    """Rows of each grid's block with their 0-based index in it and cells cut to the column range."""
    known = _per_chunk(blocks.select(*GRID, "first_row", "last_row", "first_col", "last_col", "start_pos"), blocks)
    rows = _meet(numbered.withColumn("chunk", F.shiftright("row_idx", CHUNK_BITS)), known, tasks)
    rows = rows.where((F.col("row_idx") >= F.col("first_row")) & (F.col("row_idx") <= F.col("last_row")))
    width = F.col("last_col") - F.col("first_col") + 1
    cut = F.slice("cells", F.col("first_col") + 1, width)
    all_text = (F.size(cut) == width) & F.forall(
        cut, lambda x: x["text"].isNotNull() & ~blank_cell(x) & ~number_like(x)
    )
    return rows.select(
        *ROW,
        "chunk",
        (F.col("pos") - F.col("start_pos")).alias("idx"),
        cut.alias("cells"),
        width.alias("width"),
        "is_data",
        all_text.alias("all_text"),
    )


def _depths(block_rows: DataFrame, blocks: DataFrame) -> DataFrame:
    idx, data = F.col("idx"), F.col("is_data")
    marker = data | F.col("all_text")
    agg = block_rows.groupBy(*GRID).agg(
        F.coalesce(F.max(F.when(idx == 0, data)), F.lit(False)).alias("r0"),
        F.coalesce(F.max(F.when(idx == 1, data)), F.lit(False)).alias("r1"),
        F.min(F.when(marker, F.struct(idx.alias("k"), data.alias("d")))).alias("from0"),
        F.min(F.when(marker & (idx >= 2), F.struct(idx.alias("k"), data.alias("d")))).alias("from2"),
    )
    agg = agg.join(blocks.select(*GRID, "n_rows"), GRID)
    hit = F.when(F.col("r0"), F.col("from2")).otherwise(F.col("from0"))
    depth = (
        F.when((F.col("n_rows") < 2) | (F.col("r0") & F.col("r1")), F.lit(1))
        .when(hit.isNull(), F.lit(0))
        .when(hit["d"], hit["k"])
        .otherwise(hit["k"] + 1)
    )
    return agg.select(*GRID, depth.cast("int").alias("depth"))


def header_depth(grid: DataFrame) -> DataFrame:
    tasks = _tasks(grid)
    numbered = _numbered_rows(grid, tasks)
    blocks = _blocks(numbered)
    return _depths(_block_rows(numbered, blocks, tasks), blocks)


def _header_value(x: Column) -> Column:
    num = x["num"]
    whole = (num == F.floor(num)) & (F.abs(num) < F.lit(9.0e18))
    num_text = F.when(whole, num.cast("long").cast("string")).otherwise(num.cast("string"))
    text = trim_ws(x["text"])
    value = F.when(blank_cell(x), F.lit(None).cast("string")).when(
        text.isNotNull() & (text != ""), text
    ).otherwise(num_text)
    return value


def _flatten(block_rows: DataFrame, depths: DataFrame, blocks: DataFrame, tasks: int) -> DataFrame:
    known = _per_chunk(depths.where(F.col("depth") >= 1), blocks)
    heads = _meet(block_rows, known, tasks).where(F.col("idx") < F.col("depth"))
    # Every position of the block's column range gets a value, also where a header row is short.
    padded = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda j: F.struct(j.alias("col_pos"), _header_value(F.get(F.col("cells"), j)).alias("value")),
    )
    cells = heads.select(*GRID, "idx", "depth", F.inline(padded))
    per_col = cells.groupBy(*GRID, "col_pos").agg(
        F.array_sort(F.collect_list(F.struct("idx", "value"))).alias("levels"),
        F.max("depth").alias("depth"),
    )
    fallback = F.concat(F.lit("Columna_"), F.col("col_pos").cast("string"))
    # Levels above the last take the nearest non-blank value above them, or the fallback name.
    filled = F.transform(
        F.col("levels"),
        lambda lv, i: F.when(
            i < F.col("depth") - 1,
            F.coalesce(
                F.try_element_at(
                    F.filter(F.slice(F.col("levels"), 1, i + 1), lambda u: u["value"].isNotNull()), F.lit(-1)
                )["value"],
                fallback,
            ),
        ).otherwise(lv["value"]),
    )
    name = F.array_join(filled, "_")
    return per_col.select(
        *GRID, F.col("col_pos").cast("int"), F.when(name == "", fallback).otherwise(name).alias("name")
    )


def flatten_headers(grid: DataFrame) -> DataFrame:
    tasks = _tasks(grid)
    numbered = _numbered_rows(grid, tasks)
    blocks = _blocks(numbered)
    rows = _block_rows(numbered, blocks, tasks)
    return _flatten(rows, _depths(rows, blocks), blocks, tasks)


def _unique(flat: DataFrame) -> DataFrame:
    names = flat.groupBy(*GRID).agg(F.array_sort(F.collect_list(F.struct("col_pos", "name"))).alias("cols"))
    init = F.struct(
        F.array().cast("array<string>").alias("seen"), F.array().cast("array<string>").alias("out")
    )

    def step(acc: Column, c: Column) -> Column:
        n = c["name"]
        free = F.filter(
            F.sequence(F.lit(1), F.size(acc["seen"]) + 1),
            lambda k: ~F.array_contains(acc["seen"], F.lower(F.concat(n, F.lit("_"), k.cast("string")))),
        )
        chosen = F.when(~F.array_contains(acc["seen"], F.lower(n)), n).otherwise(
            F.concat(n, F.lit("_"), F.element_at(free, 1).cast("string"))
        )
        return F.struct(
            F.array_append(acc["seen"], F.lower(chosen)).alias("seen"),
            F.array_append(acc["out"], chosen).alias("out"),
        )

    assigned = names.select(*GRID, "cols", F.aggregate("cols", init, step)["out"].alias("final"))
    return assigned.select(
        *GRID,
        F.inline(F.arrays_zip(F.col("cols").alias("c"), F.col("final").alias("name"))),
    ).select(*GRID, F.col("c.col_pos").alias("col_pos"), F.col("c.name").alias("original"), "name")


def unique_names(grid: DataFrame) -> DataFrame:
    """Repeated names (ignoring case) get ``_1``, ``_2`` ... until unique within the table."""
    return _unique(flatten_headers(grid))


class Recovered:
    """All stages of table recovery over one set of grids, computed once and shared."""

    def __init__(self, grid: DataFrame):
        self.tasks = _tasks(grid)
        numbered = _numbered_rows(grid, self.tasks)
        self.blocks = _blocks(numbered)
        # Shared by every later stage; persisted partitions are rebuilt from the checkpoint if lost.
        self.block_rows = _block_rows(numbered, self.blocks, self.tasks).persist(StorageLevel.MEMORY_AND_DISK)
        self.depths = _depths(self.block_rows, self.blocks)
        self.names = _unique(_flatten(self.block_rows, self.depths, self.blocks, self.tasks))

    def rows(self) -> DataFrame:
        """Body rows: (doc_id, table_idx, row_idx, names, cells), with one cell per column name."""
        names = self.names.groupBy(*GRID).agg(
            F.array_sort(F.collect_list(F.struct("col_pos", "name"))).alias("cols")
        ).select(*GRID, F.transform("cols", lambda c: c["name"]).alias("names"))
        known = _per_chunk(self.depths.where(F.col("depth") >= 1).join(names.where(F.size("names") > 0), GRID), self.blocks)
        padded = F.transform("names", lambda _, j: F.get(F.col("cells"), j))
        return _meet(self.block_rows, known, self.tasks).where(F.col("idx") >= F.col("depth")).select(*ROW, "names", padded.alias("cells"))

    def cells(self) -> DataFrame:
        """Body cells in long format: (doc_id, table_idx, row_idx, col_pos, column_name, text, num)."""
        named = F.transform(
            "cells",
            lambda c, j: F.struct(
                j.cast("int").alias("col_pos"), F.get(F.col("names"), j).alias("column_name"), c["text"].alias("text"), c["num"].alias("num")
            ),
        )
        return self.rows().select(*ROW, F.inline(named))

    def catalog(self) -> DataFrame:
        """One row per kept table: final names in position order, body rows and width."""
        names = self.names.groupBy(*GRID).agg(
            F.array_sort(F.collect_list(F.struct("col_pos", "name"))).alias("cols")
        ).select(*GRID, F.transform("cols", lambda c: c["name"]).alias("columns"))
        body = self.depths.where(F.col("depth") >= 1).join(self.blocks.select(*GRID, "n_rows"), GRID)
        body = body.select(*GRID, (F.col("n_rows") - F.col("depth")).alias("n_body"))
        out = body.join(names, GRID).where((F.col("n_body") > 0) & (F.size("columns") > 0))
        return out.select(
            *GRID, "columns", F.col("n_body").cast("long").alias("n_rows"), F.size("columns").cast("int").alias("n_cols")
        )


def promote_table(grid: DataFrame) -> DataFrame:
    return Recovered(grid).cells()


def table_catalog(grid: DataFrame) -> DataFrame:
    return Recovered(grid).catalog()


def _signatures(tables: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``signature``, the trimmed column names of its tables in order, and ``tables``, their table_idx."""
    trimmed = tables.select(*keys, "table_idx", F.transform("columns", trim_ws).alias("cols"))
    ordered = trimmed.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("table_idx", "cols"))).alias("t"))
    return ordered.select(*keys, F.col("t.cols").alias("signature"), F.col("t.table_idx").alias("tables"))


def document_signatures(catalog: DataFrame) -> DataFrame:
    """Per document: its tables and the table_idx-ordered list of their trimmed column names."""
    return _signatures(catalog, ["doc_id"])


def source_signatures(sources: DataFrame) -> DataFrame:
    """Per expected source (model_id, source_idx), the same of the tables it must have."""
    return _signatures(sources.dropDuplicates(["model_id", "source_idx", "table_idx"]), ["model_id", "source_idx"])


def match_schema(sources: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bind each expected source to the smallest document with the same tables and column names.

    ``sources`` holds (model_id, source_idx, table_idx, columns).  Documents are first
    counted per signature, so a source meets one row however many documents match it.
    """
    docs = document_signatures(catalog).groupBy("signature").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_matches"))
    hits = source_signatures(sources).join(docs, "signature", "left")
    return hits.select("model_id", "source_idx", "doc_id", F.coalesce("n_matches", F.lit(0)).alias("n_matches"))


def explain_mismatch(sources: DataFrame, catalog: DataFrame) -> DataFrame:
    """For every table of a document that matches no source: the most similar expected table, and how they differ.

    Similarity is the share of common names among all names of both tables.  Tables are
    compared once per list of columns, however many documents have it.
    """
    wanted = source_signatures(sources).select("signature").distinct()
    unmatched = document_signatures(catalog).join(wanted, "signature", "left_anti").select("doc_id")
    names = F.transform("columns", trim_ws)
    tables = catalog.join(unmatched, "doc_id", "left_semi").select("doc_id", "table_idx", names.alias("names"))
    lists = tables.select("names").distinct()
    expected = sources.dropDuplicates(["model_id", "source_idx", "table_idx"]).select(
        "model_id", "source_idx", F.col("table_idx").alias("expected_idx"), F.array_distinct(names).alias("expected")
    )
    key = ["model_id", "source_idx", "expected_idx"]
    shared = lists.select("names", F.explode(F.array_distinct("names")).alias("name")).join(
        expected.select(*key, F.size("expected").alias("n_expected"), F.explode("expected").alias("name")), "name"
    ).groupBy("names", *key, "n_expected").agg(F.count("*").alias("n"))
    similarity = F.col("n") / (F.size(F.array_distinct("names")) + F.col("n_expected") - F.col("n"))
    best = shared.withColumn("similarity", similarity).groupBy("names").agg(
        F.min_by(F.struct("similarity", *key), F.struct(-F.col("similarity"), *key)).alias("b")
    ).select("names", "b.*").join(expected, key)
    return tables.join(best, "names", "left").select(
        "doc_id", "table_idx", *key, F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        F.array_except("expected", "names").alias("missing"), F.when(F.col("expected").isNotNull(), F.array_except("names", "expected")).alias("extra"),
    )
