"""Apply the node graphs of saved models to many tables at once.

A node works on its parent's result, or on a table of the submitted file.  Nodes
are taken level by level: all nodes of a level run together, for every model and
file, each operation as one DataFrame step.  Result rows carry their cells with
their names, so tables of different columns share a DataFrame.  Levels are
written out, which keeps plans short and is what a lost executor starts from.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.numbers import WHITE_SPACE, extract_number, to_number

# Operations that saved models name, and what each does to its parent's table.
RECOVER = "Recuperar_num_corruptos"
DISTINCT = "Quitar_duplicados"
FILTER = "Eliminar_filasfcond"
GROUP = "Agrupar_filas"
SORT = "Ordenar_filas"
DESCRIBE = "Estadistica_descriptiva"
LINE = "Prediccion_lineal"
CHARTS = ("Generar_grafico_barras", "Generar_grafico_pastel", "Generar_grafico_lineas")
ROW_WISE = (RECOVER, FILTER, *CHARTS)
OPERATIONS = (*ROW_WISE, DISTINCT, GROUP, SORT, DESCRIBE, LINE)

COMPARISONS = ("==", "!=", ">", ">=", "<", "<=")
PATTERNS = ("contains", "not_contains")
SUFFIXES = {"count": "count", "count_distinct": "distinct", "sum": "sum", "mean": "mean", "min": "min", "max": "max"}
STATISTICS = ("max", "min", "mean", "std", "variance", "median", "q1", "q3", "iqr")
LINE_POINTS = 200

FILE = ["file_id", "sent"]
NODE = [*FILE, "model_id", "node_id"]
CELL = "struct<name:string,text:string,num:double>"
ROWS = f"file_id long, sent boolean, model_id long, node_id string, pos long, cells array<{CELL}>"
FAILED = -1


def named_cells(names: Column, cells: Column) -> Column:
    """Cells (text, num) with their names; an empty text and NaN are missing."""
    return F.transform(
        names,
        lambda name, i: F.struct(
            name.alias("name"),
            F.nullif(F.get(cells, i)["text"], F.lit("")).alias("text"),
            F.nanvl(F.get(cells, i)["num"], F.lit(None).cast("double")).alias("num"),
        ),
    )


def cell_text(c: Column) -> Column:
    """A cell as shown: its text, or its number, without a fraction if it is whole."""
    num = c["num"]
    whole = (num == F.floor(num)) & (F.abs(num) < F.lit(9.0e15))
    return F.coalesce(c["text"], F.when(whole, num.cast("long").cast("string")).otherwise(num.cast("string")))


def cell_number(c: Column) -> Column:
    """A cell's number; text must be one as a whole."""
    return F.coalesce(c["num"], to_number(c["text"]))


def _result_names(node: dict, names: list[str], broken: set[str]) -> list[str] | None:
    """Column names of a node's result, given those of its parent; None if it can't be applied."""
    operation, columns, aggregates = node["operation"], node["columns"] or [], node["aggregates"] or []
    if not columns or not {*columns, *(a["column"] for a in aggregates)} <= {*names}:
        return None
    if operation == FILTER:
        known = node["operator"] in COMPARISONS or node["operator"] in PATTERNS and node["value"] not in broken
        return names if known and node["value"] is not None and len(columns) == 1 else None
    if operation == GROUP:
        suffixes = [SUFFIXES.get((a["operation"] or "").lower()) for a in aggregates]
        return None if None in suffixes else [*columns, *(f"{a['column']}_{suffix}" for a, suffix in zip(aggregates, suffixes))]
    if operation == LINE or operation in CHARTS:
        return columns if len(columns) == 2 and (operation in CHARTS or node["horizon"] is not None) else None
    if operation == DESCRIBE:
        return ["stat", *columns]
    return names if operation in OPERATIONS else None


def plan_nodes(nodes: DataFrame, sources: DataFrame) -> DataFrame:
    """The nodes that can be applied, with their ``level``, the ``root`` source they stem from, and ``groups`` above them.

    All files of a model give the same columns, so this takes saved models only.  Level
    0 works on a submitted table, others one above their parent.  Copies of a node count
    once.  A node that names a column its table lacks or has unknown parameters is left
    out, with those below.
    """
    spark = nodes.sparkSession
    patterns = nodes.where(F.col("operator").isin(*PATTERNS) & F.col("value").isNotNull()).select("value").distinct()
    broken = {r.value for r in patterns.collect() if not _compiles(spark, r.value)}  # of saved models only

    def plan(own: pa.Table, tables: pa.Table) -> pa.Table:
        given = {(t["source_idx"], t["table_idx"]): [c.strip(WHITE_SPACE) for c in t["columns"]] for t in tables.to_pylist()}
        below: dict[str | None, dict[str, dict]] = {}
        for n in own.to_pylist():
            below.setdefault(n["parent_id"], {})[n["node_id"]] = n
        todo = [(n, 0, n["source_idx"], [], given.get((n["source_idx"], n["table_idx"]))) for n in below.get(None, {}).values()]
        found = []
        while todo:
            n, level, root, groups, names = todo.pop()
            names = names and _result_names(n, names, broken)
            if not names:
                continue
            found.append({"model_id": n["model_id"], "node_id": n["node_id"], "level": level, "root": root, "groups": groups})
            groups = [*groups, n["node_id"]] if n["operation"] == GROUP else groups
            todo += [(child, level + 1, root, groups, names) for child in below.get(n["node_id"], {}).values()]
        return pa.Table.from_pylist(found, schema)

    schema = pa.schema([("model_id", pa.int64()), ("node_id", pa.string()), ("level", pa.int32()), ("root", pa.int32()), ("groups", pa.list_(pa.string()))])
    placed = nodes.groupBy("model_id").cogroup(sources.groupBy("model_id")).applyInArrow(
        plan, "model_id long, node_id string, level int, root int, groups array<string>"
    )
    return placed.join(nodes.dropDuplicates(["model_id", "node_id"]), ["model_id", "node_id"])


def _compiles(spark: SparkSession, pattern: str) -> bool:
    try:
        spark._jvm.java.util.regex.Pattern.compile("(?iu)" + pattern)
        return True
    except Exception as e:
        if "PatternSyntaxException" in str(e):
            return False
        raise


def _picked(names: Column) -> Column:
    """The cells under ``names``, in that order."""
    return F.transform(names, lambda n: F.get(F.filter("cells", lambda c: c["name"] == n), F.lit(0)))


def _kept() -> Column:
    """Whether a row meets the node's condition: numbers compare with number literals, text by code point."""
    c, value = F.get(_picked(F.col("columns")), F.lit(0)), F.col("value")
    whole = F.when(F.trim(value).rlike(r"^[+-]?[0-9]+$"), F.trim(value).try_cast("double"))
    literal = F.when(value.contains("."), to_number(value)).otherwise(whole)
    is_num = c["num"].isNotNull()

    def compared(op) -> Column:
        return F.coalesce(F.when(is_num, op(c["num"], literal)).otherwise(op(c["text"], value)), F.lit(False))

    pattern = F.when(F.col("operator").isin(*PATTERNS), value)
    found = F.coalesce(F.rlike(F.coalesce(cell_text(c), F.lit("")), F.concat(F.lit("(?iu)"), pattern)), F.lit(False))
    return (
        F.when(F.col("operator") == "==", compared(lambda a, b: a == b))
        .when(F.col("operator") == "!=", ~compared(lambda a, b: a == b))
        .when(F.col("operator") == ">", compared(lambda a, b: a > b))
        .when(F.col("operator") == ">=", compared(lambda a, b: a >= b))
        .when(F.col("operator") == "<", compared(lambda a, b: a < b))
        .when(F.col("operator") == "<=", compared(lambda a, b: a <= b))
        .when(F.col("operator") == "contains", found)
        .when(F.col("operator") == "not_contains", ~found)
    )


def _row_wise(rows: DataFrame) -> DataFrame:
    """Numbers recovered, rows filtered, and the two columns of charts: each row by itself."""
    recovered = F.transform(
        "cells",
        lambda c: F.when(
            F.array_contains("columns", c["name"]) & c["num"].isNull(),
            F.struct(c["name"].alias("name"), F.lit(None).cast("string").alias("text"), extract_number(c["text"]).alias("num")),
        ).otherwise(c),
    )
    cells = F.when(F.col("operation") == RECOVER, recovered).when(F.col("operation").isin(*CHARTS), _picked(F.col("columns"))).otherwise(F.col("cells"))
    return rows.where((F.col("operation") != FILTER) | _kept()).select(*NODE, "pos", cells.alias("cells"))


def _values(names: Column) -> Column:
    """The values under ``names`` without their names, to group by."""
    return F.transform(_picked(names), lambda c: F.struct(c["text"].alias("text"), (c["num"] + F.lit(0.0)).alias("num")))


def _distinct(rows: DataFrame) -> DataFrame:
    first = rows.groupBy(*NODE, _values(F.col("columns")).alias("_key")).agg(F.min_by(F.struct("pos", "cells"), "pos").alias("r"))
    return first.select(*NODE, "r.*")


def _positions(order: list[Column]) -> Column:
    """Positions from 0 within each node's table, which stems from one file."""
    return (F.row_number().over(Window.partitionBy(*NODE).orderBy(*order)) - 1).cast("long")


def _sorted(rows: DataFrame, width: int) -> DataFrame:
    up, order = F.coalesce("ascending", F.lit(True)), []
    keyed = rows.withColumn("_key", _values(F.col("columns")))
    for i in range(width):
        for part in ("num", "text"):  # numbers before text, missing values last both ways
            value = F.get("_key", F.lit(i))[part]
            missing = F.get("_key", F.lit(i))["num"].isNull() & F.get("_key", F.lit(i))["text"].isNull()
            if part == "num":
                order.append(missing)
            order += [F.when(up, value).asc_nulls_last(), F.when(~up, value).desc_nulls_last()]
    return keyed.withColumn("pos", _positions([*order, F.col("pos")])).select(*NODE, "pos", "cells")


def _grouped(rows: DataFrame, width: int) -> DataFrame:
    """Aggregates per group, in order of the keys; a node that asked for sums of text only has a row at FAILED."""
    keyed = rows.withColumn("_key", _values(F.col("columns")))
    asked = keyed.select(*NODE, "columns", "_key", "cells", F.posexplode_outer("aggregates").alias("i", "a"))
    value = F.get(F.filter("cells", lambda c: c["name"] == F.col("a.column")), F.lit(0))
    operation = F.lower("a.operation")
    asked = asked.select(*NODE, "columns", "_key", "i", "a", operation.alias("op"), value.alias("v"), cell_number(value).alias("n"))
    shown = F.coalesce(F.trim(F.col("v.text")), F.lit("")) != ""
    found = asked.groupBy(*NODE, "columns", "_key", "i", "a", "op").agg(
        F.count("*").cast("double").alias("count"),
        F.count_distinct(F.when((F.col("op") == "count_distinct") & (shown | F.col("v.num").isNotNull()), F.struct("v.text", "v.num"))).cast("double").alias("count_distinct"),
        F.coalesce(F.sum("n"), F.lit(0.0)).alias("sum"), F.avg("n").alias("mean"), F.min("n").alias("min"), F.max("n").alias("max"),
        F.max(~F.col("op").isin("count", "count_distinct") & shown & F.col("n").isNull()).alias("bad"),
    )
    result = reduce(lambda c, op: c.when(F.col("op") == op, F.col(op)), list(SUFFIXES)[1:], F.when(F.col("op") == "count", F.col("count")))
    suffix = reduce(lambda c, op: c.when(F.col("op") == op, SUFFIXES[op]), list(SUFFIXES)[1:], F.when(F.col("op") == "count", "count"))
    cell = F.struct(F.concat_ws("_", F.col("a.column"), suffix).alias("name"), F.lit(None).cast("string").alias("text"), result.alias("num"))
    per_group = found.groupBy(*NODE, "columns", "_key").agg(
        F.array_sort(F.collect_list(F.when(F.col("i").isNotNull(), F.struct("i", cell.alias("c"))))).alias("more"), F.max("bad").alias("bad")
    )
    keys = F.transform("columns", lambda n, j: F.struct(n.alias("name"), F.get("_key", j)["text"].alias("text"), F.get("_key", j)["num"].alias("num")))
    order = [F.get("_key", F.lit(i))[part].asc_nulls_last() for i in range(width) for part in ("num", "text")]
    failed = per_group.where("bad").select(*NODE).distinct()
    out = per_group.select(*NODE, _positions(order).alias("pos"), F.concat(keys, F.col("more.c")).alias("cells"))
    return out.join(failed, NODE, "left_anti").unionByName(failed.select(*NODE, F.lit(FAILED).alias("pos"), F.lit(None).cast(f"array<{CELL}>").alias("cells")))


def _described(ready: DataFrame, rows: DataFrame) -> DataFrame:
    """Nine rows of statistics per node, also for a table without rows."""
    cells = rows.select(*NODE, F.posexplode(_picked(F.col("columns"))).alias("i", "c")).select(*NODE, "i", cell_number(F.col("c")).alias("n"))
    at = F.percentile("n", F.array(F.lit(0.5), F.lit(0.25), F.lit(0.75)))
    stats = cells.groupBy(*NODE, "i").agg(
        F.max("n").alias("max"), F.min("n").alias("min"), F.avg("n").alias("mean"), F.stddev_samp("n").alias("std"),
        F.var_samp("n").alias("variance"), at.alias("q"),
    )
    every = ready.select(*NODE, F.posexplode("columns").alias("i", "name")).join(stats, [*NODE, "i"], "left").withColumns(
        {"median": F.get("q", F.lit(0)), "q1": F.get("q", F.lit(1)), "q3": F.get("q", F.lit(2)), "iqr": F.get("q", F.lit(2)) - F.get("q", F.lit(1))}
    )
    lines = every.select(*NODE, "i", "name", F.posexplode(F.array(*STATISTICS)).alias("pos", "num"))
    values = F.array_sort(F.collect_list(F.struct("i", F.struct("name", F.lit(None).cast("string").alias("text"), "num").alias("c"))))
    stat = F.get(F.array(*map(F.lit, STATISTICS)), F.col("pos"))
    first = F.struct(F.lit("stat").alias("name"), stat.alias("text"), F.lit(None).cast("double").alias("num"))
    return lines.groupBy(*NODE, "pos").agg(values.alias("v")).select(
        *NODE, F.col("pos").cast("long"), F.concat(F.array(first), F.col("v.c")).alias("cells")
    )


def _lines(rows: DataFrame) -> DataFrame:
    """Points of the least-squares line of each node, up to ``horizon`` beyond the largest x."""
    x, y = (cell_number(F.get(_picked(F.col("columns")), F.lit(i))) for i in (0, 1))
    points = rows.select(*NODE, "columns", "horizon", x.alias("x"), y.alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    fit = points.groupBy(*NODE, "columns", "horizon").agg(
        F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("a"), F.avg("y").alias("mean"),
        F.min("x").alias("low"), F.max("x").alias("high"),
    )
    grid = fit.withColumn("pos", F.explode(F.sequence(F.lit(0), F.lit(LINE_POINTS - 1)))).withColumn(
        "x", F.col("low") + F.col("pos") * (F.col("high") + F.col("horizon") - F.col("low")) / (LINE_POINTS - 1)
    )
    y_hat = F.when((F.col("low") == F.col("high")) | F.col("b").isNull(), F.col("mean")).otherwise(F.col("a") + F.col("b") * F.col("x"))
    cells = [
        F.struct(F.get("columns", F.lit(i)).alias("name"), F.lit(None).cast("string").alias("text"), v.alias("num")) for i, v in ((0, F.col("x")), (1, y_hat))
    ]
    return grid.select(*NODE, F.col("pos").cast("long"), F.array(*cells).alias("cells"))


def replay_nodes(nodes: DataFrame, tables: DataFrame, rows: DataFrame, out: str) -> DataFrame:
    """The result rows of every node, written below ``out`` level by level.

    ``nodes`` come from :func:`plan_nodes`.  ``tables`` (file_id, sent, model_id,
    source_idx) tells which sources each file has; ``rows`` adds table_idx, pos and
    cells.  Returned: file_id, sent, model_id, node_id, pos (in order, with gaps) and
    cells with their names.  A node that sums up text gives nothing, nor do those below.
    """
    spark = nodes.sparkSession
    nodes = nodes.withColumn("aggregates", F.coalesce("aggregates", F.expr("array()"))).checkpoint()
    at = {r.level: r for r in nodes.groupBy("level").agg(F.collect_set("operation").alias("operations"), F.max(F.size("columns")).alias("width")).collect()}
    written: list[str] = []
    while len(written) in at:
        here = at[len(written)]
        step = nodes.where(F.col("level") == len(written))
        if written:
            above = spark.read.schema(ROWS).parquet(written[-1]).where(F.col("pos") != FAILED)
            given = above.withColumnRenamed("node_id", "parent_id").join(step, ["model_id", "parent_id"])
        else:
            given = rows.join(step, ["model_id", "source_idx", "table_idx"])
        results = []
        if set(ROW_WISE) & set(here.operations):
            results.append(_row_wise(given.where(F.col("operation").isin(*ROW_WISE))))
        for operation, result in ((DISTINCT, _distinct), (LINE, _lines)):
            if operation in here.operations:
                results.append(result(given.where(F.col("operation") == operation)))
        for operation, result in ((SORT, _sorted), (GROUP, _grouped)):
            if operation in here.operations:
                results.append(result(given.where(F.col("operation") == operation), here.width))
        if DESCRIBE in here.operations:
            asked = tables.withColumnRenamed("source_idx", "root").join(step.where(F.col("operation") == DESCRIBE), ["model_id", "root"])
            if written:
                failed = spark.read.schema(ROWS).parquet(*written).where(F.col("pos") == FAILED)
                same = [asked[c] == failed[c] for c in (*FILE, "model_id")]
                asked = asked.join(failed, [*same, F.array_contains(asked["groups"], failed["node_id"])], "left_anti")
            results.append(_described(asked, given.where(F.col("operation") == DESCRIBE)))
        written.append(f"{out}/level={len(written)}")
        reduce(DataFrame.unionByName, results).write.parquet(written[-1])
    if not written:
        return spark.createDataFrame([], ROWS)
    return spark.read.schema(ROWS).parquet(*written).where(F.col("pos") != FAILED)
