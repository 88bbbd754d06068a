"""One long table of figures from recovered tables that differ in their columns.

Column roles are found by name: a zone, a period, and measures in all other
columns.  Rows whose zone is a subtotal are kept apart from the detail rows, which
they can be checked against.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.numbers import extract_number, to_number, trim_ws, without_nan

ZONE = "Zona"
PERIOD = "Periodo"
#: A subtotal row, wherever its zone text matches.
SUBTOTAL = "(?iu).TOTAL"
#: What the zone of a total row starts with; the rest names the zone that it sums up.
TOTAL = ".total"
TABLE = ["doc_id", "table_idx"]


def _role(names: Column, role: str) -> Column:
    """1-based position of the leftmost column with a role, 0 without one."""
    return F.array_position(F.transform(names, lambda n: (n == role) | n.endswith(f"_{role}")), F.lit(True)).cast("int")


def cell_value(cell: Column) -> Column:
    """A cell's number, else the first number in its text."""
    return F.coalesce(without_nan(cell["num"]), extract_number(cell["text"]))


def table_figures(rows: DataFrame, value=cell_value) -> DataFrame:
    """Body rows with a zone and a year: the key of ``rows``, zone, year and ``measures``, a list of (measure, value).

    ``rows`` has ``names`` and ``cells`` beside its key.  Tables without both roles give nothing.
    """
    key = [c for c in rows.columns if c not in ("names", "cells")]
    placed = rows.withColumns({"_z": _role(F.col("names"), ZONE), "_p": _role(F.col("names"), PERIOD)}).where("_z > 0 AND _p > 0")
    cells = F.transform("names", lambda n, i: F.struct(i.alias("i"), n.alias("measure"), value(F.get(F.col("cells"), i)).alias("value")))
    measures = F.filter(cells, lambda c: (c["i"] != F.col("_z") - 1) & (c["i"] != F.col("_p") - 1) & c["value"].isNotNull())
    out = placed.select(
        *key,
        trim_ws(F.get("cells", F.col("_z") - 1)["text"]).alias("zone"),
        value(F.get("cells", F.col("_p") - 1)).try_cast("long").alias("year"),
        F.transform(measures, lambda c: F.struct(c["measure"].alias("measure"), c["value"].alias("value"))).alias("measures"),
    )
    return out.where("zone <> '' AND year IS NOT NULL")


def detail_rows(figures: DataFrame) -> DataFrame:
    return figures.where(~F.col("zone").rlike(SUBTOTAL))


def fact_table(figures: DataFrame) -> DataFrame:
    """One row per detail row and measure with a number; repeated lines stay."""
    key = [c for c in figures.columns if c != "measures"]
    return detail_rows(figures).select(*key, F.inline("measures"))


def check_totals(figures: DataFrame) -> DataFrame:
    """Every stated total beside the sum of the detail rows it stands for: same table, year and measure, and its zone if it names one."""
    same = [*TABLE, "year", "measure"]
    facts = fact_table(figures).withColumn("_scope", F.lower("zone"))
    sums = facts.groupBy(*same, "_scope").agg(F.sum("value").alias("summed"), F.count("*").alias("n_rows"))
    every = sums.groupBy(*same).agg(F.sum("summed").alias("summed"), F.sum("n_rows").alias("n_rows")).withColumn("_scope", F.lit(""))
    totals = figures.where(F.lower("zone").startswith(TOTAL)).select(
        *TABLE, "row_idx", "year", trim_ws(F.substring("zone", len(TOTAL) + 1, 1 << 30)).alias("scope"), F.inline("measures")
    )
    found = totals.withColumn("_scope", F.lower("scope")).join(sums.unionByName(every), [*same, "_scope"], "left")
    stated, summed = F.col("value"), F.coalesce("summed", F.lit(0.0))
    return found.select(
        *TABLE, "row_idx", "measure", "year", "scope", stated.alias("stated"), summed.alias("summed"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        (F.abs(stated - summed) <= F.greatest(F.abs(stated), F.abs(summed)) * 1e-9).alias("agrees"),
    )


def _accents() -> tuple[str, str]:
    """Letters with diacritics that are one character, and their plain letters."""
    pairs = []
    for i in range(0xC0, min(sys.maxunicode, 0x3000)):
        plain = unicodedata.normalize("NFD", chr(i))
        if len(plain) > 1 and all(map(unicodedata.combining, plain[1:])):
            pairs.append((chr(i), plain[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def plain_name(text: Column) -> Column:
    """``text`` without diacritics, in one case, with single spaces: equal for spellings of one name."""
    letters = F.regexp_replace(F.translate(text, *_accents()), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(F.upper(letters)), r"(?U)\s+", " "))


def unify_names(uses: DataFrame, sources: list[str]) -> DataFrame:
    """Every spelling with its uses per source and the most used spelling of the same name.

    ``uses`` has ``spelling`` and ``source``.  Blank spellings and subtotals are left out.
    """
    known = uses.where(F.col("spelling").isNotNull() & ~F.col("spelling").rlike(SUBTOTAL))
    counts = known.groupBy("spelling").agg(*[F.count_if(F.col("source") == s).alias(s) for s in sources]).withColumn("_name", plain_name(F.col("spelling")))
    counts = counts.where("_name <> ''")
    total = sum((F.col(s) for s in sources[1:]), F.col(sources[0]))
    trimmed = counts.groupBy("_name", trim_ws("spelling").alias("zone")).agg(F.sum(total).alias("n"))
    common = trimmed.groupBy("_name").agg(F.min_by("zone", F.struct(-F.col("n"), F.col("zone"))).alias("zone"))
    return counts.join(common, "_name").select("spelling", "zone", *sources)


def track_revisions(figures: DataFrame, files: DataFrame) -> DataFrame:
    """The value that each file gives a figure (zone, year, measure), in order of publication.

    ``figures`` has doc_id, the file; ``files`` has doc_id and published_at.
    """
    figure = ["zone", "year", "measure"]
    values = fact_table(figures).groupBy(*figure, "doc_id").agg(F.sum("value").alias("value"))
    order = Window.partitionBy(*figure).orderBy("published_at", "doc_id")
    numbered = values.join(files.select("doc_id", "published_at"), "doc_id").withColumns(
        {
            "edition": F.row_number().over(order),
            "previous": F.lag("value").over(order),
            "is_current": F.lead("doc_id").over(order).isNull(),
        }
    )
    difference = F.abs(F.col("value") - F.col("previous")) > F.greatest(F.abs("value"), F.abs("previous")) * 1e-9
    return numbered.select(
        *figure, "doc_id", "published_at", "edition", "value", "previous", F.coalesce(difference, F.lit(False)).alias("changed"), "is_current"
    )


def json_value(cell: Column) -> Column:
    """A JSON cell's number: numbers come as their JSON text."""
    return F.coalesce(without_nan(cell["num"]), to_number(cell["text"]), extract_number(cell["text"]))
