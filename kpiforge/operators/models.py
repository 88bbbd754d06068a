"""Saved report models: decode their double-encoded node graphs with Spark's JSON functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE_FIELDS = (
    "struct<id:string,tipo:string,proceso:string,type:string>"
)
EDGE_FIELDS = "array<struct<from:string,to:string>>"


def graph_parts(models: DataFrame) -> DataFrame:
    """(model_id, nodes array<string>, edges) from a JSON text whose value is the JSON of [nodes, edges]."""
    inner = F.from_json(F.concat(F.lit('{"v":'), F.col("graph"), F.lit("}")), "struct<v:string>")["v"]
    pair = F.from_json(inner, "array<string>")
    # Any JSON value can be read as text, so a graph that is no string has to be told apart.
    quoted = models.where(F.ltrim("graph").startswith('"'))
    return quoted.select(
        "model_id",
        F.from_json(F.get(pair, 0), "array<string>").alias("nodes"),
        F.from_json(F.get(pair, 1), EDGE_FIELDS).alias("edges"),
    ).where(F.col("nodes").isNotNull())


def saved_model_nodes(models: DataFrame) -> DataFrame:
    """One row per node: id, kind, operation (its process, else its chart type) and incoming edges."""
    parts = graph_parts(models)
    nodes = parts.select("model_id", F.posexplode("nodes").alias("node_pos", "raw")).select(
        "model_id", "node_pos", F.from_json("raw", NODE_FIELDS).alias("n")
    )
    incoming = parts.select("model_id", F.explode_outer("edges").alias("e")).where(F.col("e").isNotNull()).groupBy(
        "model_id", F.col("e.to").alias("node_id")
    ).agg(F.count(F.lit(1)).alias("n_in"))
    out = nodes.select(
        "model_id",
        F.col("n.id").alias("node_id"),
        F.col("n.tipo").alias("kind"),
        F.coalesce(F.col("n.proceso"), F.col("n.type")).alias("operation"),
    )
    return out.join(incoming, ["model_id", "node_id"], "left").select(
        "model_id", "node_id", "kind", "operation",
        F.coalesce(F.col("n_in"), F.lit(0)).cast("int").alias("n_in"),
    )
