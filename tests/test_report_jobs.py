"""Saved models, templates, bindings and report stamps."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from kpiforge.operators import models


def test_undecodable_graph_gives_no_rows(spark):
    once = json.dumps([[{"id": "a", "tipo": "Documento"}], []])
    df = spark.createDataFrame([(1, "not json"), (3, once), (2, json.dumps(json.dumps([[{"id": "a", "tipo": "Documento"}], []])))],
                               "model_id long, graph string")
    out = models.saved_model_nodes(df).collect()
    assert [(r.model_id, r.node_id, r.kind, r.n_in) for r in out] == [(2, "a", "Documento", 0)]
