"""Every stage of the pipeline takes effect on the documents that the one before it kept."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, make_docs, tmp_path):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("aeioubdfgklmnprst") for _ in range(rng.randint(3, 8)))
    say = lambda n: " ".join(word() for _ in range(n))
    texts = [f"{say(90)}.\n{say(90)}." for _ in range(40)]
    passage, shared = say(40), say(12)
    near = texts[0].replace("\n", " ").split()
    rows = list(enumerate(texts))
    rows += [(50, " ".join(near[:20] + ["changed"] + near[21:])), (51, " ".join(near[:60] + ["changed"] + near[61:]))]
    rows += [(90 + i, "%%% ".join(say(120).split())) for i in range(9)] + [(61, "short"), (62, None)]
    rows += [(70, f"{shared}\n{say(100)}"), (71, f"{shared}\n{say(100)}"), (80, f"{say(100)} {passage}")]
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {*range(40)}
    assert set(kept["quality_rules"]) == clean | {50, 51, 70, 71, 80}
    assert shared in kept["line_dedup"][70] and shared not in kept["line_dedup"][71]
    assert set(kept["near_duplicates"]) == clean | {70, 71, 80}
    assert set(kept["decontamination"]) == clean | {70, 71}
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.decoded for r in encoded} == kept["decontamination"] and all(r.ids for r in encoded)
