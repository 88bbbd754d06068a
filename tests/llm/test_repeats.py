"""Removed words match a plain look-up of every 20-word window."""

import random
import re

from kpiforge.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        found = WORD.findall(text or "")
        gone = set()
        for at in range(len(found) - 19):
            window = tuple(found[at : at + 20])
            if window in seen:
                gone |= {*range(at, at + 20)}
            seen.add(window)
        out[i] = (len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))
    return out


def test_matches_a_plain_look_up(make_docs):
    rng = random.Random(8)
    say = lambda n, some="abcdefgh": [rng.choice(some) + rng.choice(["", "é", "1"]) for _ in range(n)]
    pool = [say(rng.randint(15, 90)) for _ in range(6)] + [["x"] * 50, ["x", "y"] * 30]
    rows = []
    for i in range(120):
        found = []
        for _ in range(rng.randint(0, 4)):
            piece = list(rng.choice(pool))
            if rng.random() < 0.5 and piece:
                piece[rng.randrange(len(piece))] = "changed"
            found += say(rng.randint(0, 12)) + piece[rng.randint(0, 5) : len(piece) - rng.randint(0, 5)]
        rows.append((i, " ".join(found).replace(" x ", "\n", 1)))
    rows += [(200, None), (201, ""), (202, " ".join(pool[0] * 40)), (203, rows[5][1]), (204, rows[5][1])]
    got = {r.doc_id: tuple(r)[1:] for r in repeats.drop_repeats(make_docs(rows)).collect()}
    assert got == plain(rows)
    assert sum(x[1] for x in got.values()) > 500


def test_odd_tables(make_docs):
    text = " ".join(f"w{i}" for i in range(30))
    docs = make_docs([(1, text), (1, text), (None, text), (2, "short")]).withColumnRenamed("source", "id")
    assert sorted(((r.doc_id or 0), r.n_removed) for r in repeats.report(docs).collect()) == [(0, 0), (1, 30), (1, 30), (2, 0)]
    assert repeats.report(make_docs([])).count() == 0


def test_both_joins_share_one_exchange_of_the_texts(spark, make_docs):
    text = " ".join(f"w{i}" for i in range(30))
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in names:
        spark.conf.set(name, "-1")
    try:
        got = repeats.report(make_docs([(1, text), (2, f"{text} {text}"), (3, f"more {text}")]))
        assert {r.doc_id: r.n_removed for r in got.collect()} == {1: 0, 2: 60, 3: 30}
    finally:
        for name in names:
            spark.conf.unset(name)
    plan = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"\+- Exchange hashpartitioning\(coalesce\(id#", plan)) == 1
