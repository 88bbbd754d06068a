"""The trie equals one built from plain Python tuples, whatever the sketch lets through."""

import hashlib
import random

import pytest

from kpiforge.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, node string"


def plain_trie(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        key = (min(convs), len(path))
        out[key] = (parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("max_cells", [1 << 13, 1 << 25])
@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_trie(spark, seed, max_cells):
    # Made-up chat turns: few different ones, so many openings are shared.
    rng = random.Random(seed)
    made = {}
    for c in rng.sample(range(-50, 3000), 260):
        made[c] = tuple((rng.choice(["user", "assistant"]), rng.choice(["hi", "¿qué?", "🙂", ""])) for _ in range(rng.randint(0, 6)))
    for c in range(5000, 5090):  # copies of one conversation
        made[c] = (("user", "same"), ("assistant", "answer"))
    for c in range(6000, 6010):  # long tails of their own
        made[c] = (("user", "same"), *(("user", f"{c} {i}") for i in range(30)))
    rows = [(c, None if i == 0 else i, role or None, text or None, 7, "x") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "lost", 0, ""))
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = {(r[0], r[1]): tuple(r)[2:] for r in prefix_trie(spark.createDataFrame(rows, TURNS), ids, max_cells).collect()}
    assert got == plain_trie(made)


def test_small_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).count() == 0
    only = prefix_trie(none, spark.createDataFrame([(4,), (3,), (3,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(3, 0, None, 2, 0, 1, 0)]
    repeated = spark.createDataFrame([(1, 1, "user", "a", 0, "")] * 3 + [(2, 1, "user", "a", 0, "")], TURNS)
    assert {tuple(r)[:7] for r in prefix_trie(repeated).collect()} == {
        (1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 1, 1, 0), (1, 3, 1, 1, 0, 1, 0),
    }
