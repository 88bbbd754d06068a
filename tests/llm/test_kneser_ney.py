"""Counts match a plain count, probabilities add up to one, and held-out texts gain from the words before."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kpiforge.llm import kneser_ney as kn
from kpiforge.llm import words


def test_base_scores_and_held_out_gain(make_docs):
    rng = random.Random(1)
    after = {w: rng.sample("abcdefghijklmnopqrst", 3) for w in "abcdefghijklmnopqrst"}

    def say(n):
        out = ["a"]
        for _ in range(n):
            out.append(rng.choice(after[out[-1]]))
        return " ".join(out).replace("b", "B").replace(" d", "\nd")

    rows = [(i, say(rng.randint(0, 200))) for i in range(200)] + [(300, None), (301, "unseen words"), (None, "a")]
    got = {r.doc_id: r for r in kn.held_out_scores(make_docs(rows)).collect()}
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    count = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    total = sum(count.values())
    for i, t in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in t)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(t), sum(count[w] > 0 for w in t), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert sum(r.score for r in got.values() if r.held_out) > 0.7 * sum(r.base_score for r in got.values() if r.held_out)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_probabilities_match_a_plain_model(make_docs, order):
    texts = ["a b c a b", "b b a", "c d e a b c", "a a f g", None, "a b c d", "a b"]
    model = kn.train(make_docs(list(enumerate(texts))), order=order)
    said = [["<", *(t or "").split(), ">"] for t in texts]
    raw = Counter(tuple(t[i : i + n]) for t in said for n in range(1, order + 1) for i in range(len(t) - n + 1))
    count = {g: c if len(g) == order or g[0] == "<" else sum(x[1:] == g for x in raw) for g, c in raw.items() if g != ("<",)}
    vocabulary = [*"abcdefg", ">", "unseen"]

    def plain(word, before):
        off = lambda c: (0, *model.discounts[len(before)])[min(c, 3)]
        after = [count.get((*before, w), 0) for w in vocabulary]
        own = count.get((*before, word), 0)
        lower = plain(word, before[1:]) if before else 1 / len(vocabulary)
        return (own - off(own) + sum(map(off, after)) * lower) / sum(after) if sum(after) else lower

    (part,) = words.slices(pa.array([" ".join([*"abcdefg", "unseen"])]))
    hashes = dict(zip([*"abcdefg", "unseen"], part.hashes())) | {">": kn.END, "<": kn.START}
    every = np.array([hashes[w] for w in vocabulary])
    for context in ("<", "<a", "<ab", "ab", "abc", "cab", "ga", "gg", "bbc"):
        context = tuple(context)[1 - order :]
        before = [hashes[w] for w in reversed(context)] + [kn.NONE] * (order - 1 - len(context))
        got = kn.token_scores(model, every, [np.full(len(every), x) for x in before])[1]
        assert math.isclose(got.sum(), 1, rel_tol=1e-9)
        assert np.allclose(got, [plain(w, context) for w in vocabulary], rtol=1e-9)


def test_empty_tables(make_docs):
    assert kn.held_out_scores(make_docs([])).count() == 0
