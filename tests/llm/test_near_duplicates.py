"""Components match those of a comparison of all pairs."""

import random
import re

import numpy as np

from kpiforge.llm import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, size):
    sets = {}
    for i, text in rows:
        w = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    root = lambda i: i if label[i] == i else root(label[i])
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def test_matches_a_comparison_of_all_pairs(make_docs):
    rng = random.Random(6)
    say = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("abcdefgh") for _ in range(n)]
    rows = [(i, " ".join(say(rng.randint(0, 120)))) for i in range(60)]
    for base in (say(100), say(300), say(9), say(3)):
        for k in range(110):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(say(1)).upper()
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, " "), (902, "One two"), (903, "one  TWO"), (904, "one")]
    rng.shuffle(rows)
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicates(make_docs(rows), 4).collect()}
    want = plain(rows, 4)
    assert {i: x for i, x in got.items() if x != want[i]} == {} and len(got) == len(want)


def test_odd_tables(make_docs):
    text = "one two three four five six"
    docs = make_docs([(2, text), (2, text), (None, text), (1, "other words"), (None, None)]).withColumnRenamed("source", "component")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert near_duplicates.near_duplicates(docs).count() == 5
    assert near_duplicates.drop_near_duplicates(make_docs([])).count() == 0


def test_unlucky_sketches_at_the_threshold_pass():
    # At 80% similarity, 15% of the two-bit minima differ on average.
    n = near_duplicates.HASHES
    differ = int(0.15 * n + 4 * (n * 0.15 * 0.85) ** 0.5)
    bits = np.zeros(2 * n, np.uint8)
    bits[: 2 * differ : 2] = 1
    other = np.packbits(bits).view(np.uint64)[None]
    assert near_duplicates._alike(np.zeros_like(other), other).all()
