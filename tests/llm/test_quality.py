"""Measures match a plain count, and votes find the bad texts without labels."""

import random
import re
from collections import Counter

from kpiforge.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    found = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(zip(found, found[1:], found[2:]))
    hit = {j for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for j in range(i, i + 3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_measures_match_a_plain_count(make_docs):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b ", "é", " ", "\n", "\n\t", "#", "|x", "c d e ", "\x0b", " "]) for _ in range(rng.randint(0, 80))) for _ in range(500)]
    texts += ["", None, "\n\n", "a b c a b c", "word " * 30_000]
    got = {r.doc_id: r for r in quality.measure(make_docs(list(enumerate(texts))), ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i][1:6]) == plain_measures(text or ""), repr(text)[:90]


def test_votes_separate_clean_from_damaged_texts(make_docs):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioubdfgklmnprst") for _ in range(rng.randint(2, 8)))
    clean = [" ".join(word() for _ in range(rng.randint(60, 300))) for _ in range(150)]
    bad = [" ".join(word() + "%%%" for _ in range(120)) for _ in range(15)]
    bad += [" ".join(word().upper() + "!!" for _ in range(120)) for _ in range(15)]
    bad += [" ".join(word() for _ in range(9)) for _ in range(5)] + ["", None]
    docs = make_docs(list(enumerate(clean + bad)))
    kept = {r.doc_id for r in quality.verdicts(docs).where("kept").collect()}
    assert kept == set(range(len(clean)))
    stay = quality.good_documents(docs)
    assert stay.columns == docs.columns and {r.doc_id for r in stay.collect()} == kept


def test_one_bad_vote_does_not_decide(make_docs):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioubdfgklmnprst") for _ in range(rng.randint(2, 8)))
    clean = [" ".join(word() for _ in range(rng.randint(100, 300))) for _ in range(200)]
    shouted = [" ".join(word().upper() for _ in range(120)) for _ in range(4)]  # only its capitals are odd
    tagged = [" ".join(word() + "%%%" for _ in range(120)) for _ in range(15)]  # odd to two rules
    docs = make_docs(list(enumerate(clean + shouted + tagged)))
    rows = quality.verdicts(docs).select("*", *(v.alias(f"vote_{k}") for k, v in quality.rules().items())).collect()
    bad_votes = {r.doc_id: sum(r[f"vote_{k}"] < 0 for k in quality.rules()) for r in rows}
    assert all(bad_votes[200 + i] == 1 for i in range(4)) and all(bad_votes[204 + i] == 2 for i in range(15))
    assert {r.doc_id for r in rows if r.kept} == set(range(204))


def test_clashing_columns_and_empty_tables(make_docs):
    docs = make_docs([(1, "a b"), (1, "a b"), (None, None)]).withColumnRenamed("source", "n_words")
    assert quality.verdicts(docs).count() == 3
    assert quality.good_documents(docs).columns == docs.columns
    assert quality.verdicts(make_docs([])).count() == 0
