"""Hit words and items match a plain search for every window."""

import hashlib
import random
import re

from kpiforge.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text, items):
    doc, hit, found = words(text), set(), set()
    for item, other in items:
        w = words(other)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for i in range(len(doc) - n + 1):
                if doc[i : i + n] == w[k : k + n]:
                    hit |= {*range(i, i + n)}
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(doc)


def test_matches_a_plain_search(spark, make_docs):
    rng = random.Random(2)
    say = lambda n: " ".join(rng.choice(["A", "b", "É", "é", "d4", "x-y"]) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([40, 25, 14, 13, 12, 9, 30, 0])] + [(10, None), (11, say(20)), (10, "!?")]
    texts = [say(rng.randint(0, 60)) for _ in range(60)]
    for i in range(60):
        item = rng.choice(items)[1] or ""
        texts.append(say(rng.randint(0, 30)) + " " + item[rng.randint(0, 9) :].upper().replace(" ", ", ") + "\n" + say(rng.randint(0, 300)))
    texts += [None, "", "...", items[0][1]]
    rows = list(enumerate(texts))
    got = {r.doc_id: tuple(r)[1:] for r in decontaminate.report(make_docs(rows), spark.createDataFrame(items, ITEMS)).collect()}
    assert got == {i: plain(t, items) for i, t in rows}
    assert any(x[4] for x in got.values()) and not all(x[4] for x in got.values())


def test_odd_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "one two three")], ITEMS)
    docs = make_docs([(1, "one two three"), (1, "one two three"), (None, "a"), (2, "b")]).withColumnRenamed("source", "item")
    assert [r.doc_id for r in decontaminate.clean_documents(docs, items).orderBy("doc_id").collect()] == [None, 2]
    assert decontaminate.clean_documents(docs, items).columns == docs.columns
    assert decontaminate.report(docs, items.limit(0)).where("contaminated").count() == 0
    assert decontaminate.report(make_docs([]), items).count() == 0
