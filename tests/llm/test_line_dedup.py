"""Removed lines match a plain comparison of every line with all earlier ones."""

import random

import pytest

from kpiforge.llm import line_dedup


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, n):
    line = list(line)
    for _ in range(n):
        at = rng.randrange(len(line))
        line[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "ab"])[: rng.randint(0, 1)]
    return "".join(line)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_matches_a_plain_comparison(make_docs, max_edits):
    rng = random.Random(max_edits)
    base = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(10, 24))) for _ in range(12)]
    rows = [(i, "\n".join(edited(rng, rng.choice(base), rng.randint(0, 4)) for _ in range(rng.randint(0, 6)))) for i in range(40)]
    got = {r.id: r.removed for r in line_dedup.repeated_lines(make_docs(rows), max_edits=max_edits, min_chars=12).collect()}
    earlier, want = [], {}
    for i, text in rows:
        for at, line in enumerate(text.split("\n")):
            if line.strip():
                if any(line == x or min(len(line), len(x)) >= 12 and distance(line, x) <= max_edits for x in earlier):
                    want.setdefault(i, []).append(at)
                earlier.append(line)
    assert got == want


def test_texts_keep_their_first_lines(make_docs):
    line, other = "a line that many documents share", "another line of this document"
    rows = [(3, f"{line}.\n\n{other}"), (1, f"{line}\nshort\n{line}"), (2, line), (4, None), (5, ""), (2, line), (None, "short")]
    docs = make_docs(rows).withColumnRenamed("source", "removed")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in got.collect()), key=str) == [
        (0, "short"), (1, line), (3, f"\n{other}"), (4, None), (5, "")
    ]
    assert line_dedup.report(make_docs([])).count() == 0


def test_copies_leave_no_short_lines(make_docs):
    text = "a line that is long enough to compare\n\n \nThe.\n\nend"
    got = line_dedup.drop_repeated_lines(make_docs([(1, text), (2, text), (3, "The\nend")]))
    assert {r.doc_id: r.text for r in got.collect()} == {1: text, 3: "The"}
