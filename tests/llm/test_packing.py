"""Packed sequences hold every id once, without gaps, and are nearly as few as possible."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kpiforge.llm import packing, word_bpe


@pytest.fixture(scope="module")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def one_by_one(lengths, context):
    """The same heuristic on single documents: the gap-free lengths of every sequence."""
    left, out = sorted(lengths, reverse=True), []
    while left:
        taken, gap = [], context
        for x in list(left):
            if x <= gap:
                taken.append(x)
                left.remove(x)
                gap -= x
        while gap:
            smallest = min(taken)
            pairs = [(a + b, a, b) for i, a in enumerate(left) for b in left[i + 1 :] if smallest < a + b <= gap + smallest]
            if not pairs:
                break
            total, a, b = max(pairs)
            taken.remove(smallest)
            left.remove(a)
            left.remove(b)
            taken += [a, b]
            left = sorted([*left, smallest], reverse=True)
            gap += smallest - total
        out.append(sorted(taken))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_plan_equals_packing_one_by_one(seed):
    rng, context = random.Random(seed), 40
    lengths = [min(context, 1 + int(rng.expovariate(1 / rng.choice([3, 9, 18])))) for _ in range(150)]
    rows = packing.plan(np.bincount(lengths, minlength=context + 1), context)
    got = {}
    for length in set(lengths):
        own = rows[rows[:, 0] == length]
        for number in range(lengths.count(length)):
            _, first, uses, sequence, _ = own[np.searchsorted(own[:, 1], number, "right") - 1]
            got.setdefault(int(sequence + (number - first) // uses), []).append(length)
    assert sorted(map(sorted, got.values())) == sorted(one_by_one(lengths, context))


def test_encoder_equals_library(word_tokenizer):
    model, rng = Tokenizer.from_file(word_tokenizer), random.Random(5)
    parts = ["Hola", "ÑANDÚ", "l'été", "it's", "DON'T", "a1b22", " ", "\n", "\t", " ", "é", "İ", "ΣΑΣ", "🙂", "漢字", "«x»", "—", "…", "\x1c",
             "<|endoftext|>", "<|endo", "ſ", "ß", "½", "x²", "'", "''s", "​", "\x00", "ŉ", "Ǆ", "µ", "\x85"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    got = word_bpe.encoder(word_tokenizer).encode_all(texts)
    assert [np.frombuffer(x, "<i4").tolist() for x in got] == [model.encode(x, add_special_tokens=False).ids for x in texts]


def test_packed_documents(make_docs, word_tokenizer):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(["the", "ñandú", "x1", "\n"]) for _ in range(int(rng.paretovariate(0.8) * 4) % 900))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "la " * 2500), (1002, "la " * 2500), (None, "a b")]
    docs = make_docs(rows)
    pieces = packing.encoded_pieces(docs, word_tokenizer, context=256)
    placed = packing.place(pieces, context=256).cache()
    model = Tokenizer.from_file(word_tokenizer)
    want = [(i, [*model.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in rows]
    cut = [(i, k // 256, k, ids[k : k + 256]) for i, ids in want for k in range(0, len(ids), 256)]
    got = placed.collect()
    key = lambda x: (x[0] is None, x[0] or 0, *x[1:])
    assert sorted([(r.doc_id, r.piece, r.start, r.ids) for r in got], key=key) == sorted(cut, key=key)
    assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    total = sum(len(ids) for _, ids in want)
    assert max(filled.values()) <= 256 and len(filled) <= -(-total // 256) * 1.02 + 1
    ids = {r.sequence_id: r.ids for r in packing.sequences(placed).collect()}
    assert {k: len(v) for k, v in ids.items()} == filled
    assert all(ids[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in got)
    placed.unpersist()


def test_odd_tables(spark, make_docs, word_tokenizer):
    assert packing.packed_documents(make_docs([]), word_tokenizer).count() == 0
    named = spark.createDataFrame([(1, 5, "x"), (2, 7, "y")], "offset long, length int, sequence_id string")
    assert packing.place(named, context=12).columns == ["length", "sequence_id", "offset"]
    with pytest.raises(Exception, match="1 to 3 tokens"):
        packing.place(named, context=3)
