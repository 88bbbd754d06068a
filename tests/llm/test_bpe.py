"""Encoding by shared chunks gives the ids of the tokenizers library, and decoding gives the texts back."""

import random

import pytest
from tokenizers import Tokenizer

from kpiforge.llm import bpe, token_lengths


def texts():
    rng = random.Random(5)
    alphabet = ["the", "thing", " ", " ", " ", "  ", "\n", " \n ", "\t", "é", "ß", "'s", "123", "!!", "<|endoftext|>", " ", "　", "😀", "\x1c", "a"]
    passage = " ".join(rng.choice(["alpha", "beta", "gammas", "d.", "42"]) for _ in range(3000))
    out = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    return [*out, "", None, " ", "x" * 9000, " " * 5000 + "x", passage, "new " + passage, passage[7:] + "\nend ", passage]


def test_ids_and_texts_match_the_tokenizers_library(make_docs, tokenizer):
    rows = list(enumerate(texts()))
    model = Tokenizer.from_file(tokenizer)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(make_docs(rows), tokenizer), tokenizer).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        want = model.encode(text or "", add_special_tokens=False).ids
        assert list(got[i].ids) == want, repr(text)[:80]
        assert got[i].decoded == model.decode(want, skip_special_tokens=False) == (text or "")


def test_repeated_rows_and_empty_tables(make_docs, tokenizer):
    assert bpe.digests(make_docs([(1, "a b"), (1, "a b"), (2, None)]), tokenizer).count() == 3
    assert bpe.digests(make_docs([]), tokenizer).count() == 0


def test_length_histogram_answers_every_limit(make_docs, tokenizer):
    rows = list(enumerate(texts()))
    model = Tokenizer.from_file(tokenizer)
    sizes = [len(model.encode(t or "", add_special_tokens=False).ids) for _, t in rows]
    histogram = token_lengths.length_histogram(make_docs(rows), tokenizer).cache()
    for r in histogram.collect():
        assert r.n_docs == sizes.count(r.n_tokens)
        assert r.docs_from == sum(s >= r.n_tokens for s in sizes)
        assert r.docs_to == sum(s <= r.n_tokens for s in sizes)
        assert r.tokens_from == sum(s for s in sizes if s >= r.n_tokens)
        assert r.tokens_cut == sum(min(s, r.n_tokens) for s in sizes)
    for limit in (0, 7, 100, 10**6):
        assert token_lengths.cut_total(histogram, limit).first().tokens == sum(min(s, limit) for s in sizes)
    assert token_lengths.length_quantile(histogram, 0.5).first().n_tokens == sorted(sizes)[(len(sizes) + 1) // 2 - 1]


@pytest.mark.parametrize("share", [0.1, 1.0])
def test_quantile_without_documents(make_docs, tokenizer, share):
    histogram = token_lengths.length_histogram(make_docs([]), tokenizer)
    assert token_lengths.length_quantile(histogram, share).first().n_tokens is None
    assert token_lengths.cut_total(histogram, 10).first().tokens == 0
