"""Text quality by weak supervision: rules vote or abstain, and their votes are weighed by estimated accuracy.

No rule decides alone.  Each votes good (1), bad (-1) or abstains (0) on a
document.  Texts are bad in different ways, and what sets a kind of bad text apart
from a good one with an odd trait is that several rules see it.  So the corpus is
taken as good texts, where rules err independently, and one kind of bad text for
each two rules, which both tend to see it.  Expectation-maximisation over the vote
patterns estimates how common each kind is and how often each rule errs, without
labels, and the posterior probability that a document is good decides whether it
stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.llm import words

MIN_WORDS = 50
AGREE = 0.9
MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "n_lines": "long",
    "n_marks": "long",
    "n_upper": "long",
    "n_ascii_letters": "long",
    "n_tagged_words": "long",
    "n_letterless": "long",
}


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """The votes on a measured document; each rule abstains between its two bounds."""
    return {
        "length": _vote(F.col("n_words") >= 100, F.col("n_words") < MIN_WORDS),
        "word_length": _vote(_share("word_chars", "n_words").between(3, 10), ~_share("word_chars", "n_words").between(2, 15)),
        "symbols": _vote(_share("n_symbols", "n_words") < 0.02, _share("n_symbols", "n_words") > 0.1),
        "tagged_words": _vote(_share("n_tagged_words", "n_words") < 0.05, _share("n_tagged_words", "n_words") > 0.2),
        "letterless": _vote(_share("n_letterless", "n_words") < 0.1, _share("n_letterless", "n_words") > 0.2),
        "marks": _vote(_share("n_marks", "n_words") < 0.1, _share("n_marks", "n_words") > 0.5),
        "capitals": _vote(_share("n_upper", "n_ascii_letters") < 0.15, _share("n_upper", "n_ascii_letters") > 0.4),
        "repeats": _vote(_share("n_repeat_words", "n_words") < 0.1, _share("n_repeat_words", "n_words") > 0.4),
        "lines": _vote(_share("n_dup_lines", "n_lines") < 0.1, (_share("n_dup_lines", "n_lines") > 0.3) & (F.col("n_dup_lines") > 2)),
    }


def _flags(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_SYMBOLS, _MARKS = _flags("#*$%&|<>"), _flags("!?")
_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _UPPER | _flags("abcdefghijklmnopqrstuvwxyz")


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the keys that occur at least twice, and of those that occurred before."""
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    return twice | later, later


def _measure(part: words.Texts) -> list[np.ndarray]:
    data, bounds, n = part.data, part.bounds, len(part)
    text = part.text_of_word()
    salt = words.mix(np.arange(n, dtype=np.uint64) + np.uint64(1))

    inside = np.zeros(len(data) + 1, np.int8)
    inside[part.start] += 1
    inside[part.end] -= 1
    characters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & (data & 0xC0 != 0x80)

    # Lines: cut at every line feed and between texts; only lines with a word count.
    feeds = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([bounds[:-1], feeds + 1]))
    line_end = np.sort(np.concatenate([feeds, bounds[1:]]))
    filled = np.searchsorted(part.start, line_start) < np.searchsorted(part.start, line_end)
    line_start, line_end = line_start[filled], line_end[filled]
    line_text = np.searchsorted(bounds, line_start, "right") - 1
    _, later = _repeated(words.span_hashes(data, line_start, line_end) ^ salt[line_text])

    # Runs of three words within one text that occur there at least twice.
    windows = words.window_hashes(part.hashes(), 3)
    whole = text[:-2] == text[2:] if len(text) > 2 else np.empty(0, bool)
    at = np.flatnonzero(whole)
    hit = at[_repeated(windows[at] ^ salt[text[at]])[0]]
    repeated = np.zeros(len(text), bool)
    for k in range(3):
        repeated[hit + k] = True

    # Words with symbols attached, unlike symbols that stand alone, and words without any letter.
    in_word = lambda flags: np.diff(np.append(0, np.cumsum(flags))[np.stack([part.start, part.end])], axis=0)[0]
    attached = in_word(_SYMBOLS[data])
    tagged = (attached > 0) & (attached < part.end - part.start)
    letterless = in_word(_LETTERS[data] | (data >= 128)) == 0

    return [
        np.diff(part.first),
        words.counts_between(characters, bounds),
        words.counts_between(_SYMBOLS[data], bounds),
        np.bincount(line_text[later], minlength=n),
        np.bincount(text[repeated], minlength=n),
        np.bincount(line_text, minlength=n),
        words.counts_between(_MARKS[data], bounds),
        words.counts_between(_UPPER[data], bounds),
        words.counts_between(_LETTERS[data], bounds),
        words.counts_between(tagged, part.first),
        words.counts_between(letterless, part.first),
    ]


def measure(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the measures of every whole text; a null text counts as empty.

    Every row gives one row.  A kept column named like a measure is an error.
    """
    clash = set(keep) & set(MEASURES)
    if clash:
        raise ValueError(f"columns named like measures: {sorted(clash)}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch.column(len(keep))):
                kept = [c[part.row : part.row + len(part)] for c in batch.columns[: len(keep)]]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(x, pa.int64()) for x in _measure(part))], [*keep, *MEASURES])

    source = docs.select(*keep, F.col(text_col).cast("string").alias("__text"))
    schema = source.drop("__text").schema
    for name, kind in MEASURES.items():
        schema = schema.add(name, kind)
    return source.mapInArrow(run, schema)


def base_failed() -> Column:
    """Too short, or more than half of the words stand in repeated three-word runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def pattern() -> Column:
    """All votes on a measured document as one number, the last rule being its lowest digit to base 3."""
    code = F.lit(0)
    for vote in rules().values():
        code = code * 3 + vote + 1
    return code


@dataclass
class VoteModel:
    """How common good texts (first) and each kind of bad ones are, and how often each rule votes bad on them."""

    shares: np.ndarray
    votes_bad: np.ndarray

    def by_kind(self, votes: np.ndarray) -> np.ndarray:
        """Per row of votes the probability of good (first) and of each kind of bad."""
        odds = np.log(self.shares) + (votes > 0) @ np.log(1 - self.votes_bad).T + (votes < 0) @ np.log(self.votes_bad).T
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_votes(measured: DataFrame, max_steps: int = 500) -> dict[int, float]:
    """The probability that a document is good, by its vote pattern, for all patterns of the measured documents.

    Spark counts the vote patterns, at most 3 to the number of rules; the
    estimation runs on these counts.  The two rules of a kind of bad text see nine
    tenths of it or more, so what only one rule sees is no kind of its own; every rule
    is right on at least half of the good texts.
    """
    pairs = list(combinations(range(len(rules())), 2))
    own = np.zeros((1 + len(pairs), len(rules())), bool)
    for kind, pair in enumerate(pairs, 1):
        own[kind, pair] = True
    start = np.where(own, AGREE, 1 - AGREE)
    start[0] = 0.03
    prior = np.append(0.9, np.full(len(pairs), 0.1 / len(pairs)))
    model = VoteModel(prior, start)

    counts = measured.groupBy(pattern().alias("pattern")).count().orderBy("pattern").collect()
    if not counts:
        return {}
    code, weight = np.array(counts, float).T
    votes = code.astype(int)[:, None] // 3 ** np.arange(len(rules()))[::-1] % 3 - 1
    for _ in range(max_steps):
        kinds = model.by_kind(votes) * weight[:, None]
        bad, all_votes = kinds.T @ (votes < 0), kinds.T @ (votes != 0)
        # Two made-up votes keep rules that hardly vote near their start.
        votes_bad = (bad + 2 * start) / (all_votes + 2)
        votes_bad = np.clip(votes_bad, np.where(own, AGREE, 0.001), 0.999)
        votes_bad[0] = np.minimum(votes_bad[0], 0.5)
        shares = (kinds.sum(axis=0) + prior) / (weight.sum() + 1)
        moved = np.abs(shares - model.shares).max() + np.abs(votes_bad - model.votes_bad).max()
        model = VoteModel(shares, votes_bad)
        if moved < 1e-7:
            break
    return dict(zip(code.astype(int).tolist(), model.by_kind(votes)[:, 0].tolist()))


def verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its measures, ``base_failed``, ``p_good`` and ``kept``.

    A document stays if it passes the base rule and is more probably good than not.
    Texts are read twice: once for the votes of the corpus, once for the verdicts.
    """
    measured = measure(docs, [id_col], text_col)
    p_good = F.create_map(*(F.lit(x) for item in fit_votes(measured).items() for x in item)).cast("map<int,double>")
    return (
        measured.withColumn("base_failed", base_failed())
        .withColumn("p_good", p_good[pattern()])
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
    )


@F.arrow_udf(returnType=T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    parts = [_measure(part) for part in words.slices(texts)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts)], list(MEASURES))


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns.

    Only texts go to the Python workers, and only measures come back.
    """
    p_good = fit_votes(measure(docs.select(text_col), [], text_col))
    inner = {c: f"__{i}" for i, c in enumerate(docs.columns)}
    measured = docs.toDF(*inner.values()).withColumn("__measures", _measures(F.col(inner[text_col]).cast("string")))
    stays = ~base_failed() & pattern().isin([code for code, p in p_good.items() if p >= 0.5])
    kept = measured.select(*inner.values(), "__measures.*").where(stays)
    return kept.select(*(F.col(v).alias(k) for k, v in inner.items()))
