"""Secrets in texts, told apart by how many owners and repositories share them.

Three patterns find assignments, access keys and hexadecimal keys.  Long mixed
tokens beside them are only candidates: a token copied between many owners is an
example or a public identifier, while one that a single owner holds looks live.
The hashes of all candidates are counted over the whole corpus to tell which.
Copies of a text count once, and so do the forks of a repository: they show that
the text was copied, not that its token is in common use.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.session import checkpoint

#: In this order among findings that start together.
KINDS = ("assign", "access", "hex", "token")
#: The keyword, its separators and the value; letters in either case, ASCII only.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
MIN_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_FINDINGS = T.ArrayType(
    T.StructType().add("start", "integer").add("kind", "integer").add("end", "integer").add("value", "binary")
)


def _mixed(value: str) -> bool:
    """Digits, capitals and small letters together, as generated tokens have them and words don't."""
    return bool(re.search("[0-9]", value) and re.search("[A-Z]", value) and re.search("[a-z]", value))


def find(text: str) -> list[tuple[int, int, int, str]]:
    """All findings as (start, kind, end, value), in code points, sorted."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = [(a, b) for a, _, b, _ in found]
    found += [
        (m.start(), 3, m.end(), m[0])
        for m in TOKEN.finditer(text)
        if _mixed(m[0]) and not any(a < m.end() and m.start() < b for a, b in taken)
    ]
    return sorted(found)


def scan(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep``, ``copy_of`` and ``findings`` of every whole text, values as SHA-256 digests; a null text has none.

    ``copy_of`` is a digest that texts share if they only differ in white space; texts without findings have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, copies = [], []
            for text in batch.column(len(keep)).to_pylist():
                found = find(text or "")
                rows.append([{"start": a, "kind": k, "end": b, "value": hashlib.sha256(v.encode()).digest()} for a, k, b, v in found])
                copies.append(hashlib.sha256(" ".join(text.split()).encode()).digest() if found else None)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.binary())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(copies, pa.binary()), pa.array(rows, kind)], [*keep, "copy_of", "findings"])

    source = docs.select(*keep, F.col(text_col).cast("string").alias("__text"))
    return source.mapInArrow(run, source.drop("__text").schema.add("copy_of", "binary").add("findings", _FINDINGS))


def ownership(scanned: DataFrame, owner_col: str, repo_col: str) -> DataFrame:
    """Per distinct value, how many owners and repositories hold it in different texts.

    All copies of a text count for the first owner and repository that hold it.  A
    repository has one name in all its forks.  A null owner counts as one, and so does
    the null repository of each owner.

    Repeats are removed before anything is grouped by value, so a value that
    stands in a third of all texts arrives as one row per owner and repository.
    """
    held = (
        scanned.select(F.explode("findings.value").alias("value"), "copy_of", F.struct(F.col(owner_col).alias("owner"), F.col(repo_col).alias("repo")).alias("holder"))
        .groupBy("value", "copy_of").agg(F.min("holder").alias("holder"))
    )
    repo = F.struct("holder.repo", F.when(F.col("holder.repo").isNull(), F.col("holder.owner")).alias("owner"))
    return held.groupBy("value").agg(
        F.count_distinct(F.struct("holder.owner")).alias("n_owners"), F.count_distinct(repo).alias("n_repos")
    )


def secrets(
    docs: DataFrame, owner_col: str, repo_col: str, id_col: str = "doc_id", text_col: str = "text", max_owners: int = 1
) -> DataFrame:
    """Per document its findings with their ownership, sorted by start and kind.

    ``findings`` is an array of (start, kind, end, n_owners, n_repos, live): positions
    in code points with an exclusive end, ``kind`` an index into ``KINDS``, and ``live``
    where at most ``max_owners`` owners hold the value in different texts, or as many
    repositories, whoever has forks of them.  Pattern findings stay whatever
    their ownership; candidate tokens stay only if live.  Documents without findings
    have an empty array.  Rows that repeat an id share the findings of all of them.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(owner_col).alias("owner"), F.col(repo_col).alias("repo"), F.col(text_col).alias("text"))
    scanned = checkpoint(scan(named, ["id", "owner", "repo"]))
    spans = scanned.select("id", F.inline("findings")).distinct()
    known = (
        spans.join(ownership(scanned, "owner", "repo"), "value")
        .withColumn("live", F.least("n_owners", "n_repos") <= max_owners)
        .where((F.col("kind") < KINDS.index("token")) | F.col("live"))
    )
    findings = F.sort_array(F.collect_list(F.struct("start", "kind", "end", "n_owners", "n_repos", "live")))
    per_doc = known.groupBy("id").agg(findings.alias("findings"))
    ids = scanned.select("id")
    return (
        ids.join(per_doc.withColumnRenamed("id", "other"), F.col("id").eqNullSafe(F.col("other")), "left")
        .select(F.col("id").alias(id_col), F.coalesce("findings", F.array().cast(per_doc.schema["findings"].dataType)).alias("findings"))
    )


def report(docs: DataFrame) -> DataFrame:
    """Per document: counts by pattern, a digest of the pattern findings, all findings as text, and the live ones.

    Each document is taken as a repository of its source.
    """
    kinds = F.array(*map(F.lit, KINDS))

    def spans(findings):
        return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", F.get(kinds, x.kind), x.start, x.end)), ",")

    def count(test):
        return F.size(F.filter("findings", test)).cast("long")

    return secrets(docs, "source", "doc_id").select(
        "doc_id",
        count(lambda x: x.kind == 0).alias("n_assign"),
        count(lambda x: x.kind == 1).alias("n_access"),
        count(lambda x: x.kind == 2).alias("n_hex"),
        F.sha2(spans(F.filter("findings", lambda x: x.kind < 3)), 256).alias("base_sha256"),
        spans(F.col("findings")).alias("spans"),
        count(lambda x: x.live).alias("n_live"),
    )
