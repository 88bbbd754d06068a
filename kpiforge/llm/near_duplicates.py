"""Near-duplicate documents by Jaccard similarity of their word shingles.

Documents with equal sets are one class.  The first of each class walks down
several independent trees: at every level it follows its minwise shingle, so two
sets stay together with a probability equal to their similarity.  First, the
documents of a node are held against a few leaders, which joins most of a large group
without comparing its members with each other.  Nodes that still hold several groups
branch until they are small, and there documents of different groups are compared all
with all by a sketch of their sets.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.llm import words
from kpiforge.llm.packed import pack, unpack
from kpiforge.session import run_dir

SHINGLE = 5
MIN_PERCENT = 80
TREES = 12
LEVELS = 3
SMALL_NODE = 64
BLOCK = 1024
HASHES = 512
#: Leaders of a first-level node: the smallest id, and others picked by hash.
LEADERS = 3
#: Nearly five standard errors of a sketch below the similarity that links.
POSSIBLE = 0.70
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 31, (HASHES, 2), np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(part: words.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a slice, repeats included, and where each text's begin; short texts have one."""
    hashes, text = part.hashes(lower=True), part.text_of_word()
    runs = words.window_hashes(hashes, size)
    whole = np.flatnonzero(text[: len(runs)] == text[size - 1 :]) if len(runs) else np.empty(0, np.int64)
    length = np.diff(part.first)
    short = np.flatnonzero((length > 0) & (length < size))
    owner = np.concatenate([text[whole], short])
    values = np.concatenate([runs[whole], words.range_hashes(hashes, part.first[short], part.first[short + 1])])
    order = np.argsort(owner, kind="stable")
    return values[order], np.searchsorted(owner[order], np.arange(len(part) + 1))


def _digits(low: np.ndarray) -> np.ndarray:
    """Two well mixed bits of every minimum."""
    return ((low ^ (low >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(30)).astype(np.uint8)


def _unpacked(sketches: pa.Array) -> np.ndarray:
    """The sketches of a column, a row of 64-bit words each."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(-1, HASHES // 32)


def _alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether sets may be similar enough by their sketches; a quarter of unequal minima have equal bits."""
    other = x ^ y
    differ = np.bitwise_count((other | other >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=1, dtype=np.int64)
    return differ <= 0.75 * HASHES * (1 - POSSIBLE)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document ``id``, ``n`` (set size), ``digest`` of the set, ``keys`` of its tree nodes and ``sketch``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch.column(1)):
                values, first = shingles(part, size)
                sets = [np.unique(values[a:b]) for a, b in zip(first, first[1:])]
                digest = [x.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(words.mix(x)).tobytes() if len(x) else b"" for x in sets]
                filled = np.flatnonzero(np.diff(first))
                low = np.zeros((len(part), TREES * LEVELS), np.uint32)
                sketch = np.zeros((len(part), HASHES // 4), np.uint8)
                if len(filled):
                    narrow = (values >> np.uint64(32)).astype(np.uint32)
                    for k, (factor, shift) in enumerate(_FACTORS):
                        least = np.minimum.reduceat(narrow * factor + shift, first[filled])
                        sketch[filled, k // 4] |= _digits(least) << np.uint8(k % 4 * 2)
                        if k < TREES * LEVELS:
                            low[filled, k] = least
                keys = np.empty((len(part), TREES, LEVELS), np.uint64)
                node = np.broadcast_to(np.arange(TREES, dtype=np.uint64), (len(part), TREES))
                for level in range(LEVELS):
                    node = words.mix(node + (low[:, level * TREES : (level + 1) * TREES].astype(np.uint64) << np.uint64(8)))
                    keys[:, :, level] = node
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * (TREES * LEVELS))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[part.row : part.row + len(part)],
                        pa.array(map(len, sets), pa.int64()),
                        pa.array(digest, pa.binary()),
                        pa.ListArray.from_arrays(ends, pa.array(keys.reshape(-1).view(np.int64))),
                        pa.array([x.tobytes() for x in sketch], pa.binary()),
                    ],
                    ["id", "n", "digest", "keys", "sketch"],
                )

    schema = T.StructType([docs.schema["id"]]).add("n", "long").add("digest", "binary")
    return docs.mapInArrow(run, schema.add("keys", T.ArrayType(T.LongType())).add("sketch", "binary"))


def _tree_keys(firsts: DataFrame) -> DataFrame:
    """``id`` and its node at every level, ``k0`` to the last, one row per tree."""
    levels = [F.get("keys", F.col("tree") * LEVELS + k).alias(f"k{k}") for k in range(LEVELS)]
    return firsts.select("id", "keys", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select("id", *levels)


def _led(rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """The rows of first-level nodes with several documents, and the pairs of their documents with their leaders."""
    lead = lambda turn: F.min(F.struct(F.xxhash64("id", F.lit(turn)), F.col("id").alias("lead"))).alias(f"l{turn}")
    nodes = rows.groupBy("k0").agg(F.min("id").alias("low"), F.max("id").alias("high"), *[lead(t) for t in range(1, LEADERS)])
    leads = F.array("low", *[f"l{t}.lead" for t in range(1, LEADERS)]).alias("leads")
    rows.join(nodes.where("low < high").select("k0", leads), "k0").write.parquet(path)
    shared = rows.sparkSession.read.parquet(path)
    met = shared.select("id", F.explode("leads").alias("lead")).where("id != lead")
    return shared.drop("leads"), met.select(F.least("id", "lead").alias("a"), F.greatest("id", "lead").alias("b")).distinct()


def _grouped(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with a ``group`` per id, the smallest id within two links; ids of one group are connected."""
    near = links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("near"))
    labels = near.join(near.select(F.col("id").alias("near"), F.col("near").alias("next")), "near", "left")
    return rows.join(labels, "id", "left").withColumn("group", F.coalesce("next", "near", "id")).drop("near", "next")


def _nodes(rows: DataFrame, path: str) -> DataFrame:
    """``node``, ``id`` and ``group`` of the documents to compare all with all.

    A node that holds several groups is taken once it is small, and its branches are
    not.  Nodes that stay large to the last level are dealt out as pairs of blocks, so
    all their pairs still meet, in tasks of bounded size.
    """
    above = lambda k: F.col(f"k{k - 1}") if k else F.lit(None).cast("long")
    places = [F.struct(F.lit(k).alias("level"), F.col(f"k{k}").alias("node"), above(k).alias("parent")) for k in range(LEVELS)]
    inside = rows.select("id", "group", F.inline(F.array(*places)))
    sizes = inside.groupBy("node", "level", "parent").agg(F.count("*").alias("count"), F.min("group").alias("low"), F.max("group").alias("high"))
    sizes.where("low < high").write.parquet(path)
    sizes = rows.sparkSession.read.parquet(path)
    large = sizes.where(F.col("count") > SMALL_NODE).select(F.col("node").alias("parent"))
    branches = sizes.where("level = 0").unionByName(sizes.join(large, "parent", "left_semi"))
    taken = branches.where((F.col("count") <= SMALL_NODE) | (F.col("level") == LEVELS - 1)).select("node", "count")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks)
    dealt = inside.join(taken, "node").select("id", "group", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return dealt.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "id", "group")


def _similar(sizes: np.ndarray, sketches: np.ndarray, groups: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of one node, in different groups, that may be similar enough, as positions."""
    for i in range(1, len(sizes)):
        fits = np.minimum(sizes[:i], sizes[i]) * 100 >= MIN_PERCENT * np.maximum(sizes[:i], sizes[i])
        near = np.flatnonzero(fits & (groups[:i] != groups[i]))
        for j in near[_alike(sketches[near], sketches[i])].tolist() if len(near) else ():
            yield j, i


def _candidates(members: DataFrame) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of similar documents from rows (node, id, group, n, sketch)."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            node = held.column("node").to_numpy()
            last = int(np.argmax(node == node[-1])) if len(node) else 0
            yield held[:last]
            held = held[last:]
        if held is not None:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in nodes(batches):
            if not len(batch):
                continue
            node, sizes = batch.column("node").to_numpy(), batch.column("n").to_numpy()
            sketches = _unpacked(batch.column("sketch"))
            groups = batch.column("group").dictionary_encode().indices.to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(np.diff(node)) + 1, [len(node)]]).tolist()
            pairs = [(x + i, x + j) for x, y in zip(edges, edges[1:]) if y - x > 1 for i, j in _similar(sizes[x:y], sketches[x:y], groups[x:y])]
            ids = batch.column("id")
            a, b = (pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([ids.take(a), ids.take(b)], ["a", "b"])

    kind = members.schema["id"].dataType
    sorted_nodes = members.repartition("node").sortWithinPartitions("node", "id")
    return sorted_nodes.mapInArrow(run, T.StructType().add("a", kind).add("b", kind)).distinct()


def _possible(pairs: DataFrame, firsts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that may be similar enough by their sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = _alike(_unpacked(batch.column("sa")), _unpacked(batch.column("sb")))
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    side = lambda k: firsts.select(F.col("id").alias(k), F.col("sketch").alias(f"s{k}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, pairs.schema)


def _sets(texts: Iterator[bytes], size: int) -> Iterator[np.ndarray]:
    """The shingle set of every text, computed for about a megabyte of them at a time."""

    def ready(held: list[bytes]) -> Iterator[np.ndarray]:
        for part in words.slices(pa.array(held, pa.large_binary()).view(pa.large_string())):
            values, first = shingles(part, size)
            yield from (np.unique(values[a:b]) for a, b in zip(first, first[1:]))

    held, length = [], 0
    for text in texts:
        held.append(text)
        length += len(text)
        if length >= words.SLICE_BYTES:
            yield from ready(held)
            held, length = [], 0
    yield from ready(held)


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The pairs whose full sets are similar enough; ``texts`` are packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [pa.RecordBatch.from_arrays([batch.column(f"p{k}"), batch.column(f"s{k}")], ["packed", "size"]) for k in "ab"]
            keep = []
            for x, y in zip(*(_sets(unpack(side), size) for side in sides)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= MIN_PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(k: str) -> DataFrame:
        # Texts outside the pairs would be shuffled for nothing.
        named = texts.select(F.col("id").alias(k), F.col("packed").alias(f"p{k}"), F.col("size").alias(f"s{k}"))
        return named.join(pairs.select(k).distinct(), k, "left_semi")

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, pairs.schema)


def components(links: DataFrame, out: str) -> DataFrame:
    """``id`` and ``component``, the smallest id that links lead to, for every id in a link.

    Every step takes the smallest label around and then that label's own label, so
    the number of steps grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).write.parquet(f"{out}/links")
    both = spark.read.parquet(f"{out}/links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")).withColumn("changed", F.lit(True))
    step = 0
    while True:
        labels.write.parquet(f"{out}/labels{step}")
        labels = spark.read.parquet(f"{out}/labels{step}")
        if labels.where("changed").isEmpty():
            return labels.drop("changed")
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("c"))
        jump = labels.select(F.col("id").alias("c"), F.col("component").alias("next"))
        lowest = F.least("c", "next")
        labels = lower.join(jump, "c").select("id", lowest.alias("component"), (lowest < F.col("component")).alias("changed"))
        step += 1


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``n_shingles`` (set size), ``component_id`` and ``kept``.

    The component is the smallest id that links lead to; the document with that id is
    kept.  Words are compared with A-Z as a-z.  A text of fewer words than a shingle
    has one, all its words; null and empty texts have none and are linked with
    nothing.  Rows with equal ids are one document.  A row without an id is linked to
    equal sets only.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    out = run_dir(spark, "near_duplicates")
    _sketches(named, shingle).write.parquet(f"{out}/sketches")
    sketches = spark.read.parquet(f"{out}/sketches")
    pack(named).write.parquet(f"{out}/texts")
    texts = spark.read.parquet(f"{out}/texts")
    first = sketches.where("n > 0").groupBy("n", "digest").agg(F.min("id").alias("first"))
    one = sketches.where("n > 0").join(first.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    one.where(F.col("id").isNotNull()).write.parquet(f"{out}/firsts")
    one = spark.read.parquet(f"{out}/firsts")

    def confirmed(pairs: DataFrame, name: str) -> str:
        """Where the similar ones of some pairs are written."""
        pairs.write.parquet(f"{out}/{name}/pairs")
        _confirmed(spark.read.parquet(f"{out}/{name}/pairs"), texts, shingle).write.parquet(f"{out}/{name}/links")
        return f"{out}/{name}/links"

    rows, pairs = _led(_tree_keys(one), f"{out}/shared")
    led = confirmed(_possible(pairs, one), "leaders")
    members = _nodes(_grouped(rows, spark.read.parquet(led)), f"{out}/sizes").join(one.select("id", "n", "sketch"), "id")
    rest = confirmed(_candidates(members), "nodes")
    labels = components(spark.read.parquet(led, rest), out).withColumnRenamed("id", "first")
    lead = F.coalesce("component", "first", "id")
    return (
        sketches.select("id", "n", "digest")
        .join(first, ["n", "digest"], "left")
        .join(labels, "first", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            lead.alias("component_id"),
            lead.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that a linked document with a smaller id stands for."""
    gone = near_duplicates(docs, shingle, id_col, text_col).where("not kept").select(F.col(id_col).alias("__gone")).distinct()
    return docs.join(gone, docs[id_col].eqNullSafe(gone["__gone"]), "left_anti")
