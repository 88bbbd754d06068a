"""Byte-pair encoding of texts and back, reusing the encoding of passages that texts share.

Texts are cut where a rolling hash of the last bytes hits a pattern, so equal
passages give equal chunks wherever they stand.  A chunk is encoded once per
worker and looked up after that.  A cut may fall inside a word, so only the part
between a chunk's first and last sure token boundary is taken over; the text
around each join, up to those boundaries, is encoded again.  The ids are those
of encoding each whole text.

A sure boundary is a single space between two other characters: the vocabulary's
pre-tokenizer always starts a token there, whatever surrounds it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.llm import words

#: How byte-level vocabularies split text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
HASHED_BYTES = 16
CHUNK_BITS = 11  # a cut about every 2 KB
MAX_CHUNK_BYTES = 48 << 20
_SURE = re.compile(r"(?<=\S) (?=\S)")


def _token_bytes(token: str) -> bytes:
    """A byte-level vocabulary writes printable Latin-1 bytes as themselves and the others from U+0100 on."""
    return bytes(_byte_letters()[c] for c in token)


@lru_cache(1)
def _byte_letters() -> dict[str, int]:
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes and decodes by a byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE vocabulary")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {_token_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._model = tiktoken.Encoding("bpe", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)
        self._chunks: dict[bytes, tuple[str, bytes, str] | None] = {}
        self._chunk_bytes = 0

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian int32."""
        return self._model.encode_to_numpy(text, allowed_special="all").astype("<i4").tobytes()

    def encode_chunks(self, chunks: list[bytes]) -> bytes:
        """The ids of the text that the chunks make up, reusing what earlier texts had in common."""
        out, open_text = [], ""
        for chunk in chunks:
            found = self._chunk(chunk)
            if found is None:
                open_text += chunk.decode()
                continue
            head, ids, tail = found
            out += (self.encode(open_text + head), ids)
            open_text = tail
        return b"".join(out) + self.encode(open_text)

    def _chunk(self, chunk: bytes) -> tuple[str, bytes, str] | None:
        """The text before the first sure boundary, the ids up to the last one, and the text from there."""
        if chunk not in self._chunks:
            if self._chunk_bytes > MAX_CHUNK_BYTES:
                self._chunks.clear()
                self._chunk_bytes = 0
            text = chunk.decode()
            first = _SURE.search(text)
            last = text.rfind(" ", 0, len(text) - 1)
            while first and last > first.start() and (text[last - 1].isspace() or text[last + 1].isspace()):
                last = text.rfind(" ", 0, last)
            self._chunks[chunk] = (
                (text[: first.start()], self.encode(text[first.start() : last]), text[last:])
                if first and last > first.start()
                else None
            )
            self._chunk_bytes += 3 * len(chunk)
        return self._chunks[chunk]

    def decode(self, ids: np.ndarray) -> str:
        return self._model.decode(ids.tolist())


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, so its memory of chunks serves all tasks."""
    return Encoder(path)


def cuts(part: words.Texts) -> np.ndarray:
    """Where chunks start: text starts, and characters after which the rolling hash hits, in order."""
    data = part.data
    if len(data) <= HASHED_BYTES:
        return part.bounds[:-1]
    at = np.arange(HASHED_BYTES, len(data))
    hashes = words.span_hashes(data, at - HASHED_BYTES, at)
    hits = at[(hashes >> np.uint64(64 - CHUNK_BITS) == 0) & (data[HASHED_BYTES:] & 0xC0 != 0x80)]
    return np.union1d(hits, part.bounds[:-1])


def _encoded(part: words.Texts, coder: Encoder) -> Iterator[bytes]:
    starts = cuts(part)
    raw = part.data.tobytes()
    first = np.searchsorted(starts, part.bounds)
    for i in range(len(part)):
        if part.bounds[i] == part.bounds[i + 1]:
            yield b""
            continue
        at = [*starts[first[i] : first[i + 1]].tolist(), int(part.bounds[i + 1])]
        yield coder.encode_chunks([raw[a:b] for a, b in zip(at, at[1:])])


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text: columns ``id_col`` and ``ids`` (array<int>).

    Strings of special tokens become those tokens; nothing is added.  A null or
    empty text has no ids.  Every row gives one row, repeated ones included; other
    columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for batch in batches:
            for part in words.slices(batch.column(1)):
                ids = list(_encoded(part, coder))
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.row : part.row + len(part)], lists], [id_col, "ids"])

    kept = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return kept.mapInArrow(run, T.StructType([kept.schema[0], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids, special tokens included, in the new column ``text_col``; null for null ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_col))
            texts = [coder.decode(x.values.to_numpy()) if x.is_valid else None for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField(text_col, T.StringType())]))


def digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document, its number of ids and SHA-256 digests of its ids and of the text decoded from them."""
    coded = decode(encode(docs, tokenizer), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
