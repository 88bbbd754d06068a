"""Compressed texts, for exchanges that move whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def pack(docs: DataFrame) -> DataFrame:
    """``id`` and the compressed text, for exchanges that move whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            raw = [(x.as_py() or "").encode() for x in batch.column(1)]
            packed = [codec.compress(x, asbytes=True) for x in raw]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(packed, pa.binary()), pa.array(map(len, raw), pa.int64())], ["id", "packed", "size"]
            )

    return docs.mapInArrow(run, T.StructType([docs.schema["id"]]).add("packed", "binary").add("size", "long"))


def unpack(batch: pa.RecordBatch) -> Iterator[bytes]:
    codec = pa.Codec("zstd")
    for packed, size in zip(batch.column("packed"), batch.column("size").to_pylist()):
        yield codec.decompress(packed.as_buffer(), size, asbytes=True)
