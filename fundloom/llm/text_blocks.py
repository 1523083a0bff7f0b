"""Blocks of documents as byte arrays, so that hashes of all their words or pieces are made at once.

Blocks find what they share through buckets of hashes.  Each block sends one packed array to each bucket and gets one
back, so a string that very many documents have costs a few bytes for each of them, and no documents are paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_IDS = 128
BUCKET_BYTES = 30_000_000
LAST = (1 << 63) - 1  # documents without an id come after all others
BASE = 0x5851F42D4C957F2D
CODES = np.random.default_rng(50).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def in_blocks(documents: DataFrame) -> DataFrame:
    """Add ``_block``, 128 consecutive ids, and make null texts empty."""
    block: Column = F.shiftright(F.coalesce("doc_id", F.lit(LAST)), 7)
    return documents.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_block", block)


def bucket_count(documents: DataFrame) -> int:
    """Buckets for the hashes of all texts, so many that each stays within a few million."""
    return (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64, and of its inverse."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)]) for b in (BASE, pow(BASE, -1, 1 << 64)))


def mix(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


class Block:
    """The documents of one block in a fixed order, their bytes joined."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        text = self.table["text"].cast(pa.large_binary()).combine_chunks()
        text = pa.concat_arrays(text.chunks) if isinstance(text, pa.ChunkedArray) else text
        self.bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = text.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[self.bounds[0] : self.bounds[-1]] if data else np.zeros(0, np.uint8)
        self.bounds = self.bounds - self.bounds[0]
        self.owner = self.table["doc_id"].fill_null(LAST).to_numpy()


def by_bucket(codes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that gets any of ``codes``, with the positions of these."""
    bucket = (codes >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(part):
            yield int(bucket[part[0]]), part


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Rows as a table; a schema names each column and its kind."""
    kinds = {"longs": pa.list_(pa.int64()), "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns, strict=True)})
