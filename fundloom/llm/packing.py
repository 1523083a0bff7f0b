"""Best-fit packing of documents into sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096, 8192)
SHARD_PIECES = 20_000


def sequence_cost(length: int, overhead: float = 64.0, attention: float = 16_384.0) -> float:
    """Cost of training on one sequence: a fixed part, its tokens, and attention that grows with their square."""
    return overhead + length + length * length / attention


def fill_bins(sizes: np.ndarray, lengths: tuple[int, ...], preferred: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit by decreasing size, opening bins of ``preferred`` length or the least one that holds the piece.

    Returns each piece's bin and offset, and each bin's length after it is cut down to the least that holds its contents.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[tuple[int, int]] = []  # free space and number of each bin that is not full, sorted
    used: list[int] = []
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free, number = lengths[bisect_left(lengths, max(size, preferred))], len(used)
            used.append(0)
        bins[i], offsets[i] = number, used[number]
        used[number] += size
        if free > size:
            insort(room, (free - size, number))
    return bins, offsets, np.array(lengths)[np.searchsorted(lengths, used)]


def pack(sizes: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest of the fillings that each permitted length gives when bins open at it."""
    trials = [fill_bins(sizes, lengths, preferred) for preferred in lengths]
    return min(trials, key=lambda t: sum(sequence_cost(int(c)) * n for c, n in zip(*np.unique(t[2], return_counts=True), strict=True)))


def pack_documents(documents: DataFrame, *, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Lay documents (doc_id, size) into sequences, each of one of the permitted ``lengths``.

    Returns one row per piece: doc_id, piece, start (its first token in the document), n_tokens, sequence_id, position
    (its first token in the sequence) and sequence_length.  Documents longer than the longest sequence are cut into
    pieces of that length; the rest of each is packed like any other document.  One of size null or 0 takes no room:
    one row without a sequence.  Documents are packed in shards of about 20,000 pieces, picked by hash, so no task grows
    with the input; a row that is repeated is packed each time.
    """
    lengths = tuple(sorted(lengths))
    longest = lengths[-1]
    size = F.greatest(F.coalesce(F.col("size"), F.lit(0)).cast("long"), F.lit(0))
    whole = documents.select("doc_id", size.alias("size"))
    last = F.greatest(F.lit(0), F.ceil(F.col("size") / longest) - 1)
    pieces = whole.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    start = F.col("piece") * longest
    pieces = pieces.select("doc_id", "piece", start.alias("start"), F.least(F.lit(longest), F.col("size") - start).alias("n_tokens"))
    total = whole.agg(F.sum(last + 1)).first()[0] or 0
    shards = max(1, -(-total // SHARD_PIECES))
    spread = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    schema = "doc_id long, piece long, start long, n_tokens long, sequence_id string, position long, sequence_length long"

    def pack_shard(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_tokens", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        filled = group["n_tokens"].to_numpy() > 0
        bins, offsets, capacity = pack(group["n_tokens"].to_numpy()[filled], lengths)
        out = group.drop(columns="shard").assign(sequence_id=None, position=None, sequence_length=None)
        out = out.astype({"sequence_id": object, "position": "Int64", "sequence_length": "Int64"})
        out.loc[filled, "sequence_id"] = [f"{key[0]}-{b}" for b in bins]
        out.loc[filled, "position"] = offsets
        out.loc[filled, "sequence_length"] = capacity[bins] if len(bins) else []
        return out

    return spread.groupBy("shard").applyInPandas(pack_shard, schema)
