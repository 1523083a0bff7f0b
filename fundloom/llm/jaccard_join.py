"""Near-duplicate groups by an exact Jaccard join on five-word shingles.

Documents and shingles form a sparse 0/1 matrix; its product with its transpose counts what two documents share.  Only
the part that can matter is computed.  Sizes bound it: two documents are alike only if the larger has at most 1.25 times
the shingles of the smaller, and if they share one of their rarest fifth.  So a document whose rarest fifth nobody else
has is done at once, which the first step finds for all documents through packed blocks.  Rows of the others are
multiplied over their rare columns, and pairs that pass are counted over all columns.

Equal shingle sets are one row.  In a large group of near copies, each row is first compared with the row that has the
most common shingles, which is likely the original; only rows that are still apart are paired with each other.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.components import connected_components
from fundloom.llm.tables import spread_join, stored, with_row_keys
from fundloom.llm.text_blocks import CODES, Block, arrow_table, bucket_count, by_bucket, in_blocks, mix, powers

WORDS = 5
PERCENT = 80  # least Jaccard similarity
GAPS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
FACTORS = CODES[:WORDS]

QUESTIONS = "block long, bucket long, codes binary"
ANSWERS = "block long, bucket long, documents binary"
SETS = "doc_id long, size long, key binary, commonness double, rare longs, codes binary"


class ShingledBlock(Block):
    """A block with the distinct shingles of each document: ``code`` in rising order within ``row``."""

    def __init__(self, table: pa.Table):
        super().__init__(table)
        n = len(self.data)
        word = ~GAPS[self.data]
        edge = np.zeros(n + 1, bool)
        edge[self.bounds] = True
        starts = np.flatnonzero(word & (edge[:-1] | ~np.r_[False, word[:-1]]))
        stops = np.flatnonzero(word & (edge[1:] | ~np.r_[word[1:], False])) + 1
        power, inverse = powers(1 << int(n).bit_length())
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(CODES[LOWER[self.data]] * power[:n], out=sums[1:])
        words = mix((sums[stops] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))

        row = np.searchsorted(self.bounds, starts, side="right") - 1
        code = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for i, factor in enumerate(FACTORS):
            code += words[i : i + len(code)] * factor
        whole = row[: len(code)] == row[WORDS - 1 :] if len(code) else np.zeros(0, bool)
        code, shingle_row = mix(code[whole]), row[: len(whole)][whole]
        n_words = np.bincount(row, minlength=len(self.owner))
        short = np.flatnonzero((n_words > 0) & (n_words < WORDS))
        first = np.searchsorted(row, short)
        sequences = [(words[f : f + n_words[r]] * FACTORS[: n_words[r]]).sum() + np.uint64(n_words[r]) for r, f in zip(short, first, strict=True)]
        code = np.r_[code, mix(np.array(sequences, np.uint64))]
        shingle_row = np.r_[shingle_row, short]

        order = np.lexsort((code, shingle_row))
        code, shingle_row = code[order], shingle_row[order]
        new = np.r_[True, (code[1:] != code[:-1]) | (shingle_row[1:] != shingle_row[:-1])][: len(code)]
        self.code, self.row = code[new], shingle_row[new]
        self.ends = np.searchsorted(self.row, np.arange(len(self.owner) + 1))


def _count_documents(questions: pa.Table) -> pa.Table:
    """For one bucket, tell each block how many documents have each of its shingles (65,535 standing for more)."""
    parts = questions["codes"].to_pylist()
    _, group, n = np.unique(np.frombuffer(b"".join(parts), np.uint32), return_inverse=True, return_counts=True)
    counts = np.minimum(n, 65_535).astype(np.uint16)[group]
    ends = np.cumsum([len(p) // 4 for p in parts])
    told = [counts[e - len(p) // 4 : e].tobytes() for p, e in zip(parts, ends, strict=True)]
    return pa.table({"block": questions["block"], "bucket": questions["bucket"], "documents": pa.array(told, pa.binary())})


def least_overlap(size: np.ndarray) -> np.ndarray:
    """Shingles that a set of ``size`` must share with any set that it is alike to."""
    return -(-PERCENT * size // 100)


def shingle_sets(documents: DataFrame) -> DataFrame:
    """One row per document: its number of shingles and, if others may be alike, its set, its key and rarest shingles."""
    texts = in_blocks(documents.select("doc_id", "text"))
    buckets = bucket_count(documents)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        block = ShingledBlock(table)
        rows = [(key[0].as_py(), b, block.code[i].astype(np.uint32).tobytes()) for b, i in by_bucket(block.code, buckets)]
        return arrow_table(QUESTIONS, rows)

    def choose(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = ShingledBlock(table)
        told = dict(zip(answers["bucket"].to_pylist(), answers["documents"].to_pylist(), strict=True))
        n_documents = np.zeros(len(block.code), np.uint16)
        for bucket, i in by_bucket(block.code, buckets):
            n_documents[i] = np.frombuffer(told[bucket], np.uint16)
        shared = np.r_[0, np.cumsum(n_documents > 1)]
        size = np.diff(block.ends)
        near = (size > 0) & (shared[block.ends[1:]] - shared[block.ends[:-1]] >= least_overlap(size))
        rows = []
        for i, doc_id in enumerate(block.table["doc_id"].to_pylist()):
            if not near[i]:
                rows.append((doc_id, int(size[i]), None, None, None, None))
                continue
            part = slice(block.ends[i], block.ends[i + 1])
            code, n = block.code[part], n_documents[part]
            rarest = np.lexsort((code, n))[: size[i] - least_overlap(size[i]) + 1]
            rare = code[rarest[n[rarest] > 1]].view(np.int64)
            packed = code.view(np.uint16).reshape(-1, 4)[:, :3].tobytes()
            digest = blake2b(code.tobytes(), digest_size=16).digest()
            rows.append((doc_id, int(size[i]), digest, float(np.log(n).mean()), rare, packed))
        return arrow_table(SETS, rows)

    blocks = texts.groupBy("_block")
    answers = blocks.applyInArrow(ask, QUESTIONS).groupBy("bucket").applyInArrow(_count_documents, ANSWERS)
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(choose, SETS.replace("longs", "array<long>"))


def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """Shingles in both of two packed sets."""

    def unpack(packed: bytes) -> np.ndarray:
        codes = np.zeros((len(packed) // 6, 4), np.uint16)
        codes[:, :3] = np.frombuffer(packed, np.uint16).reshape(-1, 3)
        return codes.view(np.uint64).ravel()

    return pd.Series([len(np.intersect1d(unpack(a), unpack(b), assume_unique=True)) for a, b in zip(left, right, strict=True)], dtype="int64")


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are alike."""
    side = lambda name: sets.select(F.col("key").alias(name), F.col("size").alias(f"size_{name}"), F.col("codes").alias(f"codes_{name}"))
    counted = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("both", F.pandas_udf(_overlap, "long")("codes_a", "codes_b"))
    either = F.col("size_a") + F.col("size_b") - F.col("both")
    return counted.where(100 * F.col("both") >= PERCENT * either).select("a", "b")


def link_sets(sets: DataFrame) -> DataFrame:
    """Components (node, component) of alike ``sets`` (key, size, commonness, rare, codes); lone ones are left out.

    With shingles in one order, rarest first, two sets that share n shingles have one in common among the first
    size - n + 1 of each.  How many they must share follows from both sizes, so only such places can join.
    """
    facts = ["key", "size", "place"]
    unshared = F.col("size") - F.ceil(PERCENT * F.col("size") / 100) + 1 - F.size("rare")  # rarer ones that no other set has
    rare = sets.select("key", "size", "commonness", unshared.alias("unshared"), F.posexplode("rare").alias("at", "code"))
    rare = stored(rare.withColumn("place", F.col("at") + F.col("unshared")).drop("at", "unshared"), "rare")
    must_share = F.ceil(PERCENT * (F.col("size") + F.col("other_size")) / (100 + PERCENT))
    can_match = (
        (F.col("key") != F.col("other"))
        & (F.col("place") <= F.col("size") - must_share)
        & (F.col("other_place") <= F.col("other_size") - must_share)
    )

    lead = F.max(F.struct("commonness", *facts)).alias("lead")
    led = rare.join(rare.groupBy("code").agg(lead), "code")
    led = led.select(*facts, F.col("lead.key").alias("other"), *[F.col(f"lead.{c}").alias(f"other_{c}") for c in facts[1:]])
    shared = led.where(can_match).groupBy("key", "other").count()
    closest = shared.groupBy("key").agg(F.max(F.struct("count", "other")).alias("best"))
    links = stored(_alike(closest.select(F.col("key").alias("a"), F.col("best.other").alias("b")), sets), "alike")
    components = connected_components(links)

    placed = rare.join(components, rare.key == components.node, "left")
    placed = placed.select("code", *facts, F.coalesce("component", "key").alias("component"))
    apart = placed.groupBy("code").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    placed = stored(placed.join(apart.select("code"), "code", "left_semi"), "apart")
    others = placed.select("code", *[F.col(c).alias("other" if c == "key" else f"other_{c}") for c in [*facts, "component"]])
    pairs = placed.join(others, "code").where((F.col("key") < F.col("other")) & (F.col("component") != F.col("other_component")) & can_match)
    pairs = pairs.select(F.col("key").alias("a"), F.col("other").alias("b")).distinct()
    more = stored(_alike(pairs, sets), "alike")
    return components if more.isEmpty() else connected_components(links.union(more))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and component_id for each row of ``documents`` (doc_id, text).

    Two documents are linked if their sets of lower-case five-word shingles have a Jaccard similarity of 0.8 or more.
    ``component_id`` is the smallest doc_id that links reach.  A text of one to four words is one shingle; a text without
    words, or null, has none and no links.  Repeated rows are linked like other equal texts.  A row without an id gets
    the smallest id of its group, which is null if it is alone.
    """
    found = stored(shingle_sets(documents), "sets")
    columns = [F.first(c).alias(c) for c in ("size", "commonness", "rare", "codes")]
    sets = stored(found.where(F.col("key").isNotNull()).groupBy("key").agg(*columns), "distinct-sets")
    components = link_sets(sets).withColumnRenamed("node", "key")
    alone = found.where(F.col("key").isNull()).select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    placed = spread_join(found.where(F.col("key").isNotNull()).select("doc_id", "size", "key"), components, "key", by="doc_id")
    placed = placed.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return alone.union(spread_join(placed, least, "component", by="doc_id").select(alone.columns))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with all their columns, one row of each group: that with the smallest doc_id, null being the last.

    Rows are told apart by themselves, not by their ids: different texts under one id all stay, and rows without an id
    are grouped like others.  Documents without words have no group and all stay.
    """
    rows = with_row_keys(documents, "rows")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    ranked = rows.select("_row", order.alias("rank")).join(groups, "_row")
    first = ranked.groupBy("component_id").agg(F.min("rank").alias("rank")).select("rank._row")
    return rows.join(first, "_row", "left_semi").select(documents.columns)
