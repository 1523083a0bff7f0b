"""Cross-entropy difference: how much better a target model predicts a document than a background model.

Both are bigram models over one vocabulary (Moore and Lewis 2010): all words of all documents.  They are matched: the
background counts, made from all documents, are scaled to the size of the target counts, and both are smoothed alike.
Documents are split in two halves, and each is scored by the models of the other half, so that no document explains
itself.

Every word and word pair is counted, whatever the input.  Blocks of documents send their distinct words and pairs, each
once with its count, to buckets of hashes, which add up the counts and tell each block those of the other half.  So no
worker holds a whole model, and a pair that very many documents have costs a few bytes for each block.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.tables import GAP_PATTERN, word_count
from fundloom.llm.text_blocks import arrow_table, mix

BLOCK_BYTES = 8_000_000  # text in a block, and text whose words and pairs share a bucket
CODE_BYTES = 6  # of each hash; with the bucket's number they tell the pairs of any input apart
SMOOTHING = 20.0
HALVES = 2

QUESTIONS = "block long, bucket long, codes binary, target binary, every binary"
ANSWERS = "block long, bucket long, target binary, every binary"
SCORES = "doc_id long, n_words long, target_loss double, background_loss double, difference double"


def pack(counts: np.ndarray, size: int = 8) -> bytes:
    """The low ``size`` bytes of whole numbers, all first bytes first, which compresses well."""
    return counts.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def unpack(packed: bytes, size: int = 8) -> np.ndarray:
    numbers = np.zeros((len(packed) // size, 8), np.uint8)
    numbers[:, :size] = np.frombuffer(packed, np.uint8).reshape(size, -1).T
    return numbers.view(np.uint64).ravel()


class CountedBlock:
    """The documents of a block, and its distinct words and pairs: ``codes`` in rising order.

    ``word`` and ``pair`` hold, for each word of the texts, the place in ``codes`` of the word and of the pair that it
    makes with the word before it; ``row`` its document, and ``first`` whether it begins one.
    """

    def __init__(self, table: pa.Table):
        targets = table.filter(table["wanted"])["doc_id"].drop_null().to_numpy()
        table = table.filter(pc.invert(table["wanted"]))
        self.doc_id = table["doc_id"]
        self.is_target = np.isin(self.doc_id.fill_null(0).to_numpy(), targets) & self.doc_id.is_valid().to_numpy()
        texts = [(t or "").lower().encode().split() for t in table["text"].to_pylist()]
        self.n_words = np.array([len(t) for t in texts], np.int64)
        self.row = np.repeat(np.arange(len(texts)), self.n_words)
        self.first = np.r_[True, self.row[1:] != self.row[:-1]][: len(self.row)]
        named = pa.array(chain.from_iterable(texts), pa.binary()).dictionary_encode()
        digests = b"".join([blake2b(w, digest_size=8).digest() for w in named.dictionary.to_pylist()])
        words, place = np.unique(np.frombuffer(digests, np.uint64), return_inverse=True)
        word = place[named.indices.to_numpy()]
        before = np.where(self.first, np.uint64(0), np.r_[np.uint64(0), words[word[:-1]]][: len(word)])
        pairs, pair = np.unique(mix(before * np.uint64(0x9E3779B97F4A7C15) + words[word]), return_inverse=True)
        codes = np.r_[words, pairs]
        order = np.argsort(codes, kind="stable")
        rank = np.empty(len(codes), np.int64)
        rank[order] = np.arange(len(codes))
        self.codes, self.word, self.pair = codes[order], rank[word], rank[len(words) + pair]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often the target documents, and all documents, have each of ``codes``."""
        places, target = np.r_[self.word, self.pair], np.tile(self.is_target[self.row], 2)
        return tuple(np.bincount(p, minlength=len(self.codes)) for p in (places[target], places))

    def by_bucket(self, buckets: int) -> list[tuple[int, slice]]:
        """The part of ``codes`` that each bucket gets, of those that get any: equal ranges of hashes."""
        half, n = np.uint64(32), np.uint64(buckets)  # the product's high bits, as 128-bit numbers are lacking
        low = (self.codes & np.uint64(0xFFFFFFFF)) * n >> half
        bucket = ((self.codes >> half) * n + low) >> half
        starts = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]))
        return [(int(bucket[a]), slice(a, b)) for a, b in zip(starts, [*starts[1:], len(bucket)], strict=True)]


def _add_up(questions: pa.Table) -> pa.Table:
    """For one bucket, tell each block how often the documents of the other half have each of its codes."""
    codes = [unpack(c, CODE_BYTES) for c in questions["codes"].to_pylist()]
    ends = np.cumsum([len(c) for c in codes])
    distinct, place = np.unique(np.concatenate(codes), return_inverse=True)
    half = questions["block"].to_numpy() % HALVES
    place = HALVES * place + np.repeat(half, [len(c) for c in codes])
    columns = {"block": questions["block"], "bucket": questions["bucket"]}
    for name in ("target", "every"):
        counts = np.concatenate([unpack(c) for c in questions[name].to_pylist()])
        total = np.bincount(place, weights=counts, minlength=HALVES * len(distinct))
        told = total[place ^ 1]
        columns[name] = pa.array([pack(told[e - len(c) : e]) for c, e in zip(codes, ends, strict=True)], pa.binary())
    return pa.table(columns)


def losses(block: CountedBlock, counts: np.ndarray, scale: float, total: float, vocabulary: int) -> np.ndarray:
    """Bits per word of each document: pair counts, backed by word counts, backed by equal chances."""
    counts = counts * scale
    single, pairs = counts[block.word], counts[block.pair]
    alone = (single + 1) / (total * scale + vocabulary + 1)
    history = np.maximum(np.where(block.first, 0, np.r_[0, single[:-1]][: len(single)]), pairs)
    bits = -np.log2((pairs + SMOOTHING * alone) / (history + SMOOTHING))
    return np.bincount(block.row, weights=bits, minlength=len(block.n_words)) / np.maximum(block.n_words, 1)


def score_domain(documents: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Score each whole text of ``documents`` (doc_id, text) against the documents in ``target_ids`` (doc_id).

    Returns doc_id, n_words, target_loss, background_loss (bits per word) and ``difference``, the first less the second:
    the lower, the closer to the target.  Texts without words and null texts have null losses.  Without any target
    document, the target model gives equal chances.  Repeated rows are counted and scored each time.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(HALVES))
    wanted = target_ids.select("doc_id").where("doc_id is not null").distinct()
    sizes = documents.select("doc_id", half.alias("half"), word_count(F.col("text")).alias("n"))
    sizes = sizes.join(wanted.withColumn("wanted", F.lit(True)), "doc_id", "left")
    sums = sizes.groupBy("half").agg(F.sum(F.when(F.col("wanted"), F.col("n")).otherwise(0)).alias("target"), F.sum("n").alias("every"))
    totals = {r.half: (r.target, r.every) for r in sums.collect()}
    words = documents.select(F.explode(F.split(F.lower("text"), GAP_PATTERN)).alias("word")).where("word != ''")
    vocabulary = words.select(F.xxhash64("word").alias("word")).distinct().count()

    buckets = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    # Wanted ids go to the block of their document; rows without an id are dealt by their text.
    dealt = F.pmod(F.xxhash64(F.lit(1), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(buckets))
    rows = documents.select("doc_id", "text", F.lit(False).alias("wanted"))
    rows = rows.union(wanted.select("doc_id", F.lit(None).cast("string"), F.lit(True)))
    blocks = rows.withColumn("block", dealt * HALVES + half).groupBy("block")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        block = CountedBlock(table)
        target, every = block.counts()
        parts = block.by_bucket(buckets)
        return arrow_table(QUESTIONS, [(key[0].as_py(), b, pack(block.codes[i], CODE_BYTES), pack(target[i]), pack(every[i])) for b, i in parts])

    def score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = CountedBlock(table)
        told = {r["bucket"]: r for r in answers.to_pylist()}
        target_words, all_words = totals.get(1 - key[0].as_py() % HALVES, (0, 0))
        found = []
        for name, total, scale in (("target", target_words, 1.0), ("every", all_words, target_words / all_words if target_words else 1.0)):
            counts = np.concatenate([np.zeros(0), *[unpack(told[b][name]) for b, _ in block.by_bucket(buckets)]])
            found.append(losses(block, counts, scale, total, vocabulary))
        none = block.n_words == 0
        columns = [pa.array(x, pa.float64(), mask=none) for x in (*found, found[0] - found[1])]
        return pa.table([block.doc_id, pa.array(block.n_words), *columns], [c.split()[0] for c in SCORES.split(", ")])

    answers = blocks.applyInArrow(ask, QUESTIONS).groupBy("bucket").applyInArrow(_add_up, ANSWERS)
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)
