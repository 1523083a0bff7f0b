"""Grouping of spelling variants: words that differ by one character from a much more frequent word.

Of two such words, one half is the same in both.  So words are brought together by their halves, and each bucket is
searched through an index of its words: match one half exactly, then extend over the other half with one error.  For the
first half, the same search runs over the reversed words.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.tables import stored
from fundloom.llm.word_index import WordIndex

LETTERS = r"A-Za-zÀ-ÿ"
BUCKET_WORDS = 50_000
NEAR = "word string, n_near long, n long, form string"


def letter_runs(text: Column, min_length: int = 1) -> Column:
    """Maximal runs of at least ``min_length`` letters, A-Z in lower case; null for a null text."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))


def _in_buckets(vocabulary: DataFrame, buckets: int) -> DataFrame:
    """Each word once in every bucket where a near word may look for it; ``asked`` where it looks itself."""
    length = F.char_length("word")

    def bucket(backwards: bool, near_length: Column) -> Column:
        """Where near words of this length look: by their exact half, which ``word`` has too."""
        first = F.floor(near_length / 2).cast("int")
        half = F.substring("word", F.lit(1), first) if backwards else F.right("word", near_length - first)
        return (F.pmod(F.xxhash64(half), F.lit(buckets)) * 2 + int(backwards)).cast("long")

    def places(backwards: bool) -> Column:
        own, *others = (bucket(backwards, n) for n in (length, length - 1, length + 1))
        return F.transform(F.array_distinct(F.array(own, *others)), lambda b: F.struct(b.alias("bucket"), (b == own).alias("asked")))

    return vocabulary.select("word", "n", F.inline(F.concat(places(False), places(True))))


def _search(table: pa.Table) -> pa.Table:
    """For each word that looks in this bucket, how many near words it finds, and the most frequent of them."""
    backwards = table["bucket"][0].as_py() % 2 == 1
    table = table.sort_by("word")
    words, n, asked = table["word"].to_pylist(), table["n"].to_numpy(), np.flatnonzero(table["asked"].to_numpy())
    half = np.array([len(words[i]) // 2 for i in asked], np.int64)
    exact = half if backwards else np.array([len(words[i]) for i in asked], np.int64) - half
    word, near = WordIndex([w[::-1] for w in words] if backwards else words).near(asked, exact)
    if not backwards:  # pairs whose first half is the same as well are found there
        new = [not words[b].startswith(words[a][: len(words[a]) // 2]) for a, b in zip(word, near, strict=True)]
        word, near = word[new], near[new]
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    found = [words[i] for i in word[first]], np.diff(np.r_[first, len(word)]), n[near[first]], [words[i] for i in near[first]]
    kinds = pa.string(), pa.int64(), pa.int64(), pa.string()
    return pa.table([pa.array(c, k) for c, k in zip(found, kinds, strict=True)], names=["word", "n_near", "n", "form"])


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last; each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = stored(roots.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "roots")
        if roots.where(F.col("beyond").isNotNull()).isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_variants(words: DataFrame, *, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Find the usual form of each word of at least ``min_length`` characters that occurs ``min_count`` times in ``words``.

    ``words`` has a row with ``word`` for each occurrence; nulls count for nothing.  Two words are near if one inserted,
    deleted or replaced character makes them equal.  The form of a word is the most frequent near word, if it is at least
    ``ratio`` times as frequent; of equally frequent ones, the first in code-point order.

    Returns word, form (or null), root (the end of the chain of forms, or the word itself), n, n_near, form_n (or null).
    All words that share a half are searched by one task; there are as many as one language has words with equal halves.
    """
    counts = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counts.where(F.col("n") >= min_count), "vocabulary")
    buckets = vocabulary.count() // BUCKET_WORDS + 1
    found = _in_buckets(vocabulary, buckets).groupBy("bucket").applyInArrow(_search, NEAR)
    best = F.min(F.struct((-F.col("n")).alias("less"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)

    joined = vocabulary.join(near, "word", "left")
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(
        joined.select(
            "word",
            F.when(usual, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = last_forms(forms.where(F.col("form").isNotNull()))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
