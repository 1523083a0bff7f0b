"""Removal of lines that many documents share, such as menus, notices and licences.

Lines travel as hashes with their document and position, range-partitioned by hash and sorted by document and position
within it.  A line's first occurrence in each document is then the one whose forerunner lies elsewhere, and counting
these needs no state.  What goes back to a document is a bitmap of the lines that it keeps, not their text.

Lines are compared by 64 bits: among a million million different lines, some tens may be taken for a shared one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SLICES = 4096  # the occurrences of one line are dealt to so many groups, as it may be a large share of all lines


def _lines(text: Column) -> Column:
    """Pieces between line feeds; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _document() -> Column:
    """What tells documents apart: the id and the text.  Rows that repeat both count as one document."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def keep_bitmaps(documents: DataFrame, *, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """Find the lines of ``documents`` (doc_id, text) that occur in at least ``min_documents`` of them.

    Lines are compared without blanks at their ends and with A-Z in lower case; blank ones are never shared.  Returns
    ``document`` (doc_id, text_hash) and ``keep``, an array of longs whose bit n says whether line n stays.  It ends with
    the last word that drops a line; all later lines stay, and documents that keep all their lines have no row.  With
    ``keep_first``, the occurrence in the first document, by id, stays.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    lines = (
        documents.select(_document().alias("document"), F.posexplode(_lines(lowered)).alias("place", "line"))
        .withColumn("line", F.btrim("line", F.lit(BLANKS)))
        .where(F.col("line") != "")
        .select(F.xxhash64("line").alias("line"), F.pmod(F.xxhash64("document"), F.lit(SLICES)).alias("slice"), "document", "place")
    )
    ranged = lines.repartitionByRange("line", "slice").sortWithinPartitions("line", "slice", "document", "place")

    before = F.lag("document").over(Window.partitionBy("line", "slice").orderBy("document", "place"))
    first = ranged.withColumn("first", ~before.eqNullSafe(F.col("document")))
    counts = first.groupBy("line", "slice").agg(
        F.count_if("first").alias("documents"), F.min(F.struct("document", "place")).alias("earliest")
    )
    line = Window.partitionBy("line")
    counts = counts.withColumns({"documents": F.sum("documents").over(line), "earliest": F.min("earliest").over(line)})
    shared = counts.where(F.col("documents") >= min_documents).select("line", "slice", "earliest")

    dropped = ranged.join(shared, ["line", "slice"])
    if keep_first:
        dropped = dropped.where(F.struct("document", "place") != F.col("earliest"))
    bit = F.expr("shiftleft(1L, place & 63)")
    words = dropped.groupBy("document", F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    words = words.groupBy("document").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))

    def with_gap(word: Column, i: Column) -> Column:
        """The word's bits after as many full words as lie between it and the one before."""
        last = F.when(i > 0, F.get("words", i - 1)["word"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), word["word"] - last - 1), F.array(F.bitwise_not(word["bits"])))

    return words.select("document", F.flatten(F.transform("words", with_gap)).alias("keep"))


def drop_shared_lines(documents: DataFrame, *, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """``documents`` without the lines that ``keep_bitmaps`` drops, and with ``n_lines`` (before) and ``n_dropped``.

    The other lines stay as they are, joined by line feeds.  A null or empty text is one empty line, and comes back empty.
    Documents that lose all lines stay, with an empty text.  Columns named n_lines or n_dropped are replaced.
    """
    bitmaps = keep_bitmaps(documents, min_documents=min_documents, keep_first=keep_first)
    rows = documents.select(_document().alias("document"), F.struct("*").alias("row")).join(bitmaps, "document", "left")
    lines = _lines(F.col("row.text"))

    def stays(line: Column, i: Column) -> Column:
        bits = F.get("keep", F.shiftright(i, 6))
        return bits.isNull() | (F.getbit(bits, i.bitwiseAND(63)) == 1)

    kept = F.when(F.col("keep").isNotNull(), F.filter(lines, stays))
    rows = rows.select("row", F.size(lines).cast("long").alias("n_lines"), kept.alias("kept"))
    text = F.coalesce(F.array_join("kept", "\n"), F.col("row.text"), F.lit(""))
    dropped = F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept"))
    others = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return rows.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in others],
        "n_lines",
        dropped.cast("long").alias("n_dropped"),
    )
