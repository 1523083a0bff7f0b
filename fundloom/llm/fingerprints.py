"""Document fingerprints by consistent weighted sampling.

Each weighted term draws a gamma-based sample (Ioffe 2010) from hashes of the term alone, so equal terms with equal
weights draw the same in every document.  Terms are dealt to 128 bins by hash, and each bin keeps its smallest draw.  One
draw per term, rather than one per term and bin, keeps the work linear.

A word that occurs n times is n terms of weight one: its first occurrence, its second and so on.  The generalised Jaccard
similarity of two word counts is the share of terms that both have, and so is the chance that two documents agree in a
bin that either fills.  Heavier terms would not do, as a bin with a single term counts the same whatever its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.tables import GAP_PATTERN

BINS = 128
PARTITION_BYTES = 8_000_000
BLOCK_BITS = 6  # blocks of 64 ids, in groups of 4096 blocks
GROUP_BITS = 12


def _uniform(bits: Column, shift: int) -> Column:
    """A number strictly between 0 and 1 from 31 of the 64 bits."""
    return (F.shiftright(bits, shift).bitwiseAND(F.lit(0x7FFFFFFF)) + 0.5) / float(1 << 31)


def smallest_draws(terms: DataFrame, keys: list[str]) -> DataFrame:
    """From rows of ``keys``, ``term`` (long) and ``weight``, the kept draw of every bin that has a term.

    Column ``mark`` holds the bin number and 16 bits that stand for the drawn term and its level.
    """
    drawn = (
        terms.withColumn("a", F.xxhash64("term", F.lit(1)))
        .withColumn("b", F.xxhash64("term", F.lit(2)))
        .withColumn("r", -F.ln(_uniform(F.col("a"), 0) * _uniform(F.col("a"), 32)))
        .withColumn("c", -F.ln(_uniform(F.col("b"), 0) * _uniform(F.col("b"), 32)))
        .withColumn("beta", _uniform(F.xxhash64("term", F.lit(3)), 0))
        .withColumn("level", F.floor(F.ln("weight") / F.col("r") + F.col("beta")))
        .withColumn("log_a", F.ln("c") - F.col("r") * (F.col("level") - F.col("beta") + 1))
    )
    # log_a lies between -96 and 4; as the high bits of a long it makes min() an argmin that carries its sample.
    rank = F.floor((F.col("log_a") + 96) * (1 << 24)).cast("long")
    sample = F.xxhash64("term", "level").bitwiseAND(F.lit(0xFFFF))
    slot = F.pmod(F.xxhash64("term", F.lit(4)), F.lit(BINS)).cast("int")
    packed = drawn.select(*keys, slot.alias("bin"), (F.shiftleft(rank, 16) + sample).alias("draw"))
    kept = packed.groupBy(*keys, "bin").agg(F.min("draw").alias("draw"))
    return kept.select(*keys, (F.shiftleft("bin", 16) + F.col("draw").bitwiseAND(F.lit(0xFFFF)).cast("int")).alias("mark"))


def fingerprint_texts(texts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys`` with a fingerprint, a sorted array of marks, in place of each text column.

    Rows must differ in ``keys``.  Rows whose texts have no word at all are left out; a text without words beside one
    with words has an empty fingerprint.  If ``texts`` is partitioned by a key, nothing is shuffled.
    """
    versions = F.array(*[F.struct(F.lit(i).alias("version"), F.col(c).alias("text")) for i, c in enumerate(columns)])
    words = (
        texts.select(*keys, F.inline(versions))
        .select(*keys, "version", F.explode(F.split("text", GAP_PATTERN)).alias("word"))
        .where(F.col("word") != "")
    )
    terms = words.groupBy(*keys, "version", F.xxhash64("word").alias("term")).agg(F.count(F.lit(1)).alias("weight"))
    place = F.explode(F.sequence(F.lit(1).cast("long"), F.col("weight")))
    terms = terms.withColumn("place", place).select(
        *keys, "version", F.when(F.col("place") == 1, F.col("term")).otherwise(F.xxhash64("term", "place")).alias("term"), F.lit(1).alias("weight")
    )
    marks = smallest_draws(terms, [*keys, "version"])
    return marks.groupBy(*keys).agg(
        *[F.sort_array(F.collect_list(F.when(F.col("version") == i, F.col("mark")))).alias(c) for i, c in enumerate(columns)]
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of bins in which two fingerprints agree, of those that either fills; 1 for two empty ones."""
    bins_a, bins_b = (F.transform(marks, lambda m: F.shiftright(m, 16)) for marks in (a, b))
    either = F.size(F.array_union(bins_a, bins_b))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(marks: Column) -> Column:
    """A fingerprint as hexadecimal text, six digits per mark."""
    return F.array_join(F.transform(marks, lambda m: F.lpad(F.hex(m), 6, "0")), "")


def with_next(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: ``column`` of the next row in the order of falling ``doc_id`` (after the last, the first).

    ``rows`` has block (doc_id in steps of 64), doc_id and place, which orders repeated ids.  Only a block's last row
    looks outside it, to the first row of the next lower block.
    """
    order = Window.partitionBy("block").orderBy(F.desc("doc_id"), "place")
    lined = rows.withColumn("_next", F.lead(F.struct(column)).over(order)).withColumn("_at", F.row_number().over(order))

    blocks = rows.select("block", F.shiftright("block", GROUP_BITS).alias("group")).distinct()
    tops = blocks.groupBy("group").agg(F.max("block").alias("top"))
    falling = Window.partitionBy(F.lit(0)).orderBy(F.desc("group"))
    tops = tops.select("group", F.coalesce(F.lead("top").over(falling), F.max("top").over(Window.partitionBy(F.lit(0)))).alias("below"))
    inside = Window.partitionBy("group").orderBy(F.desc("block"))
    lower = blocks.withColumn("lower", F.lead("block").over(inside)).join(tops, "group")
    lower = lower.select(F.col("block").alias("_to"), F.coalesce("lower", "below").alias("_from"))

    first = lined.where(F.col("_at") == 1).select(F.col("block").alias("_from"), F.struct(column).alias("_first"))
    donors = first.join(lower, "_from").select("_to", "_first")
    lined = lined.join(donors, (F.col("block") == F.col("_to")) & F.col("_next").isNull(), "left")
    return lined.withColumn(name, F.coalesce("_next", "_first")[column]).drop("_next", "_at", "_to", "_first")


def compare_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each text and an edit of it, and measure how alike they are.

    The edit replaces the last third of a text by as much of the start of the next document, by falling doc_id.
    Returns doc_id, n_chars, edited_sha256, both fingerprints, near_edited and near_next (the likeness to the next
    document).  A null text is empty.  Rows that repeat a doc_id follow each other by text.  A single document is its
    own next one; an empty table gives no rows.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("block", F.shiftright(F.coalesce("doc_id", F.lit(-1).cast("long")), BLOCK_BITS)).withColumn("place", F.xxhash64("text"))
    # Partitions of a few megabytes, as the words of a partition are counted in memory.
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lined = with_next(texts.repartition(size // PARTITION_BYTES + 1, "block"), "text", "next_text")
    numbered = Window.partitionBy("block").orderBy(F.desc("doc_id"), "place")
    n_chars = F.char_length("text")
    cut = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - cut), F.substring("next_text", F.lit(1), cut))
    lined = lined.withColumn("row", F.row_number().over(numbered)).withColumn("edited", edited)

    names = {"text": "marks", "edited": "edited_marks", "next_text": "next_marks"}
    marks = fingerprint_texts(lined, ["block", "row"], list(names)).withColumnsRenamed(names)
    facts = lined.select(
        "block", "row", "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )
    empty = F.array().cast("array<int>")
    found = facts.join(marks, ["block", "row"], "left").withColumns({c: F.coalesce(c, empty) for c in names.values()})
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("marks")).alias("fingerprint"),
        as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )
