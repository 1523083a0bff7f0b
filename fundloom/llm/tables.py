"""Shared pieces of the corpus operators: reading tables, counting words, storing intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundloom.session import checkpoint_root

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path of its own below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    What several later steps read is computed once, and losing an executor costs no more than a reread.
    """
    path = new_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame, label: str) -> DataFrame:
    """Store ``df`` with ``_row``, a number of each row's own: ids may be missing or stand for several texts."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), label)


def fixed_sample(rows: DataFrame, hashed: list[str], n: int, *, by: str | None = None) -> DataFrame:
    """A pseudo-random choice of ``n`` of ``rows``, or of each value of their column ``by``: those with the least hashes.

    The same rows give the same choice.  Only about twice as many rows as are wanted are ranked, however many there are.
    """
    group = F.lit(0) if by is None else F.col(by)
    sizes = rows.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_size"))  # one narrow row for each value
    keyed = rows.withColumns({"_group": group, "_code": F.xxhash64(*hashed)}).join(F.broadcast(sizes), "_group")
    near = keyed.where(F.col("_code") / float(1 << 64) + 0.5 <= 2 * n / F.col("_size"))
    order = Window.partitionBy("_group").orderBy("_code", *hashed)
    return near.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= n).drop("_group", "_code", "_size", "_place")


def spread_join(rows: DataFrame, facts: DataFrame, key: str, *, by: str, tasks: int = 16) -> DataFrame:
    """Left join of ``rows`` with ``facts``, which has one narrow row for each ``key``.

    The rows of one key are dealt to several tasks by their column ``by``, as one key may hold a large share of them.
    """
    dealt = rows.withColumn("_task", F.pmod(F.xxhash64(by), F.lit(tasks)))
    copies = facts.withColumn("_task", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long"))))
    return dealt.join(copies, [key, "_task"], "left").drop("_task")
