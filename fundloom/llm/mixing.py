"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.tables import stored, with_row_keys, word_count

SHARD_DOCUMENTS = 20_000


def apportion(shares: DataFrame, within: list[str], key: str, weight: str, seats: str) -> DataFrame:
    """Add ``quota``: whole seats by highest quotients weight / (2k + 1), equal quotients going to the smaller key.

    A member's seats differ from its exact share q by at most share * members / 2 + 1, so only the quotients in that
    range compete; those below it are certain.  The work is in proportion to the members, not to the seats.
    """
    every = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    share = F.col(weight) / F.sum(weight).over(every)
    members = F.count(F.lit(1)).over(every)
    ranged = (
        shares.where(F.col(weight) > 0)
        .withColumn("_exact", share * F.col(seats))
        .withColumn("_slack", F.ceil(share * members / 2) + 2)
        .withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_exact")) - F.col("_slack")))
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(every))
    )
    quotients = ranged.withColumn("_k", F.explode(F.sequence("_sure", F.floor("_exact") + F.col("_slack"))))
    best = every.orderBy(F.desc(F.col(weight) / (2 * F.col("_k") + 1)), F.asc(key), F.asc("_k"))
    won = quotients.withColumn("_won", (F.row_number().over(best) <= F.col("_open")).cast("long"))
    quotas = won.groupBy(*within, key).agg((F.first("_sure") + F.sum("_won")).alias("quota"))
    return shares.join(quotas, [*within, key], "left").fillna(0, ["quota"])


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float, max_repeats: int) -> DataFrame:
    """One row per source: its size and the words it should give.

    Sources by code point, null last, take ``weights`` in turn and share ``total_share`` of all words.  No target is
    above ``max_repeats`` times its source; the excess goes to the others by weight.  With sources sorted by limit over
    weight, the common level is the largest of (words left) / (weights left), so one pass settles all targets.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    level_order = Window.partitionBy(F.lit(0)).orderBy(F.col("_limit") / F.col("_weight"), "source_no")
    before, onward = level_order.rowsBetween(Window.unboundedPreceding, -1), level_order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    turn = F.array(*[F.lit(w) for w in weights])
    left = F.lit(total_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .withColumn("source_no", F.row_number().over(order))
        .withColumn("_weight", turn[(F.col("source_no") - 1) % len(weights)])
        .withColumn("_limit", F.col("source_size") * max_repeats)
        .withColumn("_level", left / F.sum("_weight").over(onward))
        .withColumn("target", F.least(F.col("_limit").cast("double"), F.max("_level").over(everything) * F.col("_weight")))
        .drop("_weight", "_limit", "_level")
    )


def mix_sources(
    documents: DataFrame,
    *,
    weights: tuple[int, ...] = (3, 1, 2),
    total_share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 16,
    seed: int = 17,
) -> DataFrame:
    """Decide how many words the mix takes from each document, repeats counted.

    Each source gets whole blocks of ``block_words`` by its target, and its shards of about 20,000 documents get theirs
    by size.  A shard lays its documents end to end in a seeded order and gives the first blocks of that line, starting
    over where the quota exceeds the shard.  Returns doc_id, size, source_size, target, taken; one row per input row.
    A null text has no words, a null source is a source, an empty table gives no rows.  Reruns agree; repeated rows
    count each for themselves.
    """
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, weights, total_share, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    sources = stored(apportion(targets.withColumn("blocks", blocks), [], "source_no", "target", "blocks"), "sources")

    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    shards = F.ceil(F.col("documents") / SHARD_DOCUMENTS)
    placed = (
        sizes.withColumnRenamed("source", "_source")
        .join(sources, F.col("_source").eqNullSafe(F.col("source")))
        .select("doc_id", "size", "source_no", "quota", place.alias("place"), F.pmod(F.xxhash64("doc_id"), shards).alias("shard"))
    )
    shard_sizes = placed.groupBy("source_no", "shard").agg(F.sum("size").alias("shard_size"), F.first("quota").alias("blocks"))
    quotas = apportion(shard_sizes, ["source_no"], "shard", "shard_size", "blocks")
    line = Window.partitionBy("source_no", "shard").orderBy("place", "doc_id", "size")
    start = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    give = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    rounds = F.when(F.col("shard_size") > 0, F.floor(give / F.col("shard_size"))).otherwise(0)
    rest = give - rounds * F.col("shard_size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return (
        placed.withColumn("start", start)
        .join(quotas.select("source_no", "shard", "shard_size", "quota").withColumnRenamed("quota", "shard_quota"), ["source_no", "shard"])
        .drop("quota")
        .withColumnRenamed("shard_quota", "quota")
        .join(sources.select("source_no", "source_size", "target"), "source_no")
        .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )


def draw_mix(documents: DataFrame) -> DataFrame:
    """``documents`` with all their columns, each as often as the mix takes it: not at all, once or twice.

    A document that the mix takes in part, at most one in a shard, is rounded.  Documents without words stay out.  Each
    row is drawn for itself, also if it has no id or shares it.
    """
    rows = with_row_keys(documents, "rows")
    taken = mix_sources(rows.withColumn("doc_id", F.col("_row")))
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return (
        rows.join(taken.select(F.col("doc_id").alias("_row"), times.alias("_times")), "_row")
        .withColumn("_time", F.explode(F.array_repeat(F.lit(1), F.col("_times"))))
        .select(documents.columns)
    )
