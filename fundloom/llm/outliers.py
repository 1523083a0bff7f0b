"""Quality rule: robust multivariate outliers among the documents of a language and source.

A group's centre and spread come from the minimum covariance determinant: the three quarters of its documents whose
statistics have the least spread.  They are found by concentration steps (Rousseeuw and Van Driessen 1999): rank all
documents by their distance to the present estimate, estimate again from the nearest, repeat.  A step adds up all
documents by steps of distance, a few hundred per group, so neither a task nor the driver holds a group's rows.

Every group has a fit of its own.  The fewer documents it has, the more it is drawn to that of its language, and this to
that of all documents, so that no number of documents changes the judgement at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.statistics import text_statistics
from fundloom.llm.tables import stored

CORE_SHARE = 0.75
# A covariance of the nearest three quarters of normal data in five dimensions is too small by this factor.
CONSISTENCY = 1.41
STEPS = 5
STEADY_ROWS = 50  # a fit from so many documents, ten for each dimension, weighs as much as the one it is drawn to
# Squared distance from which a document is an outlier.  Normal data reach 52 once in a billion; texts have longer tails.
LIMIT = 38.0
FIT = "pool string, n long, centre array<double>, precision array<double>"


def transformed_statistics() -> list[tuple[Column, float]]:
    """Each statistic with the least standard deviation that a group is taken to have.

    Shares are square roots, and short texts are drawn to the middle by pseudo-counts, which evens out their variance.
    """
    words, chars = F.col("n_words") + 20.0, F.col("word_chars") + 100.0
    return [
        (F.ln(chars / words), 0.08),
        (F.sqrt(F.col("n_symbols") / chars), 0.04),
        (F.sqrt(F.col("n_upper") / chars), 0.06),
        (F.sqrt(F.col("n_repeat_words") / words), 0.08),
        (F.sqrt(F.col("n_punctuation") / chars), 0.06),
    ]


def _with_pools(rows: DataFrame) -> DataFrame:
    """Add ``pools``: names for the row's language and source, for its language, and for all rows."""
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    return rows.withColumn("pools", F.array(F.concat_ws("\n", F.lit("source"), language, source), F.concat_ws("\n", F.lit("language"), language), F.lit("all")))


def blend(n: int, own: tuple[np.ndarray, np.ndarray], wider: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of a fit from ``n`` rows, drawn to a wider one.

    Covariances are averaged as logarithms, so that a wide one does not hide the outliers of a narrow group.  The wider
    fit is the prior for the centre, and what stays in doubt about the centre adds to the covariance.
    """
    share, logs = n / (n + STEADY_ROWS), []
    for _, spread in (own, wider):
        values, axes = np.linalg.eigh((spread + spread.T) / 2)
        logs.append(axes * np.log(values) @ axes.T)
    values, axes = np.linalg.eigh(share * logs[0] + (1 - share) * logs[1])
    spread = axes * np.exp(values) @ axes.T
    known, prior = n * np.linalg.inv(spread), np.linalg.inv(wider[1])
    doubt = np.linalg.inv(known + prior)
    return doubt @ (known @ own[0] + prior @ wider[0]), spread + doubt


def blended_fits(pools: DataFrame, fits: DataFrame) -> DataFrame:
    """The fit of the first of each row's ``pools``, drawn to those of the others."""
    fit = F.struct("n", "centre", "precision")
    named = pools.select("pools").distinct()
    for i in range(3):
        named = named.join(fits.select(F.col("pool").alias(f"_{i}"), fit.alias(f"fit{i}")), F.col("pools")[i] == F.col(f"_{i}")).drop(f"_{i}")

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                size = len(row["centre0"])
                levels = [(row[f"centre{i}"], np.linalg.inv(row[f"precision{i}"].reshape(size, size))) for i in range(3)]
                centre, spread = blend(row["n0"], levels[0], blend(row["n1"], levels[1], levels[2]))
                out.append((row["pool"], row["n0"], centre.tolist(), np.linalg.inv(spread).ravel().tolist()))
            yield pd.DataFrame(out, columns=["pool", "n", "centre", "precision"])

    flat = [F.col(f"fit{i}.{c}").alias(f"{c}{i}") for i in range(3) for c in ("n", "centre", "precision")]
    return named.select(F.col("pools")[0].alias("pool"), *flat).mapInPandas(combine, FIT)


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of the columns x0, x1, ... to the row's fit."""
    gap = [F.col(f"x{i}") - F.col("centre")[i] for i in range(size)]
    terms = [gap[i] * gap[j] * F.col("precision")[i * size + j] for i in range(size) for j in range(size)]
    return sum(terms[1:], terms[0])


def minimum_covariance(rows: DataFrame, floors: list[float]) -> DataFrame:
    """Fit each ``pool`` of ``rows`` (x0, x1, ...): its centre, and its inverse covariance row by row."""
    size = len(floors)
    names, pairs = [f"x{i}" for i in range(size)], list(combinations_with_replacement(range(size), 2))

    medians = rows.groupBy("pool").agg(F.array(*[F.percentile_approx(x, 0.5) for x in names]).alias("centre"))
    gaps = [F.percentile_approx(F.abs(F.col(x) - F.col("centre")[i]), 0.5) for i, x in enumerate(names)]
    spread = rows.join(F.broadcast(medians), "pool").groupBy("pool").agg(F.first("centre").alias("centre"), *[g.alias(f"g{i}") for i, g in enumerate(gaps)])
    diagonal = [1 / (F.pow(1.4826 * F.col(f"g{i}"), 2) + floors[i] ** 2) for i in range(size)]
    zero = F.lit(0.0)
    precision = F.array(*[diagonal[i] if i == j else zero for i in range(size) for j in range(size)])
    fits = stored(spread.select("pool", "centre", precision.alias("precision")), "fits")

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                centre = np.array([getattr(row, x) for x in names]) / row.n
                spread = np.diag(np.square(floors))
                for i, j in pairs:
                    value = CONSISTENCY * (getattr(row, f"s{i}_{j}") / row.n - centre[i] * centre[j])
                    spread[i, j] += value
                    spread[j, i] += value * (i != j)
                out.append((row.pool, int(row.n), centre.tolist(), np.linalg.inv(spread).ravel().tolist()))
            yield pd.DataFrame(out, columns=["pool", "n", "centre", "precision"])

    before = F.sum("n").over(Window.partitionBy("pool").orderBy("step").rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("n").over(Window.partitionBy("pool"))
    squares = {f"s{i}_{j}": F.col(names[i]) * F.col(names[j]) for i, j in pairs}
    for _ in range(STEPS):
        ranked = rows.join(fits.select("pool", "centre", "precision"), "pool").withColumn("step", F.floor(F.log1p(_distance(size)) * 25))
        sums = [F.sum(x).alias(x) for x in names] + [F.sum(v).alias(k) for k, v in squares.items()]
        steps = ranked.groupBy("pool", "step").agg(F.count(F.lit(1)).alias("n"), *sums)
        core = steps.withColumn("core", F.coalesce(before, F.lit(0)) < CORE_SHARE * total).where("core")
        summed = core.groupBy("pool").agg(*[F.sum(c).alias(c) for c in ("n", *names, *squares)])
        fits = stored(summed.mapInPandas(invert, FIT), "fits")
    return fits


def reject_outliers(documents: DataFrame, *, limit: float = LIMIT) -> DataFrame:
    """Judge each whole text of ``documents`` (doc_id, text, lang, source) by rules, then against its own kind.

    ``base_failed``: under ten words, or over a fifth of the words in repeated five-word windows.  ``kept``: not failed,
    and its squared Mahalanobis distance to its group's robust fit is below ``limit``.  The fit is made from the documents
    that the rules pass, for each language and source; with few such documents it is drawn to that of the language.
    Null languages and sources are groups of their own.  A null text has no words and fails.  Each row counts and is
    returned once, repeated ones too.
    """
    vector = transformed_statistics()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = text_statistics(documents.select("doc_id", "lang", "source", "text")).withColumn("base_failed", failed)
    counted = stored(counted, "statistics")
    vectors = counted.select("*", *[x.alias(f"x{i}") for i, (x, _) in enumerate(vector)])
    passed = stored(_with_pools(vectors.where(~F.col("base_failed"))), "vectors")
    pooled = passed.select(F.explode("pools").alias("pool"), *[f"x{i}" for i in range(len(vector))])
    fits = stored(blended_fits(passed, minimum_covariance(pooled, [floor for _, floor in vector])), "blended")
    judged = passed.withColumn("pool", F.col("pools")[0]).join(fits.drop("n"), "pool").withColumn("distance", _distance(len(vector)))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rest = counted.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return judged.select(*columns, (F.col("distance") < limit).alias("kept"), "distance").unionByName(rest)
