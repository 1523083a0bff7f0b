"""Stored tables of which a load replaces a part: a range of dates, or single keys from a date on.

Nothing stored is overwritten.  Each load adds its rows in a folder of its own and is then entered in the list of loads,
with what it replaces.  A row counts as long as no later load replaces it, so a day, a trade or a file for which a rerun
has no rows is empty afterwards.  A load that stops halfway is not in the list, so readers never see a part of it.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.codes import yyyymm
from fundloom.session import read_stored

FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"


def month_bounds(months: tuple[str, str]) -> tuple[str, str]:
    """First and last day of a range of months written yyyy-MM."""
    year, month = map(int, months[1].split("-"))
    return f"{months[0]}-01", f"{months[1]}-{calendar.monthrange(year, month)[1]:02d}"


def add_load(rows: DataFrame, store: str, since: str = FIRST_DAY, upto: str = LAST_DAY, *, keys: DataFrame | None = None,
             by: list[str] | None = None) -> None:
    """Replace what ``store`` holds from ``since`` to ``upto``, both included, by ``rows`` of these dates.

    With ``keys``, only rows with one of these keys are replaced, and only from the date in its column ``since`` on, if it
    has one.  ``by`` names columns by which the files are partitioned.  Without rows, a load just removes.
    """
    spark = rows.sparkSession
    loads = read_stored(spark, f"{store}/loads")
    number = 1 if loads is None else loads.agg(F.max("load")).first()[0] + 1
    if by:  # files of a fair size for each value, however many rows it has
        rows = rows.hint("rebalance", *map(F.col, by))
    # A stopped load may have left a part under this number.
    rows.write.mode("overwrite").partitionBy(*by or []).parquet(f"{store}/rows/load={number}")
    if keys is not None:
        keys = keys if "since" in keys.columns else keys.withColumn("since", F.lit(FIRST_DAY).cast("date"))
        keys.write.mode("overwrite").parquet(f"{store}/replaced/load={number}")
    entry = spark.range(0, 1, numPartitions=1).select(
        F.lit(number).alias("load"), F.lit(since).cast("date").alias("since"), F.lit(upto).cast("date").alias("upto"),
        F.lit(keys is not None).alias("keyed"))
    entry.write.mode("append").parquet(f"{store}/loads")


def _ranges_that_count(loads: list) -> list[tuple[int, dt.date, dt.date]]:
    """Per load, the ranges of dates that no later load replaces as a whole."""
    day, found, free = dt.timedelta(days=1), [], [(dt.date.min, dt.date.max)]
    for load in sorted(loads, key=lambda r: -r["load"]):
        found += [(load["load"], low, high) for low, high in free]
        if not load["keyed"]:
            before = [(low, min(high, load["since"] - day)) for low, high in free if low < load["since"]]
            after = [(max(low, load["upto"] + day), high) for low, high in free if high > load["upto"]]
            free = before + after
    return found


def add_dated_load(rows: DataFrame, store: str, dated: str, since: str = FIRST_DAY, upto: str = LAST_DAY, *,
                   keys: DataFrame | None = None) -> None:
    """``add_load`` of rows with a date column ``dated``, in files by month (a column yyyymm)."""
    add_load(rows.withColumn("month", yyyymm(F.col(dated))), store, since, upto, keys=keys, by=["month"])


def read_history(spark: SparkSession, store: str, dated: str | Column | None) -> DataFrame | None:
    """The rows that count, by their date ``dated``; None if nothing is stored yet.

    Tables without dates (``dated`` None) are replaced by key or as a whole.
    """
    day = F.lit(FIRST_DAY).cast("date") if dated is None else F.col(dated) if isinstance(dated, str) else dated
    loads, rows = read_stored(spark, f"{store}/loads"), read_stored(spark, f"{store}/rows")
    if loads is None or rows is None:
        return None
    entries = loads.collect()  # one row per load
    values = ", ".join(f"({n}, DATE'{low}', DATE'{high}')" for n, low, high in _ranges_that_count(entries))
    ranges = spark.sql(f"SELECT * FROM VALUES {values} AS ranges(load, _low, _high)")
    rows = rows.join(ranges, "load").filter(day.between(F.col("_low"), F.col("_high"))).drop("_low", "_high")
    if any(e["keyed"] for e in entries):
        replaced = spark.read.parquet(f"{store}/replaced").join(loads.select("load"), "load", "left_semi")
        names = [c for c in replaced.columns if c not in ("load", "since")]
        replaced = replaced.withColumnsRenamed({c: f"_by_{c}" for c in replaced.columns})
        later = (F.col("_by_load") > F.col("load")) & (day >= F.col("_by_since"))
        for c in names:
            later = later & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
        rows = rows.join(replaced, later, "left_anti")
    return rows.drop("load")
