"""Holdings: NAV versions, daily valued holdings and holding-version checks."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.codes import share_class
from fundloom.functions.dates import previous_workday

DAYS_A_TASK = 3_000_000  # holding days that one task groups in memory

def latest_nav(nav: DataFrame) -> DataFrame:
    """One price per product and NAV date: the latest load wins, then the larger value.

    A partial aggregate (``max_by``) rather than a window, so republished days
    cost a map-side combine instead of a sort.
    """
    pick = F.max_by(F.struct("bus_date", "net_value", "acc_net_value"),
                    F.struct("load_time", F.col("net_value").isNotNull(), "net_value"))
    g = nav.groupBy("sk_product", "ta_nav_date").agg(pick.alias("_v"), F.count(F.lit(1)).alias("_n"))
    return g.select("sk_product", "ta_nav_date", F.col("_v.bus_date").alias("bus_date"),
                    F.col("_v.net_value").alias("net_value"), F.col("_v.acc_net_value").alias("acc_net_value"),
                    (F.col("_n") > 1).alias("republished"))


def holding_window(w1: str, w2: str, whole_months: bool = False) -> tuple[F.Column, F.Column]:
    """Inclusive day range of a holdings run: from the workday before the window start."""
    lo, hi = F.lit(w1).cast("date"), F.lit(w2).cast("date")
    if whole_months:
        lo, hi = F.trunc(lo, "month").cast("date"), F.last_day(hi)
    return previous_workday(lo), hi


def holding_days(w1: str, w2: str, whole_months: bool = False) -> tuple[str, str]:
    """``holding_window`` as text."""
    low, high = dt.date.fromisoformat(w1), dt.date.fromisoformat(w2)
    if whole_months:
        low, high = low.replace(day=1), high.replace(day=calendar.monthrange(high.year, high.month)[1])
    low -= dt.timedelta(days={0: 3, 6: 2}.get(low.weekday(), 1))
    return low.isoformat(), high.isoformat()


def holding_months(balances: DataFrame, products: DataFrame, w1: str, w2: str, whole_months: bool = False) -> DataFrame:
    """Holding versions cut by month within the run window: ``month`` (its first day), ``first_day`` and ``last_day``."""
    lo, hi = holding_window(w1, w2, whole_months)
    p = products.select(F.col("sk_product").alias("_pp"), "product_type", "maturity_date")
    b = balances.filter(F.col("shares") > 0).join(p, F.col("sk_product") == F.col("_pp"), "left").drop("_pp")
    last = F.date_sub(F.col("effective_to"), 1)
    fixed_term = F.col("product_type").isin("02", "03")
    last = F.when(fixed_term & F.col("maturity_date").isNotNull(), F.least(last, F.col("maturity_date"))).otherwise(last)
    b = b.withColumn("first_day", F.greatest("effective_from", lo)).withColumn("last_day", F.least(last, hi))
    start = F.trunc("first_day", "month")
    return b.filter(F.col("first_day") <= F.col("last_day")).withColumn(
        "month", F.explode(F.sequence(start, "last_day", F.expr("interval 1 month"))))


def tasks_for_days(months: DataFrame) -> int | None:
    """Into how many tasks to deal ``holding_months`` whose days are grouped; None: few enough to leave that to Spark.

    Spark goes by the size of the months, which says little about the number of their days.
    """
    tasks = months.count() * 21 // DAYS_A_TASK
    return max(tasks, int(months.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if tasks > 1 else None


def value_days(months: DataFrame, nav: DataFrame, by: str = "sk_product", tasks: int | None = None) -> DataFrame:
    """The NAV days of ``holding_months``, with price and market value.

    Months are joined to the list of their product's prices in that month, so days are not shuffled one by one.  The days
    come dealt by ``by`` and month: grouping them by these and more columns needs no shuffle either.
    """
    if tasks is not None:
        months = months.repartition(tasks, "sk_product", "month")
    n = latest_nav(nav).filter(F.col("net_value").isNotNull()).groupBy(
        F.col("sk_product").alias("_np"), F.trunc("ta_nav_date", "month").alias("_nm")).agg(
        F.collect_list(F.struct(F.col("ta_nav_date").alias("nav_date"), "net_value")).alias("_prices"))
    j = months.join(n, (F.col("sk_product") == F.col("_np")) & (F.col("month") == F.col("_nm")))
    if by != "sk_product":
        j = j.repartition(*[tasks] if tasks else [], by, "month")
    return j.select(*months.columns, F.inline("_prices")).filter(
        F.col("nav_date").between(F.col("first_day"), F.col("last_day"))).withColumn(
        "market_value", F.bround(F.col("shares") * F.col("net_value"), 2).cast("decimal(21,2)"))


def daily_holdings(balances: DataFrame, nav: DataFrame, products: DataFrame, w1: str, w2: str,
                   whole_months: bool = False) -> DataFrame:
    """Holding versions expanded to valued NAV days within the run window."""
    lo, hi = holding_window(w1, w2, whole_months)
    months = holding_months(balances, products, w1, w2, whole_months)
    return value_days(months, nav.filter(F.col("ta_nav_date").between(lo, hi))).select(
        "shr_chg_serialno", "nav_date", "sk_tradeacco_reg", "sk_product", "shares", "net_value", "market_value",
        "sk_invpty", "agencyno", "product_type")


def version_problems(balances: DataFrame) -> DataFrame:
    """Inverted, overlapping and zero-share holding versions."""
    w = Window.partitionBy("sk_tradeacco_reg", "sk_product", "_cls").orderBy("effective_from", "shr_chg_serialno")
    b = balances.withColumn("_cls", share_class("dk_share_type")).withColumn("_prev_to", F.lag("effective_to").over(w))
    probs = F.array(
        F.when(F.col("effective_to") <= F.col("effective_from"), F.lit("inverted")),
        F.when(F.col("effective_from") < F.col("_prev_to"), F.lit("overlap")),
        F.when(F.col("shares") == 0, F.lit("zero")))
    return b.select("shr_chg_serialno", F.explode(probs).alias("problem")).filter(F.col("problem").isNotNull())


def batch_select(balances: DataFrame, w1: str, w2: str, load_type: str = "A",
                 serials: list[int] | None = None) -> DataFrame:
    """Holding versions a batch attribution run covers: those in ``serials`` if given, even if it is empty."""
    if serials is not None:
        return balances.filter(F.col("shr_chg_serialno").isin(serials))
    lo, hi = F.lit(w1).cast("date"), F.lit(w2).cast("date")
    keep = F.col("effective_from").between(lo, hi) | F.col("effective_to").between(lo, hi)
    if load_type == "A":
        keep = keep | ((F.col("effective_from") < lo) & (F.col("effective_to") > hi))
    return balances.filter(keep)
