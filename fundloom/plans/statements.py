"""Monthly statements of branches and managers: sales, profit and closing assets credited to them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundloom.functions.codes import month_start, open_end
from fundloom.operators.codes import trade_class, typed_trades
from fundloom.operators.holdings import latest_nav
from fundloom.plans.attribution import holding_area_split, trade_area_split
from fundloom.plans.fifo import fifo_sale_slices
from fundloom.session import checkpoint_root, materialize
from fundloom.sources.history import add_load, month_bounds, read_history
from fundloom.sources.tables import Warehouse

FIGURES = ["purchases", "redemptions", "realised_profit", "closing_assets"]
OWNER = ["month", "sk_org", "manager"]


def _month_ends(low: Column, high: Column) -> Column:
    """The last days of months from ``low`` to ``high``, both included; none if there are none between."""
    first, last = F.last_day(low), F.last_day(F.date_sub(F.trunc(F.date_add(high, 1), "month"), 1))
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.when(first <= last, F.transform(months, F.last_day)).otherwise(F.array().cast("array<date>"))


def month_end_prices(nav: DataFrame, since: Column, upto: Column) -> DataFrame:
    """Per product and month end (``price_date``) from ``since`` to ``upto``, the latest known price of that day or before.

    Each price is carried forward to the month ends before the next one, so all months need one pass over the prices.
    """
    prices = latest_nav(nav).filter(F.col("net_value").isNotNull() & (F.col("ta_nav_date") <= upto))
    until = F.lead("ta_nav_date").over(Window.partitionBy("sk_product").orderBy("ta_nav_date"))
    prices = prices.withColumn("_last", F.coalesce(F.date_sub(until, 1), upto)).filter(F.col("_last") >= since)
    ends = _month_ends(F.greatest("ta_nav_date", since), F.col("_last"))
    return prices.select("sk_product", "net_value", F.explode(ends).alias("price_date"))


def _closing_assets(spark: SparkSession, base: str, since: str, upto: str) -> DataFrame:
    """Value of the holdings on each month end, credited by the pieces of the holding split that hold on that day."""
    w = Warehouse(spark, base)
    low, high = F.lit(since).cast("date"), F.lit(upto).cast("date")
    pieces = holding_area_split(spark, base, (since, upto))
    last = F.when(F.col("valid_to") >= open_end(), high).otherwise(F.least(F.date_sub("valid_to", 1), high))
    pieces = pieces.filter((F.col("valid_from") <= high) & (last >= low)).select(
        "shr_chg_serialno", "sk_org", "sk_invpty_of_custmngr", "div_ratio",
        F.explode(_month_ends(F.greatest("valid_from", low), last)).alias("price_date"))
    products = w.fund_products.select("sk_product", "product_type", "maturity_date")
    held = pieces.join(w.share_balances.select("shr_chg_serialno", "sk_product", "shares"), "shr_chg_serialno")
    held = held.join(products, "sk_product", "left")
    matured = F.col("product_type").isin("02", "03") & (F.col("price_date") > F.col("maturity_date"))
    held = held.filter(~F.coalesce(matured, F.lit(False))).join(month_end_prices(w.fund_nav, low, high), ["sk_product", "price_date"])
    value = F.col("shares").cast("double") * F.col("net_value").cast("double") * F.col("div_ratio")
    return held.select(F.col("price_date").alias("day"), "sk_org", "sk_invpty_of_custmngr", value.alias("closing_assets"))


def month_statement(spark: SparkSession, base: str, months: tuple[str, str]) -> DataFrame:
    """Credited purchases, redemptions, realised profit and closing assets per month, branch and manager."""
    w = Warehouse(spark, base)
    since, upto = month_bounds(months)
    split = materialize(trade_area_split(spark, base, months))
    day, owner = F.col("ta_cfm_date").alias("day"), ["sk_org", "sk_invpty_of_custmngr"]

    classes = typed_trades(w.successful_trades(), w.code_dict).select("trd_st_trx_serialno", trade_class(F.col("trade_type")).alias("class"))
    sales = split.join(classes.filter(F.col("class").isin("purchase", "redemption")), "trd_st_trx_serialno")
    sales = sales.select(day, *owner, *[F.when(F.col("class") == c, F.col("credited_amount")).alias(f"{c}s") for c in ("purchase", "redemption")])

    slices = fifo_sale_slices(spark, base).filter(F.col("ta_cfm_date").between(F.lit(since).cast("date"), F.lit(upto).cast("date")))
    profit = slices.groupBy(F.col("sale_serialno").alias("trd_st_trx_serialno")).agg(F.sum(F.col("proceeds") - F.col("cost")).alias("_profit"))
    profit = split.join(profit, "trd_st_trx_serialno").select(
        day, *owner, (F.col("_profit").cast("double") * F.col("div_ratio")).alias("realised_profit"))

    rows = sales.unionByName(profit, allowMissingColumns=True).unionByName(
        _closing_assets(spark, base, since, upto), allowMissingColumns=True)
    manager = F.coalesce("sk_invpty_of_custmngr", F.lit(-1).cast("bigint")).alias("manager")
    return rows.groupBy(month_start(F.col("day")).alias("month"), "sk_org", manager).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in FIGURES])


def close_months(spark: SparkSession, base: str, store: str, months: tuple[str, str]) -> None:
    """Store the statement of ``months`` (yyyy-MM, both included) in place of what ``store`` has of them."""
    add_load(month_statement(spark, base, months), store, *month_bounds(months), by=["month"])


def stored_statement(spark: SparkSession, store: str) -> DataFrame | None:
    stored = read_history(spark, store, "month")
    return None if stored is None else stored.select(*OWNER, *FIGURES)


def branch_month_statement(spark: SparkSession, base: str, months: tuple[str, str] = ("2023-01", "2023-12")) -> DataFrame:
    """Close months for every branch and manager and return the stored statement."""
    store = f"{checkpoint_root(spark)}/statement-{uuid.uuid4().hex}"
    close_months(spark, base, store, months)
    return stored_statement(spark, store)
