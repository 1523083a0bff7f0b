"""Warehouse jobs: conformed trades, daily holdings, hierarchy numbering and reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundloom.functions.codes import month_start, yyyymm
from fundloom.operators import codes as C
from fundloom.operators import hierarchy as H
from fundloom.operators import holdings as HD
from fundloom.operators import warehouse as WH
from fundloom.session import checkpoint_root
from fundloom.sources.history import add_dated_load, add_load, month_bounds, read_history
from fundloom.sources.tables import Warehouse

FULL_WINDOW = ("2019-01-01", "2023-12-31")
FULL_MONTHS = ("2019-01", "2023-12")


def _month_range(months: tuple[str, str]) -> tuple[F.Column, F.Column]:
    return F.lit(months[0] + "-01").cast("date"), F.last_day(F.lit(months[1] + "-01").cast("date"))


# ----------------------------------------------------------------- staging and codes

def trade_dedup_staging(spark: SparkSession, base: str) -> DataFrame:
    """Repeated staged confirmations collapsed, with the number of copies."""
    return WH.dedup_staging(Warehouse(spark, base).fund_trades)


def trade_code_translate(spark: SparkSession, base: str) -> DataFrame:
    """Source codes translated to standard codes; misses marked '~code'."""
    w = Warehouse(spark, base)
    t = C.translate_trade_codes(w.trades(), w.code_dict)
    return t.select("trd_st_trx_serialno", "trade_type", "share_type", "cust_type", "bonus_type")


def trade_classify(spark: SparkSession, base: str) -> DataFrame:
    """Share direction, income rule, business class and success flag per trade."""
    w = Warehouse(spark, base)
    t = C.classify(C.translate(w.trades(), w.code_dict, "business_code", "TRADE_TYPE", "trade_type",
                               with_trade_attrs=True))
    return t.select("trd_st_trx_serialno", "trade_type", "shr_chg_dir", "income_rule", "class", "is_success")


def trade_outlet_assign(spark: SparkSession, base: str) -> DataFrame:
    """Outlet channel node of each trade, else the distributor's root node."""
    w = Warehouse(spark, base)
    t = w.trades().select("trd_st_trx_serialno", "agencyno", "netno", "ta_cfm_date")
    return WH.assign_outlet(t, w.org_tree).select("trd_st_trx_serialno", "sk_outlet", "level")


def first_trade_outlet(spark: SparkSession, base: str) -> DataFrame:
    """Trade accounts with missing or root-only outlets filled from their first outlet trade."""
    w = Warehouse(spark, base)
    return WH.first_trade_outlet(w.trade_accounts, w.trades()).select("sk_tradeacco_reg", "agencyno", "netno", "source")


def write_first_trade_outlet(spark: SparkSession, base: str, target: str) -> None:
    """Rewrite the account table with the filled outlets."""
    w = Warehouse(spark, base)
    WH.first_trade_outlet(w.trade_accounts, w.trades()).drop("source").write.mode("overwrite").parquet(target)


def dividend_trades(spark: SparkSession, base: str) -> DataFrame:
    """Dividend confirmations as dividend trades, with paid or reinvested amounts."""
    w = Warehouse(spark, base)
    t = C.translate(w.trades(), w.code_dict, "business_code", "TRADE_TYPE", "trade_type")
    return WH.dividend_rows(t, WH.first_trade_outlet(w.trade_accounts, w.trades()))


def trade_fact_load(spark: SparkSession, base: str, months: tuple[str, str] = FULL_MONTHS) -> DataFrame:
    """Staged confirmations of whole months as the conformed trade fact."""
    w = Warehouse(spark, base)
    lo, hi = _month_range(months)
    t = w.trades().filter((F.col("ta_cfm_date") >= lo) & (F.col("ta_cfm_date") <= hi))
    f = WH.conform_trades(C.translate_trade_codes(t, w.code_dict), w.fund_products)
    return f.select("trd_st_trx_serialno", "dk_system_of_sdata", "month", "trade_type", "share_type", "sk_account",
                    "sk_product", "sk_agency", "sk_region", "is_success", "confirm_shares", "confirm_balance",
                    "manager_fee")


def store_trade_fact(df: DataFrame, store: str, months: tuple[str, str] | None = None) -> None:
    """Store the fact by source system and month, in place of all stored rows of ``months`` (None: of any month)."""
    add_load(df, store, *(month_bounds(months) if months else ()), by=["dk_system_of_sdata", "month"])


def stored_trade_fact(spark: SparkSession, store: str) -> DataFrame | None:
    stored = read_history(spark, store, F.to_date(F.col("month").cast("string"), "yyyyMM"))
    system = F.col("dk_system_of_sdata").cast("string")  # read from folder names, where 98 alone looks like a number
    return None if stored is None else stored.withColumn("dk_system_of_sdata", system)


def flat_trade_load(spark: SparkSession, base: str, months: tuple[str, str] = FULL_MONTHS) -> DataFrame:
    """The trade fact with investor, product, trade-type and channel attributes."""
    return _flat_trades(Warehouse(spark, base), months).drop("ta_cfm_date")


def load_flat_trades(spark: SparkSession, base: str, store: str, months: tuple[str, str]) -> None:
    """Store the flat trades of ``months`` by month, in place of all stored trades of these months."""
    add_dated_load(_flat_trades(Warehouse(spark, base), months), store, "ta_cfm_date", *month_bounds(months))


def stored_flat_trades(spark: SparkSession, store: str) -> DataFrame | None:
    stored = read_history(spark, store, "ta_cfm_date")
    return None if stored is None else stored.drop("month")


def _flat_trades(w: Warehouse, months: tuple[str, str]) -> DataFrame:
    lo, hi = _month_range(months)
    t = w.trades().filter((F.col("ta_cfm_date") >= lo) & (F.col("ta_cfm_date") <= hi))
    f = WH.conform_trades(C.translate(t, w.code_dict, "business_code", "TRADE_TYPE", "trade_type",
                                      with_trade_attrs=True).withColumn("share_type", F.lit(None)), w.fund_products)
    dirs = C.translate(t.select("trd_st_trx_serialno", "business_code", "dk_system_of_sdata"), w.code_dict,
                       "business_code", "TRADE_TYPE", "_tt", with_trade_attrs=True).select(
        F.col("trd_st_trx_serialno").alias("_s"), "shr_chg_dir")
    inv = w.investors.select(F.col("sk_invpty").alias("_i"), F.col("dk_cust_type").alias("cust_type"), "dk_id_type")
    prod = w.fund_products.select(F.col("sk_product").alias("_p"), "product_type", "currency")
    nodes = H.versions_of(w.org_tree, "CHANNEL").select(
        F.col("sk_node").alias("_n"), F.col("node_name").alias("agency_name"),
        F.col("effective_from").alias("_nf"), F.col("effective_to").alias("_nt"))
    j = (f.join(inv, F.col("sk_invpty") == F.col("_i"), "left")
         .join(prod, F.col("sk_product") == F.col("_p"), "left")
         .join(dirs, F.col("trd_st_trx_serialno") == F.col("_s"), "left")
         .join(nodes, (F.col("sk_agency") == F.col("_n")) & (F.col("ta_cfm_date") >= F.col("_nf"))
               & (F.col("ta_cfm_date") <= F.col("_nt")), "left"))
    return j.select("trd_st_trx_serialno", "cust_type", "dk_id_type", "product_type", "currency",
                    F.col("shr_chg_dir").cast("int"), "agency_name",
                    F.col("confirm_balance").alias("amount_local"), "ta_cfm_date")


def table_copy_partitioned(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Copy staged trades into parquet by source system and month; counts read back."""
    w = Warehouse(spark, base)
    if target is None:
        target = f"{checkpoint_root(spark)}/trade_copy-{uuid.uuid4().hex}"
    copy_partitioned(w.fund_trades, target)
    back = spark.read.parquet(target)
    return back.groupBy("dk_system_of_sdata", "month").agg(F.count(F.lit(1)).alias("rows"))


def copy_partitioned(staged: DataFrame, target: str) -> None:
    """Every staged row, repeats included, into partition (source system, yyyymm)."""
    (staged.withColumn("month", yyyymm(F.col("ta_cfm_date")))
     .repartition("dk_system_of_sdata", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dk_system_of_sdata", "month").parquet(target))


# ----------------------------------------------------------------- holdings

def nav_latest_version(spark: SparkSession, base: str) -> DataFrame:
    """One unit price per product and NAV date, the latest republication winning."""
    return HD.latest_nav(Warehouse(spark, base).fund_nav)


def daily_holdings_load(spark: SparkSession, base: str, window: tuple[str, str] = FULL_WINDOW,
                        whole_months: bool = False) -> DataFrame:
    """Holding versions expanded into valued holdings on NAV days."""
    w = Warehouse(spark, base)
    d = HD.daily_holdings(w.share_balances, w.fund_nav, w.fund_products, *window, whole_months=whole_months)
    return d.select("shr_chg_serialno", "nav_date", "sk_tradeacco_reg", "sk_product", "shares", "net_value",
                    "market_value")


def store_daily_holdings(df: DataFrame, store: str, window: tuple[str, str], whole_months: bool = False) -> None:
    """Store daily or flat holdings by month, in place of all stored days of the run's window, with or without rows now."""
    add_dated_load(df, store, "nav_date", *HD.holding_days(*window, whole_months))


def stored_daily_holdings(spark: SparkSession, store: str) -> DataFrame | None:
    stored = read_history(spark, store, "nav_date")
    return None if stored is None else stored.drop("month")


def flat_holdings_load(spark: SparkSession, base: str, window: tuple[str, str] = FULL_WINDOW,
                       whole_months: bool = False) -> DataFrame:
    """Daily holdings with owner, customer type, product type and local-currency value."""
    w = Warehouse(spark, base)
    d = HD.daily_holdings(w.share_balances, w.fund_nav, w.fund_products, *window, whole_months=whole_months)
    acct = w.trade_accounts.select(F.col("sk_tradeacco_reg").alias("_a"), F.col("sk_invpty").alias("owner"))
    inv = w.investors.select(F.col("sk_invpty").alias("_i"), F.col("dk_cust_type").alias("cust_type"))
    prod = w.fund_products.select(F.col("sk_product").alias("_p"), F.col("product_type").alias("_ptype"), "currency")
    j = (d.join(acct, F.col("sk_tradeacco_reg") == F.col("_a"), "left")
         .join(inv, F.col("owner") == F.col("_i"), "left")
         .join(prod, F.col("sk_product") == F.col("_p"), "left"))
    return j.select("shr_chg_serialno", "nav_date", "owner", "cust_type", F.col("_ptype").alias("product_type"),
                    "currency", "market_value",
                    F.when(F.col("currency") == "1", F.col("market_value")).alias("market_value_local"))


def product_daily_aum(spark: SparkSession, base: str, window: tuple[str, str] = FULL_WINDOW) -> DataFrame:
    """Daily shares, market value and holders per product."""
    w = Warehouse(spark, base)
    months = HD.holding_months(w.share_balances, w.fund_products, *window)
    d = HD.value_days(months, w.fund_nav, tasks=HD.tasks_for_days(months))
    return d.groupBy("sk_product", "month", "nav_date").agg(
        F.sum("shares").cast("decimal(27,2)").alias("shares"),
        F.sum("market_value").cast("decimal(27,2)").alias("market_value"),
        F.countDistinct("sk_tradeacco_reg").alias("holders")).drop("month")


def holding_version_audit(spark: SparkSession, base: str) -> DataFrame:
    """Inverted, overlapping and zero-share holding versions."""
    return HD.version_problems(Warehouse(spark, base).share_balances)


def clean_balances(balances: DataFrame) -> DataFrame:
    """Holding versions with inverted intervals quarantined (removed)."""
    return balances.filter(F.col("effective_to") > F.col("effective_from"))


def area_split_batch_select(spark: SparkSession, base: str, window: tuple[str, str] = FULL_WINDOW,
                            load_type: str = "A", serials: list[int] | None = None) -> DataFrame:
    """Holding versions a batch attribution run must cover."""
    b = HD.batch_select(Warehouse(spark, base).share_balances, *window, load_type=load_type, serials=serials)
    return b.select("shr_chg_serialno", "sk_tradeacco_reg", "sk_product", "shares", "effective_from", "effective_to")


# ----------------------------------------------------------------- hierarchies

def org_tree_bounds(spark: SparkSession, base: str, tree: str = "REGION", as_of: str = "2023-12-31",
                    start: int = 0, root: int | None = None) -> DataFrame:
    """Nested-set bounds of a tree as of a date."""
    return H.tree_bounds(Warehouse(spark, base).org_tree, tree, as_of, start, root)


def org_tree_closure(spark: SparkSession, base: str, tree: str = "REGION", as_of: str = "2023-12-31") -> DataFrame:
    """Ancestor-or-self pairs of a tree on a date."""
    return H.tree_closure(Warehouse(spark, base).org_tree, tree, as_of)


def region_roll_to_level(spark: SparkSession, base: str, level: int = 2, keep: list[int] | None = None) -> DataFrame:
    """Each trade's region node replaced by its ancestor at a level."""
    w = Warehouse(spark, base)
    tl = H.timelines(w.org_tree, ["REGION"])
    t = w.trades().select("trd_st_trx_serialno", "sk_region", "ta_cfm_date")
    return H.roll_to_level(t, "sk_region", "ta_cfm_date", tl, level, keep).select(
        "trd_st_trx_serialno", "sk_region", "rolled")


# ----------------------------------------------------------------- reports

def _purchases(w: Warehouse) -> DataFrame:
    t = C.translate(w.successful_trades(), w.code_dict, "business_code", "TRADE_TYPE", "trade_type")
    return t.filter(C.trade_class(F.col("trade_type")) == "purchase")


def channel_monthly_sales_top(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The distributors with the largest purchase amount in each month (top-k report)."""
    w = Warehouse(spark, base)
    g = _purchases(w).groupBy(month_start(F.col("ta_cfm_date")).alias("month"), "agencyno").agg(
        F.sum("confirm_balance").cast("decimal(27,2)").alias("amount"), F.count(F.lit(1)).alias("trades"))
    r = g.withColumn("rank", F.row_number().over(
        Window.partitionBy("month").orderBy(F.col("amount").desc(), F.col("agencyno").asc())).cast("int"))
    return r.filter(F.col("rank") <= top).select("month", "rank", "agencyno", "amount", "trades")


def redemption_rate_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly redeemed over purchased amount per product."""
    w = Warehouse(spark, base)
    t = C.translate(w.successful_trades(), w.code_dict, "business_code", "TRADE_TYPE", "trade_type")
    cls = C.trade_class(F.col("trade_type"))
    t = t.filter(cls.isin("purchase", "redemption"))
    g = t.groupBy("sk_product", month_start(F.col("ta_cfm_date")).alias("month")).agg(
        F.sum(F.when(cls == "purchase", F.col("confirm_balance")).otherwise(0)).cast("decimal(27,2)").alias("purchases"),
        F.sum(F.when(cls == "redemption", F.col("confirm_balance")).otherwise(0)).cast("decimal(27,2)").alias("redemptions"))
    return g.withColumn("rate", F.when(F.col("purchases") != 0,
                                       F.col("redemptions").cast("double") / F.col("purchases").cast("double")))


def late_trade_restatement(spark: SparkSession, base: str, close_lag: int = 5) -> DataFrame:
    """Months with trades loaded after the month was closed, and the replay date."""
    t = Warehouse(spark, base).trades()
    m = month_start(F.col("ta_cfm_date"))
    close = F.date_add(F.add_months(m, 1), close_lag).cast("timestamp")
    late = F.col("load_time") >= close
    g = t.groupBy(m.alias("month")).agg(
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_trades"),
        F.sum(F.when(late, F.col("confirm_balance"))).cast("decimal(27,2)").alias("late_amount"),
        F.count(F.lit(1)).alias("total_trades"),
        F.min(F.when(late, F.col("ta_cfm_date"))).alias("earliest_late_date"))
    return g.filter(F.col("late_trades") > 0).select("month", "late_trades", "late_amount", "total_trades",
                                                     "earliest_late_date")


def approx_trade_amount_quantiles(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile purchase amounts per product type and month.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges
    partial sketches, so a huge group never has to be sorted in one task; the
    rank error is at most n / accuracy.
    """
    w = Warehouse(spark, base)
    p = w.fund_products.select(F.col("sk_product").alias("_p"), "product_type")
    t = _purchases(w).join(p, F.col("sk_product") == F.col("_p"), "left")
    q = F.percentile_approx(F.col("confirm_balance").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = t.groupBy("product_type", month_start(F.col("ta_cfm_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("product_type", "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))
