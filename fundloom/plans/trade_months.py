"""The finished trade fact, loaded by months: codes, outlets, savings plans and dividend amounts resolved.

Outlets of accounts and plans of instalments follow from all trades, so they are stored beside the fact and made anew by
each load.  Months can then be loaded singly, together, or again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.codes import CASH_BONUS, DIVIDEND_TYPE, PLAN_INSTALMENT_TYPE, REINVEST_BONUS, yyyymm
from fundloom.operators import codes as C
from fundloom.operators import warehouse as WH
from fundloom.plans.saving_plans import plan_trade_link
from fundloom.plans.warehouse import store_trade_fact, stored_trade_fact
from fundloom.session import checkpoint_root
from fundloom.sources.history import FIRST_DAY, LAST_DAY, add_load, month_bounds, read_history
from fundloom.sources.tables import Warehouse


FACT_COLUMNS = ["trd_st_trx_serialno", "dk_system_of_sdata", "month", "trade_type", "is_success", "netno", "sk_outlet",
                "plan_no", "manager_fee", "paid", "reinvested", "reinvested_shares"]


def refresh_side_tables(spark: SparkSession, base: str, store: str) -> None:
    """Store the trade accounts with their outlets filled, and the plan of every instalment, from all trades."""
    w = Warehouse(spark, base)
    add_load(WH.first_trade_outlet(w.trade_accounts, w.trades()).drop("source"), f"{store}/accounts")
    add_load(plan_trade_link(spark, base), f"{store}/plan_links")


def finished_trades(w: Warehouse, accounts: DataFrame, plan_links: DataFrame, months: tuple[str, str] | None) -> DataFrame:
    """One row for each confirmation of ``months`` (all if None) whose product is known, failed ones included."""
    since, upto = month_bounds(months) if months else (FIRST_DAY, LAST_DAY)
    t = w.trades().filter(F.col("ta_cfm_date").between(F.lit(since).cast("date"), F.lit(upto).cast("date")))
    t = t.join(w.fund_products.select("sk_product"), "sk_product", "left_semi")
    t = C.translate(t, w.code_dict, "business_code", "TRADE_TYPE", "trade_type")
    success, dividend = F.col("dk_saletran_status") == "0000", F.col("trade_type") == DIVIDEND_TYPE

    outlets = accounts.select("sk_tradeacco_reg", F.col("netno").alias("_account_netno"))
    t = t.join(outlets, "sk_tradeacco_reg", "left")
    t = t.withColumn("netno", F.coalesce("netno", F.when(dividend, F.col("_account_netno"))))
    t = WH.assign_outlet(t, w.org_tree)
    links = plan_links.select("trd_st_trx_serialno", F.col("plan_no").alias("_plan"))
    t = t.join(links, "trd_st_trx_serialno", "left")

    def amount(bonus: str, column: str) -> F.Column:
        paid = F.when(success & dividend & (F.col("dk_bonus_type") == bonus), F.col(column))
        return F.coalesce(paid, F.lit(0)).cast("decimal(17,2)")

    return t.select(
        "trd_st_trx_serialno", "dk_system_of_sdata", yyyymm(F.col("ta_cfm_date")).alias("month"), "trade_type",
        success.alias("is_success"), "netno", "sk_outlet",
        F.when(success & (F.col("trade_type") == PLAN_INSTALMENT_TYPE), F.col("_plan")).cast("int").alias("plan_no"),
        (F.col("total_fare") - F.col("agency_fare") - F.col("fund_fare")).cast("decimal(17,2)").alias("manager_fee"),
        amount(CASH_BONUS, "confirm_balance").alias("paid"), amount(REINVEST_BONUS, "confirm_balance").alias("reinvested"),
        amount(REINVEST_BONUS, "confirm_shares").alias("reinvested_shares"))


def load_trade_months(spark: SparkSession, base: str, store: str, months: tuple[str, str] | None = None) -> None:
    """Load the confirmations of ``months`` (yyyy-MM, both included) in place of those that ``store`` has of them."""
    refresh_side_tables(spark, base, store)
    accounts, links = (read_history(spark, f"{store}/{name}", None) for name in ("accounts", "plan_links"))
    store_trade_fact(finished_trades(Warehouse(spark, base), accounts, links, months), f"{store}/fact", months)


def trade_months(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored fact."""
    return stored_trade_fact(spark, f"{store}/fact")


def trade_month_load(spark: SparkSession, base: str, months: tuple[str, str] | None = None) -> DataFrame:
    """Load months of confirmations into a finished trade fact and read it back."""
    store = f"{checkpoint_root(spark)}/trade-months-{uuid.uuid4().hex}"
    load_trade_months(spark, base, store, months)
    return trade_months(spark, store).select(*FACT_COLUMNS)
