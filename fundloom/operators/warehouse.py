"""Warehouse loads: staged confirmations into the conformed trade fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.codes import DIVIDEND_TYPE, yyyymm
from fundloom.operators import hierarchy as H



def dedup_staging(staged: DataFrame) -> DataFrame:
    """One row per serial with the number of copies received."""
    return staged.groupBy("trd_st_trx_serialno").agg(
        F.first("cserialno").alias("cserialno"), F.first("dk_system_of_sdata").alias("dk_system_of_sdata"),
        F.first("ta_cfm_date").alias("ta_cfm_date"), F.first("load_time").alias("load_time"),
        F.count(F.lit(1)).alias("copies"))


def channel_nodes(org_tree: DataFrame) -> DataFrame:
    """CHANNEL node versions keyed by lookup code: (node_code, sk_node, from, to)."""
    return H.versions_of(org_tree, "CHANNEL").select(
        "node_code", "sk_node", "node_name", "node_level", "effective_from", "effective_to")


def unique_codes(nodes: DataFrame) -> DataFrame:
    """Node versions by code, cut so that a dated code lookup hits at most one node.

    Where nodes hold the same code on the same day, the smallest node id has
    it; the others keep the days that they hold alone.
    """
    edges = nodes.select("node_code", F.explode(F.array(
        "effective_from", F.date_add("effective_to", 1))).alias("_from")).distinct()
    by_code = Window.partitionBy("node_code").orderBy("_from")
    pieces = edges.withColumn("_to", F.date_sub(F.lead("_from").over(by_code), 1)).filter(F.col("_to").isNotNull())
    held = pieces.join(nodes, "node_code").filter(
        (F.col("effective_from") <= F.col("_from")) & (F.col("effective_to") >= F.col("_to")))
    first = held.groupBy("node_code", "_from", "_to").agg(F.min(F.struct("sk_node", "node_name", "node_level")).alias("_n"))
    return first.select("node_code", "_n.*", F.col("_from").alias("effective_from"), F.col("_to").alias("effective_to"))


def lookup_code(df: DataFrame, code: F.Column, date: F.Column, nodes: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the node whose code equals ``code`` and is valid on ``date``."""
    n = unique_codes(nodes).select(
        F.col("node_code").alias("_lc"), F.col("sk_node").alias(out),
        F.col("effective_from").alias("_lf"), F.col("effective_to").alias("_lt"))
    tagged = df.withColumn("_lk", code).withColumn("_ld", date)
    j = tagged.join(n, (F.col("_lk") == F.col("_lc")) & (F.col("_ld") >= F.col("_lf")) & (F.col("_ld") <= F.col("_lt")), "left")
    return j.drop("_lk", "_ld", "_lc", "_lf", "_lt")


def outlet_key(agencyno: F.Column, netno: F.Column) -> F.Column:
    """Lookup code of an outlet: distributor, '.', netno characters 4-7, '..'."""
    return F.when(netno.isNotNull() & (F.length(netno) >= 7),
                  F.concat(agencyno, F.lit("."), F.substring(netno, 4, 4), F.lit("..")))


def root_key(agencyno: F.Column) -> F.Column:
    return F.concat(agencyno, F.lit("..."))


def assign_outlet(trades: DataFrame, org_tree: DataFrame) -> DataFrame:
    """sk_outlet from the outlet code, else the distributor's root node, else -1."""
    nodes = channel_nodes(org_tree)
    t = lookup_code(trades, outlet_key(F.col("agencyno"), F.col("netno")), F.col("ta_cfm_date"), nodes, "_outlet")
    t = lookup_code(t, root_key(F.col("agencyno")), F.col("ta_cfm_date"), nodes, "_root")
    return t.withColumn("sk_outlet", F.coalesce("_outlet", "_root", F.lit(-1).cast("bigint"))).withColumn(
        "level", F.when(F.col("_outlet").isNotNull(), "outlet").when(F.col("_root").isNotNull(), "root").otherwise("none")
    ).drop("_outlet", "_root")


def first_trade_outlet(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Fill missing or root-only account outlets from the first outlet-level trade.

    The first trade per account is a partial aggregate (``min_by``), so a
    heavily traded account costs no more than others.
    """
    first = (trades.filter((F.col("dk_saletran_status") == "0000") & (F.length("netno") > 8))
             .groupBy(F.col("sk_tradeacco_reg").alias("_acct"))
             .agg(F.min_by("netno", F.struct("ta_cfm_date", "trd_st_trx_serialno")).alias("_first_netno")))
    j = accounts.join(first, F.col("sk_tradeacco_reg") == F.col("_acct"), "left")
    own = F.col("netno").isNotNull() & (F.col("netno") != F.col("agencyno"))
    return j.select(
        *[c for c in accounts.columns if c != "netno"],
        F.when(own, F.col("netno")).when(F.col("_first_netno").isNotNull(), F.col("_first_netno"))
        .otherwise(F.col("agencyno")).alias("netno"),
        F.when(own, "account").when(F.col("_first_netno").isNotNull(), "first_trade").otherwise("root").alias("source"))


def dividend_rows(translated: DataFrame, filled_accounts: DataFrame) -> DataFrame:
    """Successful dividend confirmations as dividend trades with paid or reinvested amounts."""
    d = translated.filter((F.col("dk_saletran_status") == "0000") & (F.col("trade_type") == DIVIDEND_TYPE))
    acct = filled_accounts.select(F.col("sk_tradeacco_reg").alias("_a"), F.col("netno").alias("_acct_netno"))
    d = d.join(acct, F.col("sk_tradeacco_reg") == F.col("_a"), "left")
    zero = F.lit(0).cast("decimal(17,2)")
    bonus = F.col("dk_bonus_type")
    return d.select(
        "trd_st_trx_serialno", "sk_tradeacco_reg", "sk_product", "ta_cfm_date",
        F.when(bonus == "1", F.col("confirm_balance")).otherwise(zero).alias("paid"),
        F.when(bonus == "0", F.col("confirm_balance")).otherwise(zero).alias("reinvested"),
        F.when(bonus == "0", F.col("confirm_shares")).otherwise(zero).alias("reinvested_shares"),
        F.coalesce(F.col("netno"), F.col("_acct_netno")).alias("netno"))


def conform_trades(translated: DataFrame, products: DataFrame) -> DataFrame:
    """The conformed trade fact: known products only, keys -1 for unknown, month key."""
    p = products.select(F.col("sk_product").alias("_pp"))
    t = translated.join(p, F.col("sk_product") == F.col("_pp"), "left_semi")
    return t.select(
        "trd_st_trx_serialno", "dk_system_of_sdata", yyyymm(F.col("ta_cfm_date")).alias("month"),
        "trade_type", "share_type", "sk_account", "sk_tradeacco_reg", "sk_invpty", "sk_product",
        F.coalesce("sk_agency", F.lit(-1).cast("bigint")).alias("sk_agency"),
        F.coalesce("sk_region", F.lit(-1).cast("bigint")).alias("sk_region"),
        (F.col("dk_saletran_status") == "0000").alias("is_success"),
        "cserialno", "requestno", "confirm_shares", "confirm_balance", "netvalue", "ta_cfm_date",
        (F.col("total_fare") - F.col("agency_fare") - F.col("fund_fare")).cast("decimal(17,2)").alias("manager_fee"))
