"""Readers for the registrar warehouse tables.

Every table is one parquet data set under a base folder.  Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FUND_TABLES = (
    "fund_trades", "share_balances", "investors", "trade_accounts", "feed_files",
    "fund_products", "fund_nav", "org_tree", "area_rules", "channel_rules",
    "region_rules", "code_dict",
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Warehouse:
    """Lazy access to the tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in FUND_TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def trades(self, *conditions: Column) -> DataFrame:
        """Staged confirmations that meet all ``conditions``, with repeated deliveries collapsed to one row.

        Rows sharing ``trd_st_trx_serialno`` are identical copies, so keeping any
        one of them is exact, and conditions can go into the scan.  The shuffle on
        the serial is reused by later per-trade grouping.
        """
        trades = self.fund_trades
        for condition in conditions:
            trades = trades.filter(condition)
        return trades.dropDuplicates(["trd_st_trx_serialno"])

    def successful_trades(self) -> DataFrame:
        return self.trades().filter(F.col("dk_saletran_status") == "0000")

    def org_tree_versions(self) -> DataFrame:
        """Tree versions with repeated rows of one node and start removed."""
        return self.org_tree.dropDuplicates(["dk_tree", "sk_node", "effective_from"])
