"""Code dictionary lookups: source-system codes to standard codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.codes import trade_class



def dictionary(code_dict: DataFrame, dict_type: str) -> DataFrame:
    """One row per (source system, trimmed source code) of a dictionary type.

    When several rows share a source code, the smallest standard code wins and
    the trade-type attributes come from that same row.
    """
    d = code_dict.filter(F.col("dict_type") == dict_type)
    return (
        d.groupBy(F.col("dk_system_of_src").alias("_sys"), F.trim("src_dict_code").alias("_src"))
        .agg(F.min_by(F.struct("dict_code", "shr_chg_dir", "income_rule"), F.col("dict_code")).alias("_hit"))
        .select("_sys", "_src", F.col("_hit.dict_code").alias("_code"),
                F.col("_hit.shr_chg_dir").cast("int").alias("_dir"),
                F.col("_hit.income_rule").cast("int").alias("_rule"))
    )


def translate(df: DataFrame, code_dict: DataFrame, column: str, dict_type: str, out: str,
              system: str = "dk_system_of_sdata", with_trade_attrs: bool = False) -> DataFrame:
    """Add ``out``: the standard code of ``column``, '~value' on a miss, null for null."""
    d = dictionary(code_dict, dict_type)
    value = F.trim(F.col(column))
    j = df.join(d, (F.col(system) == d["_sys"]) & (value == d["_src"]), "left")
    j = j.withColumn(out, F.when(F.col(column).isNull(), F.lit(None).cast("string"))
                     .otherwise(F.coalesce(F.col("_code"), F.concat(F.lit("~"), value))))
    if with_trade_attrs:
        j = j.withColumnRenamed("_dir", "shr_chg_dir").withColumnRenamed("_rule", "income_rule")
    return j.drop("_sys", "_src", "_code", "_dir", "_rule")


def translate_trade_codes(trades: DataFrame, code_dict: DataFrame) -> DataFrame:
    """Standard trade, share, customer and bonus types, each looked up once."""
    t = translate(trades, code_dict, "business_code", "TRADE_TYPE", "trade_type", with_trade_attrs=True)
    t = translate(t, code_dict, "dk_share_type", "SHARE_TYPE", "share_type")
    t = translate(t, code_dict, "dk_cust_type", "CUST_TYPE", "cust_type")
    return translate(t, code_dict, "dk_bonus_type", "BONUS_TYPE", "bonus_type")


def typed_trades(trades: DataFrame, code_dict: DataFrame) -> DataFrame:
    """Trades with a known trade type: adds trade_type, shr_chg_dir and income_rule.

    Trades whose business code has no TRADE_TYPE row are dropped.
    """
    d = dictionary(code_dict, "TRADE_TYPE")
    j = trades.join(d, (F.col("dk_system_of_sdata") == d["_sys"]) & (F.col("business_code") == d["_src"]), "inner")
    return (j.withColumnRenamed("_code", "trade_type").withColumnRenamed("_dir", "shr_chg_dir")
            .withColumnRenamed("_rule", "income_rule").drop("_sys", "_src"))


def classify(translated: DataFrame) -> DataFrame:
    """Business class and success flag from the translated trade type."""
    return translated.withColumn("class", trade_class(F.col("trade_type"))).withColumn(
        "is_success", F.col("dk_saletran_status") == "0000")
