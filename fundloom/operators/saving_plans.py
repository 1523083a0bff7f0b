"""Recurring investment plans rebuilt from instalments and plan events.

Both builders are loop-free window computations per plan key: a flag marks
where a plan starts, a running sum of the flags numbers the plans, and a
group-by per (key, plan) collects dates and amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.codes import (PLAN_CANCEL_TYPE, PLAN_INSTALMENT_TYPE, PLAN_OPEN_TYPE, open_end,
                                      share_class)
from fundloom.functions.dates import last_workday_of_month, month_end_after
from fundloom.operators.codes import typed_trades

PLAN_KEY = ["sk_account", "sk_tradeacco_reg", "protocolno", "share_class", "sk_product"]
EXPLICIT_DISTRIBUTORS = ("002", "005")
TERM_PREFIXES = ("36", "60", "90")


def plan_trades(trades: DataFrame, code_dict: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Successful trades of the given standard types, with the share class."""
    t = typed_trades(trades.filter(F.col("dk_saletran_status") == "0000"), code_dict)
    return t.filter(F.col("trade_type").isin(*types)).withColumn("share_class", share_class("dk_share_type"))


def infer(instalments: DataFrame, gap_months: int, as_of: str, key: list[str] | None = None) -> DataFrame:
    """Plans from instalment gaps.

    An instalment after the deadline (month end ``gap_months`` after the
    previous instalment) closes the plan on the deadline month's last workday
    and starts another; the last plan closes the same way once that workday
    is on or before ``as_of``.
    """
    key = key or PLAN_KEY
    w = Window.partitionBy(*key).orderBy("ta_cfm_date", "trd_st_trx_serialno")
    prev = F.lag("ta_cfm_date").over(w)
    brk = prev.isNull() | (F.col("ta_cfm_date") > month_end_after(prev, gap_months))
    t = instalments.withColumn("_start", F.when(brk, 1).otherwise(0)).withColumn(
        "plan_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    order = F.struct("ta_cfm_date", "trd_st_trx_serialno")
    extra = [] if "agencyno" in key else [F.min_by("agencyno", order).alias("agencyno")]
    g = t.groupBy(*key, "plan_no").agg(
        F.min("ta_cfm_date").alias("first_date"), F.min_by("confirm_balance", order).alias("first_amount"),
        F.max("ta_cfm_date").alias("last_date"), F.max_by("confirm_balance", order).alias("last_amount"),
        F.count(F.lit(1)).alias("instalments"), *extra)
    wk = Window.partitionBy(*key)
    closing = last_workday_of_month(month_end_after(F.col("last_date"), gap_months))
    later = F.col("plan_no") < F.max("plan_no").over(wk)
    return g.withColumn("ration_day", F.dayofmonth("first_date")).withColumn(
        "close_date", F.when(later | (closing <= F.lit(as_of).cast("date")), closing))


EVENT_RANK = {PLAN_OPEN_TYPE: 0, PLAN_INSTALMENT_TYPE: 1, PLAN_CANCEL_TYPE: 2}


def lifecycle(events: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Plans from explicit open, instalment and cancel events.

    Within a day: opens, instalments, cancels, then serial.  A repeated open
    of a day is ignored together with that day's cancels.  A plan starts at
    an open, or at an instalment when no plan is current (first event or after
    a cancel); it ends the day before the next open, or on a cancel.
    """
    key = key or PLAN_KEY
    rank = F.when(F.col("trade_type") == PLAN_OPEN_TYPE, 0).when(F.col("trade_type") == PLAN_INSTALMENT_TYPE, 1).otherwise(2)
    e = events.withColumn("_rank", rank)
    day = Window.partitionBy(*key, "ta_cfm_date")
    opens = F.sum(F.when(F.col("_rank") == 0, 1).otherwise(0)).over(day)
    first_open = F.row_number().over(day.orderBy("_rank", "trd_st_trx_serialno"))
    e = e.withColumn("_opens", opens).withColumn("_pos", first_open)
    keep = ((F.col("_rank") == 0) & (F.col("_pos") == 1)) | (F.col("_rank") == 1) | (
        (F.col("_rank") == 2) & (F.col("_opens") <= 1))
    e = e.filter(keep)
    w = Window.partitionBy(*key).orderBy("ta_cfm_date", "_rank", "trd_st_trx_serialno")
    prev = F.lag("_rank").over(w)
    start = (F.col("_rank") == 0) | ((F.col("_rank") == 1) & (prev.isNull() | (prev == 2)))
    e = e.withColumn("_start", F.when(start, 1).otherwise(0)).withColumn(
        "plan_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    e = e.filter(F.col("plan_no") > 0)
    order = F.struct("ta_cfm_date", "_rank", "trd_st_trx_serialno")
    g = e.groupBy(*key, "plan_no").agg(
        F.min_by(F.struct("ta_cfm_date", "confirm_balance", "_rank", "agencyno"), order).alias("_s"),
        F.min(F.when(F.col("_rank") == 2, F.col("ta_cfm_date"))).alias("_cancel"),
        F.sum(F.when(F.col("_rank") == 1, 1).otherwise(0)).cast("bigint").alias("instalments"),
        F.max(F.when(F.col("_rank") == 1, F.col("ta_cfm_date"))).alias("last_date"))
    wk = Window.partitionBy(*key).orderBy("plan_no")
    nxt_first = F.lead("_s.ta_cfm_date").over(wk)
    nxt_open = F.lead("_s._rank").over(wk) == 0
    close = F.coalesce(F.col("_cancel"), F.when(nxt_open, F.date_sub(nxt_first, 1)))
    return g.select(*key, "plan_no", F.col("_s.ta_cfm_date").alias("first_date"), close.alias("close_date"),
                    F.col("_s.confirm_balance").alias("amount"),
                    F.when(F.col("_s._rank") == 0, "open").otherwise("instalment").alias("start_event"),
                    "instalments", "last_date", F.col("_s.agencyno").alias("agencyno"))


def terms(plans: DataFrame) -> DataFrame:
    """Contract term in months from the protocol prefix (distributor '002'), else 99 and open."""
    prefix = F.substring("protocolno", 1, 2)
    termed = (F.col("agencyno") == "002") & prefix.isin(*TERM_PREFIXES)
    return plans.withColumn("term", F.when(termed, prefix.cast("int")).otherwise(F.lit(99))).withColumn(
        "protocol_end_date", F.when(termed, month_end_after(F.col("first_date"), prefix.cast("int"))).otherwise(open_end()))
