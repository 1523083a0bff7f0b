"""Recurring investment plan jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.codes import PLAN_CANCEL_TYPE, PLAN_INSTALMENT_TYPE, PLAN_OPEN_TYPE, month_start
from fundloom.operators import saving_plans as P
from fundloom.session import materialize
from fundloom.sources.history import add_load, read_history
from fundloom.sources.tables import Warehouse

AS_OF = "2023-12-31"


def _instalments(w: Warehouse) -> DataFrame:
    return P.plan_trades(w.trades(), w.code_dict, (PLAN_INSTALMENT_TYPE,))


def plan_inference(spark: SparkSession, base: str, gap_months: int = 3, as_of: str = AS_OF,
                   explicit: tuple[str, ...] = P.EXPLICIT_DISTRIBUTORS) -> DataFrame:
    """Plans grouped from instalments by an inactivity gap in months."""
    i = _instalments(Warehouse(spark, base)).filter(~F.col("agencyno").isin(*explicit))
    out = P.infer(i, gap_months, as_of)
    return out.select(*P.PLAN_KEY, "plan_no", "first_date", "first_amount", "last_date", "last_amount",
                      F.col("ration_day").cast("int"), "instalments", "close_date")


def plan_event_lifecycle(spark: SparkSession, base: str,
                         explicit: tuple[str, ...] = P.EXPLICIT_DISTRIBUTORS) -> DataFrame:
    """Plans from explicit open, instalment and cancel events."""
    w = Warehouse(spark, base)
    e = P.plan_trades(w.trades(), w.code_dict, (PLAN_OPEN_TYPE, PLAN_INSTALMENT_TYPE, PLAN_CANCEL_TYPE)).filter(
        F.col("agencyno").isin(*explicit))
    return P.lifecycle(e).select(*P.PLAN_KEY, "plan_no", "first_date", "close_date", "amount", "start_event",
                                 "instalments")


def build(spark: SparkSession, base: str, gap_months: int = 3, as_of: str = AS_OF,
          explicit: tuple[str, ...] = P.EXPLICIT_DISTRIBUTORS) -> DataFrame:
    w = Warehouse(spark, base)
    e = P.plan_trades(w.trades(), w.code_dict, (PLAN_OPEN_TYPE, PLAN_INSTALMENT_TYPE, PLAN_CANCEL_TYPE)).filter(
        F.col("agencyno").isin(*explicit))
    ev = P.lifecycle(e).select(*P.PLAN_KEY, "plan_no", "agencyno", "first_date", "close_date", "amount", "last_date",
                               "instalments", F.lit("events").alias("source"))
    i = _instalments(w).filter(~F.col("agencyno").isin(*explicit))
    gp = P.infer(i, gap_months, as_of).select(*P.PLAN_KEY, "plan_no", "agencyno", "first_date", "close_date",
                                              F.col("first_amount").alias("amount"), "last_date", "instalments",
                                              F.lit("gaps").alias("source"))
    return P.terms(ev.unionByName(gp))


def plan_build(spark: SparkSession, base: str, gap_months: int = 3, as_of: str = AS_OF,
               explicit: tuple[str, ...] = P.EXPLICIT_DISTRIBUTORS) -> DataFrame:
    """The plan table: event-built plans for explicit distributors, gap-inferred for the rest."""
    return build(spark, base, gap_months, as_of, explicit).select(*P.PLAN_KEY, "plan_no", "agencyno", "first_date", "close_date", "amount",
                                     "last_date", "instalments", "term", "protocol_end_date", "source")


def write_plans(df: DataFrame, target: str) -> None:
    """Replace the whole plan table."""
    df.write.mode("overwrite").parquet(target)


def plan_terms(spark: SparkSession, base: str) -> DataFrame:
    """Each plan's contractual term and end date from its protocol number."""
    return build(spark, base).select(*P.PLAN_KEY, "plan_no", "term", "protocol_end_date")


def _link(events: DataFrame, plans: DataFrame) -> DataFrame:
    """Each event with the number of the plan that covers its day, or null."""
    i = events.select("trd_st_trx_serialno", "trade_type", *P.PLAN_KEY, "ta_cfm_date")
    p = plans.select(*[F.col(c).alias(f"_p_{c}") for c in P.PLAN_KEY], "plan_no", "first_date", "close_date")
    cond = None
    for c in P.PLAN_KEY:
        x = F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        cond = x if cond is None else cond & x
    cond = cond & (F.col("ta_cfm_date") >= F.col("first_date")) & (
        F.col("close_date").isNull() | (F.col("ta_cfm_date") <= F.col("close_date")))
    j = i.join(p, cond, "left")
    return j.groupBy("trd_st_trx_serialno", "trade_type", "protocolno").agg(F.min("plan_no").alias("plan_no"))


def plan_trade_link(spark: SparkSession, base: str) -> DataFrame:
    """Each instalment trade with the plan it belongs to."""
    return _link(_instalments(Warehouse(spark, base)), build(spark, base)).drop("trade_type")


def plan_trade_link_events(spark: SparkSession, base: str) -> DataFrame:
    """Each open, instalment and cancel with the plan it belongs to; null for a day that no plan covers."""
    w = Warehouse(spark, base)
    events = P.plan_trades(w.trades(), w.code_dict, (PLAN_OPEN_TYPE, PLAN_INSTALMENT_TYPE, PLAN_CANCEL_TYPE))
    return _link(events, build(spark, base))


def plan_monthly_active(spark: SparkSession, base: str, first_month: str = "2019-01-01",
                        last_month: str = "2023-12-01") -> DataFrame:
    """Per month and distributor: plans active at month end, started, closed, and instalments paid."""
    w = Warehouse(spark, base)
    plans = build(spark, base)
    lo, hi = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    last_active = F.when(F.col("close_date").isNull(), hi).otherwise(
        F.when(F.col("close_date") >= F.last_day("close_date"), month_start(F.col("close_date")))
        .otherwise(F.add_months(month_start(F.col("close_date")), -1)))
    a_lo, a_hi = F.greatest(month_start(F.col("first_date")), lo), F.least(last_active, hi)
    active = (plans.filter(a_lo <= a_hi).select("agencyno", F.explode(F.sequence(a_lo, a_hi, F.expr("INTERVAL 1 MONTH")))
                                                .alias("month"))
              .groupBy("month", "agencyno").agg(F.count(F.lit(1)).alias("active")))
    started = plans.select("agencyno", month_start(F.col("first_date")).alias("month")).filter(
        F.col("month").between(lo, hi)).groupBy("month", "agencyno").agg(F.count(F.lit(1)).alias("started"))
    closed = plans.filter(F.col("close_date").isNotNull()).select("agencyno", month_start(F.col("close_date")).alias("month")).filter(
        F.col("month").between(lo, hi)).groupBy("month", "agencyno").agg(F.count(F.lit(1)).alias("closed"))
    have = plans.select("agencyno").distinct()
    paid = (_instalments(w).join(have, "agencyno", "left_semi")
            .select("agencyno", month_start(F.col("ta_cfm_date")).alias("month"), "confirm_balance")
            .filter(F.col("month").between(lo, hi)).groupBy("month", "agencyno")
            .agg(F.sum("confirm_balance").cast("decimal(27,2)").alias("paid")))
    j = active.join(started, ["month", "agencyno"], "full_outer").join(closed, ["month", "agencyno"], "full_outer").join(
        paid, ["month", "agencyno"], "full_outer")
    out = j.select("month", "agencyno", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
                   F.coalesce("started", F.lit(0)).cast("bigint").alias("started"),
                   F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
                   F.coalesce("paid", F.lit(0)).cast("decimal(27,2)").alias("paid"))
    return out.filter((F.col("active") + F.col("started") + F.col("closed") > 0) | (F.col("paid") != 0))


REPLAY_KEY = P.PLAN_KEY + ["agencyno"]
STORED_PLAN = [*REPLAY_KEY, "plan_no", "first_date", "first_amount", "last_date", "last_amount", "ration_day", "instalments",
               "close_date"]


def _replay(stored: DataFrame, instalments: DataFrame, window: tuple[str, str], gap_months: int) -> tuple[DataFrame, DataFrame]:
    """Stored plans that a window leaves alone, and those inferred again from all later instalments up to its end."""
    start = F.lit(window[0]).cast("date")
    # A plan closes on the last workday of its deadline's month; an instalment up to the month's end still counts.
    kept = stored.filter(F.col("close_date").isNotNull() & (F.last_day("close_date") < start) & (F.col("first_date") < start))
    last_kept = kept.groupBy(*REPLAY_KEY).agg(F.max("plan_no").alias("_kept"), F.max("last_date").alias("_kept_last"))
    lk = last_kept.select(*[F.col(c).alias(f"_k_{c}") for c in REPLAY_KEY], "_kept", "_kept_last")
    cond = None
    for c in REPLAY_KEY:
        x = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = x if cond is None else cond & x
    rows = (instalments.filter(F.col("ta_cfm_date") <= F.lit(window[1]).cast("date")).join(lk, cond, "left")
            .filter(F.col("_kept_last").isNull() | (F.col("ta_cfm_date") > F.col("_kept_last")))
            .drop(*[f"_k_{c}" for c in REPLAY_KEY], "_kept", "_kept_last"))
    redo = P.infer(rows, gap_months, window[1], REPLAY_KEY).join(lk, cond, "left").withColumn(
        "plan_no", (F.col("plan_no") + F.coalesce("_kept", F.lit(0))).cast("int"))
    return kept.select(*STORED_PLAN), redo.select(*STORED_PLAN)


def plan_replay_window(spark: SparkSession, base: str, window: tuple[str, str] = ("2023-01-01", "2023-12-31"),
                       gap_months: int = 3) -> DataFrame:
    """Replay plans from a window start after late instalments.

    Stored plans (inferred from instalments before the window, as of the day
    before it) that closed before the window stay; plans opened since are
    dropped and plans closed since reopen: their instalments and the
    window's are inferred again and numbered after the kept plans.
    """
    i = _instalments(Warehouse(spark, base))
    day_before = (date.fromisoformat(window[0]) - timedelta(days=1)).isoformat()
    stored = P.infer(i.filter(F.col("ta_cfm_date") < F.lit(window[0]).cast("date")), gap_months, day_before, REPLAY_KEY)
    kept, redo = _replay(stored, i, window, gap_months)
    return kept.unionByName(redo).select(*REPLAY_KEY, "plan_no", "first_date", "last_date", "close_date")


def load_plans(spark: SparkSession, base: str, store: str, window: tuple[str, str], gap_months: int = 3) -> None:
    """Bring the stored plans to the end of ``window`` by instalments from its start on.

    Of each plan key, only the plans from the first changed one on are written.  After late instalments, start the window on
    the earliest of their dates.
    """
    instalments = _instalments(Warehouse(spark, base))
    stored = stored_plans(spark, store)
    if stored is None:
        upto = instalments.filter(F.col("ta_cfm_date") <= F.lit(window[1]).cast("date"))
        add_load(P.infer(upto, gap_months, window[1], REPLAY_KEY).select(*STORED_PLAN), store)
        return
    kept, redo = _replay(stored, instalments, window, gap_months)
    new, old = materialize(redo), stored.select(*STORED_PLAN).exceptAll(kept)
    changed = materialize(new.exceptAll(old).unionByName(old.exceptAll(new)).groupBy(*REPLAY_KEY).agg(
        F.min("first_date").alias("since")))
    if changed.isEmpty():
        return
    start = changed.select(F.struct(*REPLAY_KEY).alias("_key"), F.col("since").alias("_since"))
    rows = new.join(start, (F.struct(*REPLAY_KEY) == F.col("_key")) & (F.col("first_date") >= F.col("_since")), "left_semi")
    add_load(rows, store, keys=changed)


def stored_plans(spark: SparkSession, store: str) -> DataFrame | None:
    return read_history(spark, store, "first_date")
