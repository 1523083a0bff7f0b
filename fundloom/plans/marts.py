"""Customer metric jobs: segments, segment holdings, first purchases, buyer counts, metric rows."""

from __future__ import annotations

import calendar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundloom.functions.codes import PERSON, PURCHASE_TYPES, amount_band, month_start
from fundloom.operators import codes as C
from fundloom.operators import customers as CU
from fundloom.operators import hierarchy as H
from fundloom.operators.holdings import daily_holdings, holding_months, tasks_for_days, value_days
from fundloom.sources.history import add_dated_load, add_load, read_history
from fundloom.sources.tables import Warehouse

FULL_WINDOW = ("2019-01-01", "2023-12-31")
SEGMENT_TYPES = ("01", "02")


def _idno_regions(w: Warehouse) -> DataFrame:
    """Per kind of ID and its first four characters, the regions that its rules name, with their level-2 region over time."""
    tl = H.timelines(w.org_tree, ["REGION"]).filter("present")
    idx = F.array_position("levels", 2)
    tl = tl.select(F.col("sk_node").alias("_n"), F.col("valid_from").alias("_nf"), F.col("valid_to").alias("_nt"),
                   F.when(idx > 0, F.element_at("path", idx.cast("int"))).alias("_home"))
    r = w.region_rules.filter((F.col("dk_rg_split_code") == "IDNO") & F.col("sk_region").isNotNull()).select(
        F.col("dk_id_type").alias("_kind"), F.substring("bk_rg_split_code", 1, 4).alias("_start"), "sk_region",
        F.col("effective_from").alias("_rf"), F.col("effective_to").alias("_rt"))
    known = r.join(tl, F.col("sk_region") == F.col("_n")).select(
        "_kind", "_start", F.struct("sk_region", F.lit(False).alias("missing"), F.col("_home").alias("home"),
                                    F.greatest("_rf", "_nf").alias("since"), F.least("_rt", "_nt").alias("upto")).alias("_r"))
    # A region counts by its rule, also on days on which the tree does not have it.
    named = r.select("_kind", "_start", F.struct(
        "sk_region", F.lit(True).alias("missing"), F.lit(None).cast("bigint").alias("home"), F.col("_rf").alias("since"),
        F.col("_rt").alias("upto")).alias("_r"))
    return known.unionByName(named).groupBy("_kind", "_start").agg(F.collect_list("_r").alias("_regions"))


def _owners(w: Warehouse) -> DataFrame:
    """What an owner's segment depends on, besides the day and the value held."""
    person = F.col("dk_cust_type") == PERSON
    inv = w.investors.select(
        F.col("sk_invpty").alias("_i"), F.when(person, CU.sex_of(F.col("idno"))).otherwise("U").alias("sex"), "birthday",
        F.coalesce(person, F.lit(False)).alias("_person"), F.when(person, F.col("dk_id_type")).alias("_id_type"),
        F.when(person, F.substring("idno", 1, 4)).alias("_id_start"))
    opened = w.trade_accounts.groupBy(F.col("sk_invpty").alias("_i")).agg(F.min("open_date").alias("_first_open"))
    return inv.join(opened, "_i", "full_outer")


def _with_regions(df: DataFrame, w: Warehouse) -> DataFrame:
    return df.join(F.broadcast(_idno_regions(w)), (F.col("_id_type") == F.col("_kind")) & (F.col("_id_start") == F.col("_start")),
                   "left")


def _segment() -> list[Column]:
    """An owner's segment on ``nav_date``, but for the value band."""
    day = F.col("nav_date")
    region = F.array_min(F.filter("_regions", lambda r: day.between(r["since"], r["upto"])))["home"]
    return [F.coalesce("sex", F.lit("U")).alias("sex"),
            F.when(F.col("_person"), CU.age_band(F.col("birthday"), day)).otherwise(0).cast("int").alias("age_band"),
            CU.tenure_band(F.col("_first_open"), day).cast("int").alias("tenure_band"),
            F.coalesce(region, F.lit(-1).cast("bigint")).alias("sk_region")]


def _daily_values(days: DataFrame, *more: str) -> DataFrame:
    return days.groupBy("sk_invpty", *more, "nav_date").agg(F.sum("market_value").cast("decimal(27,2)").alias("value"))


def segments_daily(w: Warehouse, window: tuple[str, str]) -> DataFrame:
    """Daily holdings of product types 01/02 with each owner's segment on that day, dealt by product and month.

    Days are shuffled only as lists: to find an owner's value they travel as the prices of a month, and its value bands come
    back as one set of days (bits of a number) per month and band.
    """
    nav = w.fund_nav.filter(F.col("ta_nav_date").between(*window))
    held = w.share_balances.filter(F.col("sk_invpty").isNotNull())
    cut = lambda b: holding_months(b, w.fund_products, *window).filter(F.col("product_type").isin(*SEGMENT_TYPES))
    tasks = tasks_for_days(cut(held))
    day_bit = F.expr("shiftleft(1, day(nav_date) - 1)")
    bands = _daily_values(value_days(cut(held), nav, "sk_invpty", tasks), "month").groupBy(
        F.col("sk_invpty").alias("_o"), F.col("month").alias("_m"), amount_band(F.col("value")).cast("int").alias("value_band")).agg(
        F.bit_or(day_bit).alias("_days"))
    months = cut(held.join(_owners(w), F.col("sk_invpty") == F.col("_i"), "left"))
    months = months.join(bands, (F.col("sk_invpty") == F.col("_o")) & (F.col("month") == F.col("_m")))
    days = value_days(_with_regions(months, w), nav, tasks=tasks).filter(F.col("_days").bitwiseAND(day_bit) != 0)
    return days.select("nav_date", "month", "sk_product", "agencyno", "sk_invpty", "shares", "market_value", "value_band", *_segment())


def customer_segments(spark: SparkSession, base: str, as_of: str = "2023-12-29") -> DataFrame:
    """Holding customers on a date segmented by sex, age, tenure, value and home region."""
    w = Warehouse(spark, base)
    days = daily_holdings(w.share_balances, w.fund_nav, w.fund_products, as_of, as_of).filter(
        F.col("product_type").isin(*SEGMENT_TYPES) & (F.col("nav_date") == F.lit(as_of).cast("date")) & F.col("sk_invpty").isNotNull())
    owners = _daily_values(days).join(_owners(w), F.col("sk_invpty") == F.col("_i"), "left")
    return _with_regions(owners.withColumnRenamed("sk_invpty", "_o"), w).select(
        F.col("_o").alias("sk_invpty"), *_segment(), amount_band(F.col("value")).cast("int").alias("value_band"), "value").select(
        "sk_invpty", "sex", "age_band", "tenure_band", "value_band", "sk_region", "value")


def _segment_groups(s: DataFrame, with_agency: bool) -> DataFrame:
    keys = ["nav_date", "sk_product"] + (["agencyno"] if with_agency else []) + [
        "sex", "age_band", "tenure_band", "value_band", "sk_region"]
    g = s.groupBy("month", *keys).agg(F.sum("shares").cast("decimal(27,2)").alias("shares"),
                             F.sum("market_value").cast("decimal(27,2)").alias("market_value"),
                             F.countDistinct("sk_invpty").alias("owners"))
    if not with_agency:
        g = g.withColumn("agencyno", F.lit(None).cast("string"))
    return g.select("nav_date", "sk_product", "agencyno", "sex", "age_band", "tenure_band", "value_band", "sk_region",
                    "shares", "market_value", "owners")


def holdings_by_segment(spark: SparkSession, base: str, window: tuple[str, str] = FULL_WINDOW) -> DataFrame:
    """Daily shares, value and owners by product, distributor and customer segment."""
    return _segment_groups(segments_daily(Warehouse(spark, base), window), True)


def holdings_by_segment_all_channels(spark: SparkSession, base: str, window: tuple[str, str] = FULL_WINDOW) -> DataFrame:
    """The daily segment holdings without the distributor dimension."""
    return _segment_groups(segments_daily(Warehouse(spark, base), window), False)


def store_segments(df: DataFrame, store: str, window: tuple[str, str]) -> None:
    """Store daily segment holdings by month, in place of all stored days of ``window``."""
    add_dated_load(df, store, "nav_date", *window)


def stored_segments(spark: SparkSession, store: str) -> DataFrame | None:
    stored = read_history(spark, store, "nav_date")
    return None if stored is None else stored.drop("month")


def _purchases(w: Warehouse, lo: str | None = None, hi: str | None = None, before: str | None = None) -> DataFrame:
    t = C.translate(w.successful_trades(), w.code_dict, "business_code", "TRADE_TYPE", "trade_type").filter(
        F.col("trade_type").isin(*PURCHASE_TYPES))
    p = w.fund_products.filter(F.col("product_type").isin(*SEGMENT_TYPES)).select(F.col("sk_product").alias("_p"))
    t = t.join(p, F.col("sk_product") == F.col("_p"), "left_semi")
    if lo is not None:
        t = t.filter(F.col("ta_cfm_date") >= F.lit(lo).cast("date"))
    if hi is not None:
        t = t.filter(F.col("ta_cfm_date") <= F.lit(hi).cast("date"))
    if before is not None:
        t = t.filter(F.col("ta_cfm_date") < F.lit(before).cast("date"))
    return t


def first_purchase_table(w: Warehouse, purchases: DataFrame) -> DataFrame:
    firsts = purchases.groupBy("sk_invpty").agg(
        F.min("ta_cfm_date").alias("first_date"),
        F.min_by("sk_product", F.struct("ta_cfm_date", "trd_st_trx_serialno")).alias("first_product"))
    inv = w.investors.select("sk_invpty", "dk_id_type", "idno")
    j = firsts.join(inv, "sk_invpty")
    best = j.groupBy("dk_id_type", "idno").agg(F.max_by(F.struct("sk_invpty", "first_date", "first_product"),
                                                        F.col("sk_invpty")).alias("_b"))
    return best.select("dk_id_type", "idno", F.col("_b.sk_invpty").alias("sk_invpty"),
                       F.col("_b.first_date").alias("first_date"), F.col("_b.first_product").alias("first_product"))


def first_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's first purchase, the highest surrogate kept per business key."""
    w = Warehouse(spark, base)
    return first_purchase_table(w, _purchases(w))


def merge_first_purchases(known: DataFrame, fresh: DataFrame) -> DataFrame:
    """Known customers keep their surrogate and product and take the earlier date; new ones are added."""
    known, fresh = known.alias("k"), fresh.alias("f")
    j = known.join(fresh, ["dk_id_type", "idno"], "full_outer")
    in_known = F.col("k.sk_invpty").isNotNull()
    return j.select("dk_id_type", "idno",
                    F.when(in_known, F.col("k.sk_invpty")).otherwise(F.col("f.sk_invpty")).alias("sk_invpty"),
                    F.when(in_known & F.col("f.first_date").isNotNull(), F.least("k.first_date", "f.first_date"))
                    .when(in_known, F.col("k.first_date")).otherwise(F.col("f.first_date")).alias("first_date"),
                    F.when(in_known, F.col("k.first_product")).otherwise(F.col("f.first_product")).alias("first_product"))


def first_purchase_merge(spark: SparkSession, base: str, t: str = "2023-01-01", w2: str = "2023-12-31") -> DataFrame:
    """Merge first purchases seen in [t, w2] into those known before t."""
    w = Warehouse(spark, base)
    return merge_first_purchases(first_purchase_table(w, _purchases(w, before=t)),
                                 first_purchase_table(w, _purchases(w, lo=t, hi=w2)))


def load_first_purchases(spark: SparkSession, base: str, store: str, window: tuple[str, str] | None = None) -> None:
    """Store the first purchases of all trades anew, or merge those of a window of dates into the stored ones."""
    w, stored = Warehouse(spark, base), stored_first_purchases(spark, store)
    found = first_purchase_table(w, _purchases(w, *window or ()))
    add_load(found if window is None or stored is None else merge_first_purchases(stored, found), store)


def stored_first_purchases(spark: SparkSession, store: str) -> DataFrame | None:
    return read_history(spark, store, None)


def _band_spans(w: Warehouse, last_month: str) -> DataFrame:
    """Per customer, the months from which a band holds until the next purchase month."""
    p = _purchases(w, hi=F_last_day(last_month))
    m = p.groupBy("sk_invpty", month_start(F.col("ta_cfm_date")).alias("month")).agg(
        F.sum("confirm_balance").alias("_amt"))
    wc = Window.partitionBy("sk_invpty").orderBy("month")
    m = m.withColumn("total", F.sum("_amt").over(wc.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "band", amount_band(F.col("total")).cast("int")).withColumn("until", F.lead("month").over(wc))
    return m


def F_last_day(month: str) -> str:
    y, mo = int(month[:4]), int(month[5:7])
    return f"{y:04d}-{mo:02d}-{calendar.monthrange(y, mo)[1]:02d}"


def cumulative_buyers(spark: SparkSession, base: str, first_month: str = "2019-01-01",
                      last_month: str = "2023-12-01") -> DataFrame:
    """Distinct buyers per month-end report date and band of cumulative purchases.

    Each customer contributes +1 to a band from the month a purchase moves
    the total into it and -1 from the month it moves out; a running sum of
    these events per band gives the count at every report date, so the
    customers are never re-scanned per date.
    """
    w = Warehouse(spark, base)
    m = _band_spans(w, last_month)
    ev = m.select("month", "band", F.lit(1).alias("d")).unionByName(
        m.filter(F.col("until").isNotNull()).select(F.col("until").alias("month"), "band", F.lit(-1).alias("d")))
    per = ev.groupBy("band", "month").agg(F.sum("d").alias("d"))
    wb = Window.partitionBy("band").orderBy("month")
    per = per.withColumn("buyers", F.sum("d").over(wb.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "next", F.lead("month").over(wb))
    lo, hi = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    span_hi = F.least(F.coalesce(F.add_months("next", -1), hi), hi)
    span_lo = F.greatest("month", lo)
    out = per.filter(span_lo <= span_hi).select(
        "band", "buyers", F.explode(F.sequence(span_lo, span_hi, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return out.filter(F.col("buyers") > 0).select(F.last_day("m").alias("report_date"), "band",
                                                  F.col("buyers").cast("bigint").alias("buyers"))


def approx_cumulative_buyers(spark: SparkSession, base: str, first_month: str = "2019-01-01",
                             last_month: str = "2023-12-01", rsd: float = 0.01) -> DataFrame:
    """Cumulative buyers per report date and band, counted with HyperLogLog sketches.

    Each (report date, band) group keeps a fixed-size sketch that partial
    aggregates merge, so one band holding most customers costs no more memory
    than a small one.  ``rsd`` is the relative standard deviation (1%).
    """
    w = Warehouse(spark, base)
    m = _band_spans(w, last_month)
    lo, hi = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    span_lo = F.greatest("month", lo)
    span_hi = F.least(F.coalesce(F.add_months("until", -1), hi), hi)
    rows = m.filter(span_lo <= span_hi).select(
        "sk_invpty", "band", F.explode(F.sequence(span_lo, span_hi, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return rows.groupBy(F.last_day("m").alias("report_date"), "band").agg(
        F.approx_count_distinct("sk_invpty", rsd).cast("double").alias("approx_buyers"))


def metric_rows(spark: SparkSession, base: str) -> DataFrame:
    """Buyer counts and December 2023 segment holdings as rows of the shared metric table."""
    b = cumulative_buyers(spark, base).select(
        F.lit("ACCU_BUYERS").alias("metric_code"), F.lit("accumulated buyers").alias("metric_name"),
        F.col("report_date").alias("stat_date"), F.col("band").alias("value_band"),
        F.col("buyers").cast("double").alias("value"))
    h = holdings_by_segment_all_channels(spark, base, ("2023-12-01", "2023-12-31")).select(
        F.lit("HOLD_VALUE").alias("metric_code"), F.lit("holding value").alias("metric_name"),
        F.col("nav_date").alias("stat_date"), "sk_product", "sex", "age_band", "tenure_band", "value_band", "sk_region",
        F.col("market_value").cast("double").alias("value"))
    u = b.unionByName(h, allowMissingColumns=True).withColumn("sk_agency", F.lit(None).cast("bigint"))
    return u.select("metric_code", "metric_name", "stat_date", F.col("sk_product").cast("bigint"), "sk_agency", "sex",
                    F.col("age_band").cast("int"), F.col("tenure_band").cast("int"), F.col("value_band").cast("int"),
                    F.col("sk_region").cast("bigint"), "value")


def store_metrics(rows: DataFrame, store: str, metrics: list[str], window: tuple[str, str]) -> None:
    """Store metric rows in place of what is stored of these metrics for the days of ``window``; other metrics stay."""
    spark = rows.sparkSession
    days = F.explode(F.sequence(*(F.lit(day).cast("date") for day in window)))
    keys = spark.createDataFrame([(m,) for m in metrics], "metric_code string").select("metric_code", days.alias("stat_date"))
    covered = F.col("metric_code").isin(metrics) & F.col("stat_date").between(*(F.lit(day).cast("date") for day in window))
    add_load(rows.filter(covered), store, keys=keys)


def stored_metrics(spark: SparkSession, store: str) -> DataFrame | None:
    return read_history(spark, store, "stat_date")


def customer_name_audit(spark: SparkSession, base: str) -> DataFrame:
    """Investor names that are too short, contain symbols or digits."""
    return CU.audit_names(Warehouse(spark, base).investors)


def investor_standardise(spark: SparkSession, base: str) -> DataFrame:
    """Investor contact fields and codes standardised for matching."""
    return CU.standardise(Warehouse(spark, base).investors)
