"""Hand-computed cases for the attribution, FIFO, cost, plan, tree and feed formulas."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundloom.operators import attribution as A
from fundloom.operators import hierarchy as H
from fundloom.operators import saving_plans as P
from fundloom.sources import feeds as FD

RULE = "struct<priority:bigint,area_rule_id:string,ratio:double,dyn:boolean,sk_org:bigint,manager:bigint>"


def shares(spark, rules, policy):
    df = spark.createDataFrame([(rules,)], f"r array<{RULE}>")
    fold = A.priority_waterfall if policy == "priority" else A.tiered_waterfall
    out = df.select(A._with_remainder(fold(F.array_sort("r"))).alias("s")).collect()[0]["s"]
    return [(x["area_rule_id"], round(x["share"], 9)) for x in out]


def test_absolute_ratios_are_capped(spark):
    assert shares(spark, [(1, "a", 0.7, False, 1, None), (2, "b", 0.6, False, 2, None)], "priority") == [
        ("a", 0.7), ("b", 0.3)]


def test_remainder_is_unattributed(spark):
    assert shares(spark, [(1, "a", 0.25, False, 1, None)], "priority") == [("a", 0.25), (None, 0.75)]


def test_dynamic_tier_can_over_allocate(spark):
    rules = [(1, "a", 0.4, False, 1, None), (2, "b", 0.5, True, 2, None), (2, "c", 0.5, True, 3, None)]
    assert shares(spark, rules, "priority") == [("a", 0.4), ("b", 0.5), ("c", 0.3)]


def test_tiered_policy_takes_ratio_of_tier_start(spark):
    rules = [(1, "a", 0.4, False, 1, None), (2, "b", 0.5, False, 2, None), (2, "c", 0.5, False, 3, None)]
    assert shares(spark, rules, "tiered") == [("a", 0.4), ("b", 0.3), ("c", 0.3)]


def test_no_rule_leaves_everything_unattributed(spark):
    assert shares(spark, [], "priority") == [(None, 1.0)]


def _rules_frame(spark, sf0001, rows):
    schema = spark.read.parquet(f"{sf0001}/area_rules.parquet").schema
    blank = {f.name: None for f in schema.fields}
    data = [{**blank, **r} for r in rows]
    return spark.createDataFrame(data, schema)


def _empty_tree(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/org_tree.parquet").limit(0)


def test_holding_is_cut_where_a_rule_starts_and_ends(spark, sf0001):
    d = dt.date
    rules = _rules_frame(spark, sf0001, [dict(
        area_rule_id="R1", priority=1, sk_org=7, ratio=Decimal("0.60"), dk_anal_dymic="N", dk_org_tree="BRANCH",
        dk_custmngr_type="1", effective_from=d(2021, 1, 10), effective_to=d(2021, 1, 19))])
    facts = spark.createDataFrame(
        [(1, d(2021, 1, 1), d(2021, 2, 1))], "shr_chg_serialno long, effective_from date, effective_to date")
    facts = facts.select("*", *[F.lit(None).cast("string").alias(c) for c in
                                ("f_tano", "f_cserialno", "f_agencyno", "f_netno", "f_mkt", "f_share", "f_cust", "f_ptype")],
                         *[F.lit(None).cast("bigint").alias(c) for c in
                           ("f_account", "f_product", "f_tradeacco", "f_agency", "f_region")])
    tl = A.tree_timelines(_empty_tree(spark, sf0001))
    out = A.split_intervals(facts, ["shr_chg_serialno"], "effective_from", "effective_to", rules, tl)
    got = sorted((r["area_rule_id"] or "-", r["valid_from"], r["valid_to"], round(r["div_ratio"], 9))
                 for r in out.collect())
    assert got == [("-", d(2021, 1, 1), d(2021, 1, 10), 1.0), ("-", d(2021, 1, 10), d(2021, 1, 20), 0.4),
                   ("-", d(2021, 1, 20), d(2021, 2, 1), 1.0), ("R1", d(2021, 1, 10), d(2021, 1, 20), 0.6)]


POS = dict(sk_account=1, sk_tradeacco_reg=1, sk_product=1, share_class="A", agencyno="001", netno=None)
LOT_SCHEMA = ("lot_serialno long, sk_account long, sk_tradeacco_reg long, sk_product long, share_class string, "
              "agencyno string, netno string, ori_cserialno string, reg_date date, ori_shares decimal(17,2), "
              "ori_cost decimal(17,2)")
SALE_SCHEMA = ("trd_st_trx_serialno long, sk_account long, sk_tradeacco_reg long, sk_product long, share_class string, "
               "agencyno string, netno string, cserialno string, ta_cfm_date date, shares decimal(17,2), "
               "amount decimal(17,2), total_fare decimal(17,2), income_rule int, netvalue decimal(10,4)")


def _fifo(spark, sale_shares, sale_amount):
    d = dt.date
    p = tuple(POS.values())
    lots = spark.createDataFrame([(10, *p, "1", d(2020, 1, 1), Decimal(100), Decimal(100)),
                                  (11, *p, "2", d(2020, 2, 1), Decimal(50), Decimal(60))], LOT_SCHEMA)
    sales = spark.createDataFrame([(20, *p, "3", d(2020, 3, 1), Decimal(sale_shares), Decimal(sale_amount),
                                    Decimal(0), 1, None)], SALE_SCHEMA)
    return lots, sales


def _cost_frame(spark, rows):
    schema = ("trd_st_trx_serialno long, sk_account long, sk_tradeacco_reg long, sk_product long, trade_type string, "
              "shr_chg_dir int, income_rule int, ta_cfm_date date, requestno string, agencyno string, cserialno string, "
              "dk_bonus_type string, shares decimal(17,2), amount decimal(17,2), nav decimal(10,4), "
              "back_fare decimal(17,2), share_class string")
    return spark.createDataFrame(rows, schema)


def _plan_rows(spark, rows):
    schema = ("trd_st_trx_serialno long, sk_account long, sk_tradeacco_reg long, protocolno string, share_class string, "
              "sk_product long, agencyno string, trade_type string, ta_cfm_date date, confirm_balance decimal(17,2)")
    return spark.createDataFrame(rows, schema)


def test_plan_lapses_after_gap(spark):
    d = dt.date
    rows = [(i, 1, 1, "p", "A", 1, "001", "139", day, Decimal(100)) for i, day in
            enumerate([d(2021, 1, 15), d(2021, 4, 30), d(2021, 8, 2)])]
    out = sorted(P.infer(_plan_rows(spark, rows), 3, "2021-08-31").collect(), key=lambda r: r["plan_no"])
    assert [(r["first_date"], r["last_date"], r["close_date"]) for r in out] == [
        (d(2021, 1, 15), d(2021, 4, 30), d(2021, 7, 30)), (d(2021, 8, 2), d(2021, 8, 2), None)]


def test_plan_stays_open_within_deadline(spark):
    d = dt.date
    rows = [(1, 1, 1, "p", "A", 1, "001", "139", d(2021, 4, 8), Decimal(100)),
            (2, 1, 1, "p", "A", 1, "001", "139", d(2021, 7, 30), Decimal(10000))]
    out = P.infer(_plan_rows(spark, rows), 3, "2021-07-30").collect()
    assert len(out) == 1 and out[0]["close_date"] is None and float(out[0]["last_amount"]) == 10000.0


def test_plan_events_lifecycle(spark):
    d = dt.date
    ev = [("159", d(2021, 3, 1)), ("139", d(2021, 3, 5)), ("159", d(2021, 4, 10)), ("160", d(2021, 4, 20)),
          ("160", d(2021, 4, 21)), ("139", d(2021, 5, 5))]
    rows = [(i, 1, 1, "p", "A", 1, "002", t, day, Decimal(100)) for i, (t, day) in enumerate(ev)]
    out = sorted(P.lifecycle(_plan_rows(spark, rows)).collect(), key=lambda r: r["plan_no"])
    assert [(r["first_date"], r["close_date"], r["start_event"]) for r in out] == [
        (d(2021, 3, 1), d(2021, 4, 9), "open"), (d(2021, 4, 10), d(2021, 4, 20), "open"), (d(2021, 5, 5), None, "instalment")]


def test_repeated_open_of_a_day_is_ignored_with_its_cancels(spark):
    d = dt.date
    ev = [("159", d(2021, 3, 1)), ("159", d(2021, 3, 1)), ("160", d(2021, 3, 1))]
    rows = [(i, 1, 1, "p", "A", 1, "002", t, day, Decimal(100)) for i, (t, day) in enumerate(ev)]
    out = P.lifecycle(_plan_rows(spark, rows)).collect()
    assert [(r["first_date"], r["close_date"]) for r in out] == [(d(2021, 3, 1), None)]


def test_nested_set_bounds(spark):
    d = dt.date
    schema = ("sk_node long, sk_node_parent long, dk_tree string, node_code string, node_name string, node_level int, "
              "effective_from date, effective_to date")
    rows = [(n, p, "T", str(n), str(n), 1, d(2000, 1, 1), d(9999, 12, 31)) for n, p in [(1, None), (2, 1), (3, 1), (4, 2)]]
    # a cycle and an orphan, made up for the test: both must be dropped
    rows += [(8, 9, "T", "8", "8", 1, d(2000, 1, 1), d(9999, 12, 31)), (9, 8, "T", "9", "9", 1, d(2000, 1, 1), d(9999, 12, 31)),
             (5, 77, "T", "5", "5", 1, d(2000, 1, 1), d(9999, 12, 31))]
    out = {r["sk_node"]: (r["lval"], r["rval"]) for r in
           H.tree_bounds(spark.createDataFrame(rows, schema), "T", "2020-01-01").collect()}
    assert out == {1: (1, 8), 2: (2, 5), 4: (3, 4), 3: (6, 7)}


def test_implied_decimals_and_dates(spark):
    df = spark.createDataFrame([("0012345", "20210230", "20210228")], "n string, bad string, good string")
    r = df.select(FD.typed(F.col("n"), "ConfirmedVol", "N", 16, 2).alias("n"),
                  FD.typed(F.col("bad"), "TransactionCfmDate", "A", 8, 0).alias("bad"),
                  FD.typed(F.col("good"), "TransactionCfmDate", "A", 8, 0).alias("good")).collect()[0]
    assert r["n"] == Decimal("123.45") and r["bad"] == "20210230" and r["good"] == "2021-02-28"


@pytest.mark.parametrize("name,reason", [("李", "short"), ("张三!", "symbol"), ("王五5", "digit"), ("  赵六  ", None)])
def test_name_audit(spark, name, reason):
    from fundloom.operators.customers import name_reason
    df = spark.createDataFrame([(name, "1")], "n string, t string")
    assert df.select(name_reason(F.col("n"), F.col("t")).alias("r")).collect()[0]["r"] == reason


def test_institution_needs_five_digits_in_a_row(spark):
    from fundloom.operators.customers import name_reason
    df = spark.createDataFrame([("公司1234", "0"), ("公司12345", "0")], "n string, t string")
    assert [r["r"] for r in df.select(name_reason(F.col("n"), F.col("t")).alias("r")).collect()] == [None, "digit"]
