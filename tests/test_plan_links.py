"""Events of savings plans and the plans they belong to, on made-up plans and on whole tables."""

import datetime as dt

from fundloom.plans import saving_plans


def test_events_link_to_the_plan_of_their_day(spark):
    day = lambda n: dt.date(2023, 1, n)
    key = "sk_account long, sk_tradeacco_reg long, protocolno string, share_class string, sk_product long"
    plans = [(1, 1, "p", None, 1, 1, day(2), day(9)), (1, 1, "p", None, 1, 2, day(12), None)]
    events = [(10, "159", 2), (11, "159", 2), (12, "139", 5), (13, "160", 9), (14, "160", 10), (15, "139", 30)]
    rows = [(serial, kind, 1, 1, "p", None, 1, day(n)) for serial, kind, n in events] + [(16, "139", 1, 1, "q", None, 1, day(5))]
    found = saving_plans._link(
        spark.createDataFrame(rows, f"trd_st_trx_serialno long, trade_type string, {key}, ta_cfm_date date"),
        spark.createDataFrame(plans, f"{key}, plan_no int, first_date date, close_date date"),
    )
    assert {r.trd_st_trx_serialno: r.plan_no for r in found.collect()} == {10: 1, 11: 1, 12: 1, 13: 1, 14: None, 15: 2, 16: None}


def test_instalments_have_the_same_plan_in_both_lists(spark, sf0001):
    events = saving_plans.plan_trade_link_events(spark, sf0001).collect()
    links = {r.trd_st_trx_serialno: r.plan_no for r in saving_plans.plan_trade_link(spark, sf0001).collect()}
    assert {r.trd_st_trx_serialno: r.plan_no for r in events if r.trade_type == "139"} == links
    assert {r.trade_type for r in events} == {"139", "159", "160"} and len({r.trd_st_trx_serialno for r in events}) == len(events)
