"""Segments and holdings of customers on small made-up tables."""

import pytest

from fundloom.operators import holdings
from fundloom.plans import marts, warehouse
from tests.made import rows, write_tables
from tests.test_channels_regions import ALWAYS, node

DAY = "2022-01-04"


@pytest.fixture(scope="module")
def base(sf0001, tmp_path_factory):
    held = lambda number, owner, fund, shares, agency: {
        "shr_chg_serialno": number, "sk_tradeacco_reg": owner, "sk_invpty": owner, "sk_product": fund, "shares": shares,
        "agencyno": agency} | ALWAYS
    idno = lambda region, kind: {
        "dk_rg_split_code": "IDNO", "dk_rg_split_method": "2", "bk_rg_split_code": "110199", "sk_region": region, "dk_id_type": kind} | ALWAYS
    return write_tables(
        tmp_path_factory.mktemp("made") / "marts", sf0001,
        fund_products=[{"sk_product": 1, "product_type": "01", "currency": "1"}, {"sk_product": 4, "product_type": "04", "currency": "2"}],
        fund_nav=[{"sk_product": fund, "ta_nav_date": DAY, "bus_date": DAY, "net_value": 1} for fund in (1, 4)],
        org_tree=[node("REGION", 1, "CN", 1), node("REGION", 2, "11", 2, 1), node("REGION", 3, "1101", 3, 2)],
        region_rules=[idno(3, "1"), idno(1, "2")],
        # Made-up identity numbers: the last digit but one tells the sex.
        investors=[
            {"sk_invpty": 1, "dk_cust_type": "1", "dk_id_type": "1", "idno": "11010119900104001X", "birthday": "1990-01-04"},
            {"sk_invpty": 2, "dk_cust_type": "0", "dk_id_type": "1", "idno": "11010119900104001X", "birthday": "1990-01-04"},
            {"sk_invpty": 3, "dk_cust_type": "1"},
            {"sk_invpty": 4, "dk_cust_type": "1", "dk_id_type": "1", "idno": "990101199001040020", "birthday": "2023-01-01"},
        ],
        trade_accounts=[
            {"sk_tradeacco_reg": 1, "sk_invpty": 1, "open_date": "2021-12-05"},  # 30 days: one month
            {"sk_tradeacco_reg": 2, "sk_invpty": 2, "open_date": "2021-10-05"},  # 91 days: just over three months
            {"sk_tradeacco_reg": 3, "sk_invpty": 3, "open_date": "2021-10-05"},
        ],
        share_balances=[
            held(1, 1, 1, 4000, "A01"), held(2, 1, 1, 6000, "B02"), held(3, 2, 1, 10001, "A01"), held(4, 3, 4, 5, "A01"),
            held(5, 4, 1, 1, "A01"),
        ])


def test_segments_of_persons_and_others(spark, base):
    assert rows(marts.customer_segments(spark, base, DAY)) == {
        (1, "M", 3, 2, 1, 2, 10000), (2, "U", 0, 3, 2, -1, 10001), (4, "F", 0, 0, 1, -1, 1)}


def test_holdings_by_segment_with_and_without_distributor(spark, base):
    person, other, unknown = ("M", 3, 2, 1, 2), ("U", 0, 3, 2, -1), ("F", 0, 0, 1, -1)
    assert rows(marts.holdings_by_segment(spark, base, (DAY, DAY))) == {
        (DAY, 1, "A01", *person, 4000, 4000, 1), (DAY, 1, "B02", *person, 6000, 6000, 1), (DAY, 1, "A01", *other, 10001, 10001, 1),
        (DAY, 1, "A01", *unknown, 1, 1, 1)}
    assert rows(marts.holdings_by_segment_all_channels(spark, base, (DAY, DAY))) == {
        (DAY, 1, None, *person, 10000, 10000, 1), (DAY, 1, None, *other, 10001, 10001, 1), (DAY, 1, None, *unknown, 1, 1, 1)}


def test_flat_holdings_name_owner_and_fund(spark, base):
    assert rows(warehouse.flat_holdings_load(spark, base, (DAY, DAY))) == {
        (1, DAY, 1, "1", "01", "1", 4000, 4000), (2, DAY, 1, "1", "01", "1", 6000, 6000), (3, DAY, 2, "0", "01", "1", 10001, 10001),
        (4, DAY, 3, "1", "04", "2", 5, None), (5, DAY, None, None, "01", "1", 1, 1)}


@pytest.fixture(scope="module")
def moving(sf0001, tmp_path_factory):
    """Two funds of one owner, whose value passes 10,000 on single days only."""
    days = ["2022-01-28", "2022-01-31", "2022-02-01", "2022-02-02"]
    held = lambda number, fund, shares: {"shr_chg_serialno": number, "sk_tradeacco_reg": 1, "sk_invpty": 1, "sk_product": fund,
                                         "shares": shares, "agencyno": "A01"} | ALWAYS
    return write_tables(
        tmp_path_factory.mktemp("made") / "moving", sf0001,
        fund_products=[{"sk_product": fund, "product_type": "01", "currency": "1"} for fund in (1, 2)],
        fund_nav=[{"sk_product": fund, "ta_nav_date": day, "bus_date": day, "net_value": price if fund == 1 else 1}
                  for fund in (1, 2) for day, price in zip(days, (1, 2, 1, 2))],
        investors=[{"sk_invpty": 1, "dk_cust_type": "0"}], share_balances=[held(1, 1, 6000), held(2, 2, 1000)])


@pytest.mark.parametrize("query", [marts.holdings_by_segment, marts.holdings_by_segment_all_channels])
def test_value_bands_follow_the_day_and_days_are_not_shuffled(spark, moving, query, monkeypatch):
    monkeypatch.setattr(holdings, "DAYS_A_TASK", 10)
    found = query(spark, moving)
    assert rows(found, "nav_date", "sk_product", "value_band", "market_value") == {
        ("2022-01-28", 1, 1, 6000), ("2022-01-31", 1, 2, 12000), ("2022-02-01", 1, 1, 6000), ("2022-02-02", 1, 2, 12000),
        ("2022-01-28", 2, 1, 1000), ("2022-01-31", 2, 2, 1000), ("2022-02-01", 2, 1, 1000), ("2022-02-02", 2, 2, 1000)}
    assert grouped_without_a_shuffle(found)


def grouped_without_a_shuffle(found):
    """Whether no shuffle follows the step that makes days from months."""
    plan = found._jdf.queryExecution().executedPlan().toString()
    return "Exchange" not in plan[:plan.index("Generate inline")]


def test_daily_sums_of_a_fund_need_no_shuffle_of_days(spark, moving, monkeypatch):
    monkeypatch.setattr(holdings, "DAYS_A_TASK", 10)
    found = warehouse.product_daily_aum(spark, moving)
    assert rows(found.filter("sk_product = 1"), "nav_date", "market_value", "holders") == {
        ("2022-01-28", 6000, 1), ("2022-01-31", 12000, 1), ("2022-02-01", 6000, 1), ("2022-02-02", 12000, 1)}
    assert grouped_without_a_shuffle(found)
