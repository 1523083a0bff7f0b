"""Cost states, live lots, savings plans and rule splits on small made-up tables."""

import pytest

from fundloom.plans import  saving_plans
from tests.made import rows, trade, write_tables
from tests.test_channels_regions import node
from tests.test_cost_steps import FUNDS


@pytest.fixture(scope="module")
def plans(sf0001, tmp_path_factory):
    event = lambda serial, code, day, amount=0: trade(serial, code, day, 1, amount, agencyno="002", protocolno="p")
    return write_tables(tmp_path_factory.mktemp("made") / "plans", sf0001, fund_products=FUNDS, fund_trades=[
        event(1, "059", "2022-03-01"), event(2, "039", "2022-03-05", 7), event(3, "059", "2022-04-10"), event(4, "060", "2022-04-20"),
        event(5, "060", "2022-04-21"), event(6, "039", "2022-05-05", 8),
    ])


def test_plans_from_events_and_their_instalments(spark, plans):
    found = saving_plans.plan_build(spark, plans)
    assert rows(found, "plan_no", "first_date", "close_date", "instalments", "source") == {
        (1, "2022-03-01", "2022-04-09", 1, "events"), (2, "2022-04-10", "2022-04-20", 0, "events"), (3, "2022-05-05", None, 1, "events")}
    assert rows(saving_plans.plan_trade_link(spark, plans)) == {(2, "p", 1), (6, "p", 3)}


def test_plans_by_month(spark, plans):
    assert rows(saving_plans.plan_monthly_active(spark, plans, "2022-03-01", "2022-06-01")) == {
        ("2022-03-01", "002", 1, 1, 0, 7), ("2022-04-01", "002", 0, 1, 2, 0), ("2022-05-01", "002", 1, 1, 0, 8),
        ("2022-06-01", "002", 1, 0, 0, 0)}
