"""A waterfall gives the same shares however many rules each of its rounds visits; chains follow a node's own ancestors."""

import pytest
from pyspark.sql import functions as F

from fundloom.operators import attribution as A
from fundloom.operators import hierarchy as H
from fundloom.sources.tables import Warehouse
from tests.made import rows, trade, write_tables
from tests.test_channels_regions import ALWAYS, node
from tests.test_cost_steps import FUNDS


def test_chains_are_those_of_every_tree_epoch(spark, sf001, sf0001, tmp_path):
    made = write_tables(tmp_path / "t", sf0001, org_tree=[
        node("REGION", 1, "r", 1), node("REGION", 2, "a", 2, 1), node("REGION", 3, "b", 3, 2), node("REGION", 4, "lost", 2, 9),
        node("REGION", 5, "x", 2, 6), node("REGION", 6, "y", 2, 5),
        node("REGION", 2, "a", 2, 4) | {"effective_from": "2022-03-01", "effective_to": "2022-04-30"}])
    for base in (made, sf001):
        tree = Warehouse(spark, base).org_tree
        found = [sorted(map(str, t.select("dk_tree", "sk_node", "valid_from", "valid_to", "path", "levels", "depth", "present").collect()))
                 for t in (H.timelines(tree, ["REGION", "CHANNEL"]), H.node_timeline(H.epoch_chains(tree, ["REGION", "CHANNEL"])))]
        assert found[0] and found[0] == found[1]


@pytest.fixture
def halves(sf0001, tmp_path, monkeypatch):
    """Six rules of one priority, of which the first two use up everything, in three rounds."""
    monkeypatch.setattr(A, "FIRST_RULES", 1)
    held = {"shares": 1, "sk_product": 1, "sk_account": 1, "sk_tradeacco_reg": 1, "effective_from": "2022-01-01", "effective_to": "2022-02-01"}
    return write_tables(
        tmp_path / "t", sf0001, fund_products=FUNDS, share_balances=[{"shr_chg_serialno": 5} | held],
        fund_trades=[trade(1, "022", "2022-01-03", 1, 100)],
        area_rules=[{"area_rule_id": name, "priority": 1, "ratio": 0.5, "dk_anal_dymic": "N", "sk_org": 30} | ALWAYS for name in "abcdef"])


@pytest.mark.parametrize("policy, tested", [("priority", 0), ("tiered", 1)])
def test_a_used_up_trade_meets_further_rules_only_in_tiers(spark, halves, policy, tested):
    w = Warehouse(spark, halves)
    timeline = A.tree_timelines(w.org_tree)
    facts = A.standard_facts(w.successful_trades(), w.fund_products).selectExpr("*", "ta_cfm_date _lo", "ta_cfm_date _hi")
    f = A._ready(facts, ["trd_st_trx_serialno"], timeline, True, policy)
    for visit in A._rounds(w.area_rules, timeline, policy):
        f = visit(f).withColumn("_state", A._fold(policy)(F.col("_rules"), F.col("_state")))
    assert f.select(F.size("_rules")).first()[0] == tested
