"""Channels of trades and accounts, and home regions of investors, on small made-up rule tables."""

import pytest

from fundloom.plans import warehouse
from tests.made import rows, trade, write_tables

ALWAYS = {"effective_from": "2010-01-01", "effective_to": "9999-12-31"}


def node(tree, number, code, level, parent=None, **more):
    return {"dk_tree": tree, "sk_node": number, "node_code": code, "node_level": level, "sk_node_parent": parent} | ALWAYS | more


def channel_rule(number, agency, name, priority, *parts):
    return {"ag_split_ruleno": number, "agencyno": agency, "rule_name": name, "priority": priority} | ALWAYS | {
        f"rule_exp{i}": part for i, part in enumerate(parts, 1)}


@pytest.fixture(scope="module")
def channels(sf0001, tmp_path_factory):
    account = lambda number, agency, **more: {
        "sk_tradeacco_reg": number, "agencyno": agency, "open_date": "2020-05-05", "marketioflag": "9"} | more
    return write_tables(
        tmp_path_factory.mktemp("made") / "channels", sf0001,
        channel_rules=[
            channel_rule(1, "A01", "N", 2, "$$agencyno:1,3", "$$netno:1,2"),
            channel_rule(2, "*", "S", 0, "X"),
            channel_rule(3, "*", "N", 1, "$$agencyno:1,3", "$$areacode:3,2"),
            channel_rule(4, "A01", "T_L", 0, "X"),
            channel_rule(5, "000", "N", 0, "000", "$$capitalmode:1,1"),
            channel_rule(6, "000", "N", 1, "000", "Z"),
        ],
        org_tree=[
            node("CHANNEL", 10, "A01...", 1), node("CHANNEL", 11, "A01.N1..", 2),
            node("CHANNEL", 12, "A01.77..", 2, effective_from="2021-01-01"), node("CHANNEL", 13, "x...", 1),
            node("CHANNEL", 20, "000...", 1), node("CHANNEL", 21, "000.K..", 3), node("CHANNEL", 22, "000.z..", 2),
        ],
        trade_accounts=[
            account(1, "000", capitalmode="K"), account(2, "000"), account(3, "000", capitalmode="M"),
            account(4, "A01", netno="N1"), account(5, "B02"),
        ],
        fund_trades=[
            trade(1, "022", "2022-01-03", netno="N1z", marketioflag="9"),
            trade(2, "022", "2022-01-03", netno="N1", areacode="0077", marketioflag="9"),
            trade(3, "022", "2020-01-03", netno="N1", areacode="0077", marketioflag="9"),  # before that node exists
            trade(4, "022", "2022-01-03", netno="Q", marketioflag="9"),
            trade(5, "022", "2022-01-03", agencyno="B02", marketioflag="9"),
            trade(6, "022", "2022-01-03", netno="N1", marketioflag="0"),
            trade(6, "022", "2022-01-03", netno="N1", marketioflag="0"),  # delivered twice
        ])


@pytest.fixture(scope="module")
def regions(sf0001, tmp_path_factory):
    rule = lambda number, field, method, priority, code, region, **more: {
        "rg_split_ruleno": number, "dk_rg_split_code": field, "dk_rg_split_method": method, "priority": priority,
        "bk_rg_split_code": code, "sk_region": region} | ALWAYS | more
    return write_tables(
        tmp_path_factory.mktemp("made") / "regions", sf0001,
        org_tree=[node("REGION", 1, "CN", 1), node("REGION", 2, "12", 2, 1), node("REGION", 3, "1234", 3, 2)],
        region_rules=[
            rule(1, "ZIPCODE", "1", 2, "123400", 3), rule(1, "ZIPCODE", "1", 2, "123400", 3),  # repeated
            rule(2, "MOBILE", "2", 1, "138", 2), rule(3, "IDNO", "2", 0, "1101", 1, dk_id_type="1"),
            rule(4, "ADDRESS", "0", 3, "Lake", 3), rule(5, "ADDRESS", "0", 0, "Lake", 1, effective_to="2020-12-31"),
        ],
        investors=[
            {"sk_invpty": 1, "zipcode": " 123456 "}, {"sk_invpty": 2, "zipcode": "123499", "mobile_phone": "13800000000"},
            {"sk_invpty": 3, "idno": "110101", "dk_id_type": "2", "address": "By Lakeside"},
            {"sk_invpty": 4, "idno": "110101", "dk_id_type": "1"}, {"sk_invpty": 5, "zipcode": "12345"},
        ],
        fund_trades=[
            trade(1, "022", "2022-01-03", 1, 100, sk_invpty=1, sk_region=3), trade(2, "024", "2022-02-03", 1, 30, sk_invpty=1, sk_region=1),
            trade(3, "022", "2022-03-03", 1, 10, sk_invpty=2, sk_region=-1), trade(4, "022", "2021-01-04", 1, 5, sk_invpty=99),
            trade(5, "022", "2022-01-03", 1, 999, sk_invpty=1, sk_region=2, dk_saletran_status="0001"),
        ])


def test_regions_roll_up_but_for_those_to_keep(spark, regions):
    assert rows(warehouse.region_roll_to_level(spark, regions, 2)) == {(1, 3, 2), (2, 1, 1), (3, -1, -1), (4, None, None), (5, 2, 2)}
    assert (1, 3, 3) in rows(warehouse.region_roll_to_level(spark, regions, 2, [3]))
