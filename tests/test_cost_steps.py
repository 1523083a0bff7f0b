"""Steps before costing, oversold lots, plan terms and contact fields, on small made-up tables."""

from fundloom.plans import  marts, saving_plans
from tests.made import rows, trade, write_tables

FUNDS = [{"sk_product": 1, "product_type": "01"}, {"sk_product": 2, "product_type": "04"}]


def test_terms_of_plans_follow_from_the_protocol(spark, sf0001, tmp_path):
    base = write_tables(tmp_path / "t", sf0001, fund_products=FUNDS, fund_trades=[
        trade(1, "039", "2022-01-14", 1, 1, agencyno="002", protocolno="36x"), trade(2, "039", "2022-01-14", 1, 1, agencyno="002", protocolno="12x"),
        trade(3, "039", "2022-01-14", 1, 1, agencyno="001", protocolno="60x"),
    ])
    assert rows(saving_plans.plan_terms(spark, base), "protocolno", "plan_no", "term", "protocol_end_date") == {
        ("36x", 1, 36, "2025-01-31"), ("12x", 1, 99, "9999-12-31"), ("60x", 1, 99, "9999-12-31")}


def test_contact_fields_are_standardised(spark, sf0001, tmp_path):
    # Names and numbers are made up.
    base = write_tables(tmp_path / "t", sf0001, investors=[
        {"sk_invpty": 1, "cust_name": "　 Li 　", "zipcode": "000000", "mobile_phone": "+86 138-0000-000１", "idno": " 11x ",
         "birthday": "1980-02-03", "dk_cust_type": "1"},
        {"sk_invpty": 2, "zipcode": " 123456", "mobile_phone": "12345"},
    ])
    assert rows(marts.investor_standardise(spark, base)) == {
        (1, "Li", None, "13800000001", "11X", 19800203, "1"), (2, None, "123456", None, None, None, "")}
