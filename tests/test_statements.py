"""Month loads, branch statements and customer segments against small cases and plain recomputation."""

import datetime as dt
from decimal import Decimal

import pytest

from fundloom.plans import  marts, statements, trade_months, warehouse
from fundloom.sources.tables import Warehouse
from pyspark.sql import functions as F


def test_months_load_in_any_order(spark, sf0001, tmp_path):
    store, w = str(tmp_path / "fact"), Warehouse(spark, sf0001)
    whole = trade_months.trade_month_load(spark, sf0001)
    for months in (("2022-01", "2023-12"), ("2019-01", "2020-06"), ("2020-07", "2021-12"), ("2020-03", "2020-03")):
        trade_months.load_trade_months(spark, sf0001, store, months)
    found = trade_months.trade_months(spark, store).select(whole.columns)
    assert found.count() == whole.count() > 0 and found.exceptAll(whole).isEmpty()

    known = w.trades().join(w.fund_products, "sk_product", "left_semi")
    assert {r[0] for r in whole.select("trd_st_trx_serialno").collect()} == {r[0] for r in known.select("trd_st_trx_serialno").collect()}
    dividends = warehouse.dividend_trades(spark, sf0001).join(known, "trd_st_trx_serialno", "left_semi")
    columns = ["trd_st_trx_serialno", "netno", "paid", "reinvested", "reinvested_shares"]
    wanted = {tuple(r) for r in dividends.select(columns).collect()}
    assert {tuple(r) for r in whole.filter("trade_type = '143' and is_success").select(columns).collect()} == wanted


def test_month_ends_are_carried_forward(spark):
    nav = [(1, dt.date(2023, 1, 30), 1.0), (1, dt.date(2023, 2, 28), 2.0), (1, dt.date(2023, 5, 2), 3.0), (2, dt.date(2023, 6, 1), 9.0)]
    nav = [(p, d, d, v, v, dt.datetime(2023, 7, 1)) for p, d, v in nav] + [(1, dt.date(2023, 3, 1), dt.date(2023, 3, 1), None, 1.0, dt.datetime(2023, 7, 1))]
    table = spark.createDataFrame(nav, "sk_product long, ta_nav_date date, bus_date date, net_value double, acc_net_value double, load_time timestamp")
    low, high = (F.lit(d).cast("date") for d in ("2023-01-01", "2023-05-31"))
    found = {(r.sk_product, r.price_date.month, r.price_date.day): r.net_value for r in statements.month_end_prices(table, low, high).collect()}
    assert found == {(1, 1, 31): 1.0, (1, 2, 28): 2.0, (1, 3, 31): 2.0, (1, 4, 30): 2.0, (1, 5, 31): 3.0}


# Made-up owners: id type, id, customer type, birthday, first account, and the segment on 2023-12-29.
OWNERS = [
    ("0", "110101199001011234", "1", "1990-01-01", "2023-11-28", ("M", 3, 2, 10)),  # 31 days are more than a month
    ("0", "110101199001011224", "1", "2003-12-30", "2023-11-29", ("F", 1, 2, 10)),  # turns 20 on the next day; 30 days are a month
    ("0", "110101199001011224", "0", "1990-01-01", "2023-12-28", ("U", 0, 1, -1)),  # an institution
    ("1", "110101199001011224", "1", "1799-12-31", "2018-01-01", ("F", 0, 7, -1)),  # no rule for passports
    ("0", "11", "1", None, None, ("U", 0, 0, -1)),
    ("0", "110101199001011214", None, "1990-01-01", "2019-01-24", ("U", 0, 6, -1)),  # 1800 days are 60 months
    ("0", "110101199001011214", "1", "2024-01-01", "2019-01-23", ("M", 0, 7, 10)),  # and 1801 are more
]


def test_segments_follow_their_definition(spark, sf0001, tmp_path):
    base, day = str(tmp_path / "tables"), dt.date(2023, 12, 29)
    w = Warehouse(spark, sf0001)
    fund = w.fund_products.filter("product_type = '01'").first().sk_product
    date = lambda text: text and dt.date.fromisoformat(text)

    def put(name: str, rows: list[dict]) -> None:
        schema = getattr(w, name).schema
        made = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)
        made.write.parquet(f"{base}/{name}.parquet")

    always = {"effective_from": dt.date(2000, 1, 1), "effective_to": dt.date(9999, 12, 31)}
    numbered = list(enumerate(OWNERS, 1))
    put("investors", [{"sk_invpty": i, "dk_id_type": o[0], "idno": o[1], "dk_cust_type": o[2], "birthday": date(o[3])} for i, o in numbered])
    put("trade_accounts", [{"sk_tradeacco_reg": i, "sk_invpty": i, "open_date": date(o[4])} for i, o in numbered if o[4]])
    put("share_balances", [{"shr_chg_serialno": i, "sk_invpty": i, "sk_product": fund, "shares": Decimal("10001.00"), **always} for i, _ in numbered])
    put("fund_nav", [{"sk_product": fund, "ta_nav_date": day, "bus_date": day, "net_value": Decimal(1), "load_time": dt.datetime(2023, 12, 30)}])
    put("fund_products", [{"sk_product": fund, "product_type": "01"}])
    put("region_rules", [{"dk_rg_split_code": "IDNO", "dk_id_type": "0", "bk_rg_split_code": "110100", "sk_region": 11, **always}])
    nodes = [(1, None, 1), (10, 1, 2), (11, 10, 3)]
    put("org_tree", [{"dk_tree": "REGION", "sk_node": n, "sk_node_parent": p, "node_code": str(n), "node_name": "n", "node_level": v, **always} for n, p, v in nodes])
    found = {r.sk_invpty: (r.sex, r.age_band, r.tenure_band, r.sk_region, r.value_band) for r in marts.customer_segments(spark, base).collect()}
    assert found == {i: (*o[5], 2) for i, o in numbered}
