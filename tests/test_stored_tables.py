"""Stored tables after reruns: a rerun replaces its own part, with nothing left behind, and the rest stays."""

import datetime as dt

from pyspark.sql import functions as F

from fundloom.operators import saving_plans as P
from fundloom.plans import marts, saving_plans, warehouse
from fundloom.session import materialize
from fundloom.sources.tables import Warehouse


def same_rows(found, wanted):
    assert found.count() == wanted.count() > 0
    assert found.select(wanted.columns).exceptAll(wanted).isEmpty()


def test_plans_loaded_by_windows_equal_full_inference(spark, sf0001, tmp_path):
    store = str(tmp_path / "plans")
    for window in (("2019-01-01", "2022-06-30"), ("2022-07-01", "2022-12-31"), ("2023-01-01", "2023-12-31")):
        saving_plans.load_plans(spark, sf0001, store, window)
    instalments = saving_plans._instalments(Warehouse(spark, sf0001))
    whole = materialize(P.infer(instalments, 3, "2023-12-31", saving_plans.REPLAY_KEY).select(*saving_plans.STORED_PLAN))
    same_rows(saving_plans.stored_plans(spark, store), whole)
    last = spark.read.parquet(f"{store}/rows").filter("load = 3")
    assert 0 < last.count() < whole.count()
    untouched = F.last_day("close_date") < F.lit("2022-12-01").cast("date")  # closed long before the last window
    assert last.filter(untouched).isEmpty()
    saving_plans.load_plans(spark, sf0001, store, ("2022-03-01", "2023-12-31"))
    assert spark.read.parquet(f"{store}/loads").count() == 3  # nothing changed


def test_flat_trades_of_a_month_are_replaced(spark, sf0001, tmp_path):
    store = str(tmp_path / "flat")
    for months in (("2021-01", "2021-06"), ("2021-03", "2021-03")):
        warehouse.load_flat_trades(spark, sf0001, store, months)
    wanted = warehouse.flat_trade_load(spark, sf0001, ("2021-01", "2021-06"))
    same_rows(warehouse.stored_flat_trades(spark, store), materialize(wanted))


def test_first_purchases_merge_into_the_stored_ones(spark, sf0001, tmp_path):
    store = str(tmp_path / "firsts")
    marts.load_first_purchases(spark, sf0001, store, ("2019-01-01", "2022-12-31"))
    for _ in range(2):  # merging again changes nothing
        marts.load_first_purchases(spark, sf0001, store, ("2023-01-01", "2023-12-31"))
        same_rows(marts.stored_first_purchases(spark, store), materialize(marts.first_purchase_merge(spark, sf0001)))
    marts.load_first_purchases(spark, sf0001, store)
    same_rows(marts.stored_first_purchases(spark, store), materialize(marts.first_purchases(spark, sf0001)))


def test_metrics_are_replaced_by_code_and_day(spark, tmp_path):
    store, day = str(tmp_path / "metrics"), lambda n: dt.date(2023, 1, n)
    table = lambda rows: spark.createDataFrame(rows, "metric_code string, stat_date date, value double")
    held = lambda: sorted((r.metric_code, r.stat_date.day, r.value) for r in marts.stored_metrics(spark, store).collect())
    marts.store_metrics(table([(m, day(n), 1.0) for m in "AB" for n in (1, 2, 3)]), store, ["A", "B"], ("2023-01-01", "2023-01-31"))
    marts.store_metrics(table([("A", day(2), 2.0)]), store, ["A"], ("2023-01-02", "2023-01-03"))
    assert held() == [("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, 1.0), ("B", 2, 1.0), ("B", 3, 1.0)]
