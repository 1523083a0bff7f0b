"""Nothing is lost at depth, on reruns, or for an empty selection."""

import datetime as dt

from fundloom.operators import hierarchy
from fundloom.operators.holdings import batch_select
from fundloom.plans.warehouse import store_daily_holdings, stored_daily_holdings


def test_a_tree_of_seventy_levels_keeps_every_node(spark):
    day, rows = dt.date(2020, 1, 1), [(n, n - 1 if n > 1 else None) for n in range(1, 71)]
    nodes = spark.createDataFrame(
        [("T", day, day, n, parent, n, f"c{n}", f"n{n}") for n, parent in rows],
        "dk_tree string, epoch_from date, epoch_to date, sk_node long, parent long, node_level int, node_code string, node_name string",
    )
    found = hierarchy.chains(nodes).select("sk_node", "depth", "rooted").collect()
    assert sorted((r.sk_node, r.depth) for r in found) == [(n, n) for n in range(1, 71)]
    assert all(r.rooted for r in found)


def test_a_rerun_replaces_all_days_of_its_window(spark, tmp_path):
    store, schema = str(tmp_path / "days"), "nav_date date, shares long"
    first = [(dt.date(2023, 2, d), 1) for d in (23, 24, 27, 28)] + [(dt.date(2023, 3, 1), 1)]
    store_daily_holdings(spark.createDataFrame(first, schema), store, ("2023-02-23", "2023-03-01"))
    rerun = [(dt.date(2023, 2, 28), 2)]  # from the Friday before; neither that day nor the Monday has rows any more
    store_daily_holdings(spark.createDataFrame(rerun, schema), store, ("2023-02-27", "2023-02-28"))
    stored = stored_daily_holdings(spark, store).select("nav_date", "shares").collect()
    assert sorted(map(tuple, stored)) == [first[0], *rerun, first[-1]]


def test_an_empty_list_of_serials_selects_nothing(spark):
    row = [(1, dt.date(2023, 1, 1), dt.date(2023, 2, 1))]
    balances = spark.createDataFrame(row, "shr_chg_serialno long, effective_from date, effective_to date")
    assert batch_select(balances, "2023-01-01", "2023-12-31").count() == 1
    assert batch_select(balances, "2023-01-01", "2023-12-31", serials=[]).count() == 0
