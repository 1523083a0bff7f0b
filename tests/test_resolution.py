"""Codes that several nodes hold, and stored state after a stop, on rows made up for the tests."""

import datetime as dt
import shutil

import pytest

from fundloom.operators.warehouse import assign_outlet, unique_codes
from fundloom.session import read_stored

END = dt.date(9999, 12, 31)
TREE = ("sk_node long, sk_node_parent long, dk_tree string, node_code string, node_name string, node_level int, "
        "effective_from date, effective_to date")


@pytest.fixture(scope="module")
def tree(spark):
    """Node 5 holds a code for three days of the years in which node 7 holds it."""
    rows = [(1, None, "CHANNEL", "002...", "root", 2, dt.date(2000, 1, 1), END),
            (7, 1, "CHANNEL", "002.1234..", "long", 3, dt.date(2020, 1, 1), END),
            (5, 1, "CHANNEL", "002.1234..", "short", 3, dt.date(2021, 3, 1), dt.date(2021, 3, 3))]
    return spark.createDataFrame(rows, TREE)


def test_a_shared_code_is_resolved_day_by_day(spark, tree):
    days = [dt.date(2019, 12, 31), dt.date(2020, 1, 1), dt.date(2021, 2, 28), dt.date(2021, 3, 1), dt.date(2021, 3, 3),
            dt.date(2021, 3, 4), dt.date(2023, 1, 1)]
    trades = spark.createDataFrame([(i, "002", "0021234", day) for i, day in enumerate(days)],
                                   "trd_st_trx_serialno long, agencyno string, netno string, ta_cfm_date date")
    found = assign_outlet(trades, tree).orderBy("trd_st_trx_serialno").collect()
    assert [(r.sk_outlet, r.level) for r in found] == [
        (1, "root"), (7, "outlet"), (7, "outlet"), (5, "outlet"), (5, "outlet"), (7, "outlet"), (7, "outlet")]


def test_an_open_end_stays_open(tree):
    columns = ["node_code", "sk_node", "node_name", "node_level", "effective_from", "effective_to"]
    last = unique_codes(tree.select(*columns)).filter("sk_node = 7 AND effective_to = DATE'9999-12-31'").collect()
    assert [r.effective_from for r in last] == [dt.date(2021, 3, 4)]


def test_nothing_stored_is_not_the_same_as_a_fault(spark, tmp_path):
    assert read_stored(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("this is not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_stored(spark, str(tmp_path / "bad"))
