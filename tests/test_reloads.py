"""Reloads of stored tables: after late trades, new rules, repeated files and vanished days they equal a full run."""

import datetime as dt

import pytest

from fundloom.plans import  feeds
from fundloom.sources.history import add_load, read_history


def same_rows(found, wanted):
    assert found.count() == wanted.count() > 0
    assert found.select(wanted.columns).exceptAll(wanted).isEmpty()


def loads(spark, store):
    return spark.read.parquet(f"{store}/loads").count()


def test_a_load_replaces_days_or_keys(spark, tmp_path):
    store, day = str(tmp_path / "h"), lambda n: dt.date(2023, 1, n)
    table = lambda rows: spark.createDataFrame(rows, "day date, name string, value int")
    held = lambda: sorted((r.day.day, r.name, r.value) for r in read_history(spark, store, "day").collect())
    add_load(table([(day(n), name, 1) for n in (1, 2, 3, 4) for name in "ab"]), store)
    add_load(table([(day(2), "a", 2)]), store, "2023-01-02", "2023-01-03")  # the third has no rows any more
    assert held() == [(1, "a", 1), (1, "b", 1), (2, "a", 2), (4, "a", 1), (4, "b", 1)]
    keys = spark.createDataFrame([("a", day(2)), ("b", day(4))], "name string, since date")
    add_load(table([(day(4), "a", 3)]), store, keys=keys)
    assert held() == [(1, "a", 1), (1, "b", 1), (4, "a", 3)]
    add_load(table([(day(1), "c", 4)]), store, "2023-01-01", "2023-01-01")
    assert held() == [(1, "c", 4), (4, "a", 3)]


# Made-up trades: the first holder buys twice and sends half on; the receiver passes it to a third holder.
TRADES = [
    # serial, account, type, request, date, shares, amount, loaded
    (1, 1, "022", "r1", "2023-01-02", 100, 100, "2023-01-03"),
    (2, 1, "128", "r2", "2023-01-10", 50, 0, "2023-01-11"),
    (3, 2, "127", "r2", "2023-01-10", 50, 0, "2023-01-11"),
    (4, 2, "128", "r3", "2023-01-20", 50, 0, "2023-01-21"),
    (5, 3, "127", "r3", "2023-01-20", 50, 0, "2023-01-21"),
    (6, 4, "022", "r4", "2023-01-05", 10, 30, "2023-01-06"),
    (7, 1, "022", "r5", "2023-01-05", 100, 300, "2023-06-01"),  # arrives late
]


def feed(*days: str, declared: int) -> bytes:
    """A delimited file with made-up confirmations of one unit each."""
    rows = [f"{i}|{day}|100" for i, day in enumerate(days)]
    return "\n".join([str(declared), "AppSheetSerialNo|TransactionCfmDate|ConfirmedAmount", *rows, ""]).encode("gbk")


def test_repeated_files_replace_their_rows(spark, tmp_path):
    folder, store = tmp_path / "in" / "delimited", str(tmp_path / "store")
    folder.mkdir(parents=True)
    (folder / "a.txt").write_bytes(feed("20230105", "20230105", "20230231", "2023-1-5", "", declared=5))
    (folder / "b.txt").write_bytes(feed("20230106", "20230107", declared=0))
    (folder / "c.txt").write_bytes(feed("20230106", declared=7))
    (tmp_path / "in" / "unknown.txt").write_bytes(b"1\nx\n")

    def load() -> tuple:
        verdict = feeds.load_feed_folder(spark, str(tmp_path / "in"), store)
        days = feeds.stored_confirmations(spark, store).select("path", "cfm_day").collect()
        held = sorted((r.path[-5], r.cfm_day.day) for r in days)
        return {r.path.rsplit("/")[-1][0]: r.accepted for r in verdict.collect()}, held, feeds.quarantined_rows(spark, store).count()

    first = {"a": True, "b": True, "c": False, "u": False}, [("a", 5), ("a", 5), ("b", 6), ("b", 7)], 3
    assert load() == first and load() == first
    (folder / "a.txt").write_bytes(feed("20230109", declared=1))
    (folder / "b.txt").write_bytes(feed("20230106", declared=9))
    assert load() == ({"a": True, "b": False, "c": False, "u": False}, [("a", 9)], 0)
