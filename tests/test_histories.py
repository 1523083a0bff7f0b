"""Stored histories: windows equal one full run, and a load replaces only what is dated from its start on."""

import datetime as dt
from fundloom.sources.history import add_load, read_history


def same_rows(found, wanted):
    assert found.count() == wanted.count() > 0
    assert found.exceptAll(wanted).isEmpty()


def test_a_load_replaces_rows_from_its_date_on(spark, tmp_path):
    store, day = str(tmp_path / "h"), lambda n: dt.date(2023, 1, n)
    put = lambda rows, since: add_load(spark.createDataFrame(rows, "day date, value int"), store, since)
    held = lambda: sorted(tuple(r) for r in read_history(spark, store, "day").select("day", "value").collect())
    assert read_history(spark, store, "day") is None
    put([(day(1), 1), (day(2), 1), (day(9), 1)], "2023-01-01")
    put([(day(2), 2), (day(5), 2)], "2023-01-02")
    assert held() == [(day(1), 1), (day(2), 2), (day(5), 2)]
    put([], "2023-01-05")
    assert held() == [(day(1), 1), (day(2), 2)]
    put([(day(7), 4)], "2023-01-07")
    assert held() == [(day(1), 1), (day(2), 2), (day(7), 4)]
