"""Laws the jobs must keep: incremental runs equal full runs, splits tile time, reruns replace only their part."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fundloom.operators import attribution as A
from fundloom.operators import saving_plans as P
from fundloom.plans import feeds as FEED
from fundloom.plans import saving_plans as PJ
from fundloom.sources.tables import Warehouse


def as_set(df):
    return sorted(map(tuple, df.toPandas().astype(str).values.tolist()))


def test_plan_replay_equals_full_inference(spark, sf0001):
    w = Warehouse(spark, sf0001)
    key = P.PLAN_KEY + ["agencyno"]
    full = P.infer(PJ._instalments(w), 3, "2023-12-31", key).select(*key, "plan_no", "first_date", "last_date",
                                                                      "close_date")
    assert as_set(PJ.plan_replay_window(spark, sf0001)) == as_set(full)


def _parse_fixed_by_hand(content: bytes) -> list:
    """Plain-Python reading of a fixed-layout file, for comparison."""
    from fundloom.sources.feeds import CONFIRMATION_LAYOUT
    out = []
    lines = content.split(b"\n")
    for no, raw in enumerate(lines, start=1):
        line = raw[:-1] if raw.endswith(b"\r") else raw
        if no == 1 or not line:
            continue
        if line == b"END":
            break
        off, rec = 0, {}
        for name, kind, width, dec in CONFIRMATION_LAYOUT:
            rec[name] = line[off:off + width].decode("gbk").strip()
            off += width
        out.append((no, rec["AppSheetSerialNo"] or None, rec["FundCode"] or None))
    return out


def test_fixed_feed_matches_plain_reading(spark, sf0001):
    files = Warehouse(spark, sf0001).feed_files.filter(F.col("path").contains("/fixed/")).collect()
    got = FEED.fixed_feed_ingest(spark, sf0001)
    for f in files:
        expected = _parse_fixed_by_hand(bytes(f["content"]))
        rows = got.filter(F.col("path") == f["path"]).select("line_no", "app_sheet_serial_no", "fund_code").collect()
        assert sorted(tuple(r) for r in rows) == expected


def test_feed_counts_are_reconciled(spark, sf0001):
    rec = FEED.feed_count_reconcile(spark, sf0001).collect()
    rows = FEED.feed_records_all(spark, sf0001).groupBy("path").count().toPandas().set_index("path")["count"].to_dict()
    for r in rec:
        if r["section"] is None:
            assert r["actual"] == rows.get(r["path"], 0)
        assert r["ok"] == (r["declared"] == r["actual"] or r["declared"] == 0)


def test_tiered_split_stops_when_tier_overruns(spark):
    rules = spark.createDataFrame(
        [([(1, "a", 0.7, False, 1, None), (1, "b", 0.6, False, 2, None), (2, "c", 0.5, False, 3, None)],)],
        "r array<struct<priority:bigint,area_rule_id:string,ratio:double,dyn:boolean,sk_org:bigint,manager:bigint>>")
    out = rules.select(A._with_remainder(A.tiered_waterfall(F.col("r"))).alias("s")).collect()[0]["s"]
    assert [(x["area_rule_id"], round(x["share"], 9)) for x in out] == [("a", 0.7), ("b", 0.6)]


def test_interval_helpers_merge_touching_equal_ranges(spark):
    d = dt.date
    df = spark.createDataFrame([(1, "r", d(2020, 1, 1), d(2020, 1, 5), 0.5), (1, "r", d(2020, 1, 5), d(2020, 1, 9), 0.5),
                                (1, "r", d(2020, 1, 9), d(2020, 1, 12), 0.4)], "k long, r string, sf date, st date, share double")
    out = sorted((r["sf"], r["st"], r["share"]) for r in A.merge_ranges(df, ["k", "r"], "sf", "st", ["share"]).collect())
    assert out == [(d(2020, 1, 1), d(2020, 1, 9), 0.5), (d(2020, 1, 9), d(2020, 1, 12), 0.4)]
