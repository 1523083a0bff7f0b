"""Many small feed files that have landed are read in one batch; a restart reads only what is new."""

from pathlib import Path

from fundloom.streaming.jobs import feed_ingest_stream

# A made-up delimited file: row count, names, one row.
NAMES = "AppSheetSerialNo|TransactionCfmDate|BusinessCode|FundCode|TAAccountID|TransactionAccountID|DistributorCode|BranchCode|" \
        "ConfirmedVol|ConfirmedAmount|NAV|Charge|InvestorName"
ROW = "S{}|20220103|022|000001|A1|T1|001|001|1.00|1.00|1.0000|0.00|Li"


def test_small_files_share_a_batch(spark, tmp_path):
    landing, sink = tmp_path / "landing" / "feeds" / "delimited", tmp_path / "sink"
    landing.mkdir(parents=True)

    def run(*numbers):
        for n in numbers:
            (landing / f"f{n}.txt").write_text(f"1\n{NAMES}\n{ROW.format(n)}\n", encoding="GBK")
        feed_ingest_stream(spark, str(tmp_path / "landing"), str(sink), str(tmp_path / "progress")).awaitTermination()
        found = spark.read.parquet(str(sink / "rows")).select("app_sheet_serial_no").collect()
        return sorted(r[0] for r in found), len(list(Path(sink / "rows").glob("batch_id=*")))

    assert run(1, 2, 3, 4, 5) == (["S1", "S2", "S3", "S4", "S5"], 1)
    assert run(6) == (["S1", "S2", "S3", "S4", "S5", "S6"], 2)
