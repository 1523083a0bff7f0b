"""Registrar feed ingest jobs over the stored feed files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.session import checkpoint_root, materialize, read_stored
from fundloom.sources import feeds as FD
from fundloom.sources.history import add_load, read_history
from fundloom.sources.tables import Warehouse

CHARSET = "GBK"
SHORT_COLUMNS = ["path", "line_no", "app_sheet_serial_no", "cfm_date", "business_code", "fund_code", "confirmed_vol",
                 "confirmed_amount", "nav", "investor_name"]
ALL_COLUMNS = ["path", "line_no", "layout", "app_sheet_serial_no", "cfm_date", "confirmed_amount"]


def described_feed_ingest(spark: SparkSession, base: str, charset: str = CHARSET) -> DataFrame:
    """Self-described files (named fields, fixed-width rows) as typed confirmation rows."""
    rows, _ = FD.described(Warehouse(spark, base).feed_files, charset)
    return rows.select("path", "line_no", *[FD.OUTPUT_NAMES[n] for n, *_ in FD.CONFIRMATION_LAYOUT])


def fixed_feed_ingest(spark: SparkSession, base: str, charset: str = CHARSET) -> DataFrame:
    """Fixed-layout files as typed confirmation rows."""
    rows, _ = FD.fixed(Warehouse(spark, base).feed_files, charset)
    return rows.select(*SHORT_COLUMNS)


def delimited_feed_ingest(spark: SparkSession, base: str, charset: str = CHARSET) -> DataFrame:
    """Pipe-delimited files as typed confirmation rows; a missing last field is null."""
    rows, _ = FD.delimited(Warehouse(spark, base).feed_files, charset)
    return rows.select(*SHORT_COLUMNS)


def feed_bundle_split(spark: SparkSession, base: str, charset: str = CHARSET) -> DataFrame:
    """Bundle files split into named sections, the first section of each name kept."""
    rows, _ = FD.bundle(Warehouse(spark, base).feed_files, charset)
    return rows.select("path", "section", "declared", "line_no", "app_sheet_serial_no", "cfm_date", "confirmed_amount")


def write_sections(rows: DataFrame, target: str) -> None:
    """One output folder per section name."""
    rows.write.mode("overwrite").partitionBy("section").parquet(target)


def records(files: DataFrame, charset: str = CHARSET, columns: list[str] = ALL_COLUMNS) -> DataFrame:
    """Data rows of the files of every layout."""
    parts = [
        FD.described(files, charset)[0].withColumn("layout", F.lit("described")),
        FD.fixed(files, charset)[0].withColumn("layout", F.lit("fixed")),
        FD.delimited(files, charset)[0].withColumn("layout", F.lit("delimited")),
        FD.bundle(files, charset)[0].withColumn("layout", F.lit("bundle")),
    ]
    out = parts[0].select(*columns)
    for p in parts[1:]:
        out = out.unionByName(p.select(*columns))
    return out


def reconcile(files: DataFrame, charset: str = CHARSET) -> DataFrame:
    parts = [FD.described(files, charset)[1], FD.fixed(files, charset)[1], FD.delimited(files, charset)[1],
             FD.bundle(files, charset)[1]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ok = (F.col("declared") == F.col("actual")) | (F.col("declared") == 0)
    return out.select("path", "section", "declared", "actual", F.coalesce(ok, F.lit(False)).alias("ok"), "has_end")


def feed_records_all(spark: SparkSession, base: str, charset: str = CHARSET) -> DataFrame:
    """Every data row of every registrar file, with its layout."""
    return records(Warehouse(spark, base).feed_files, charset)


def append_new_files(spark: SparkSession, files: DataFrame, target: str, charset: str = CHARSET) -> None:
    """Add the rows of files not yet in ``target``; files already ingested are not reread."""
    stored = read_stored(spark, target)
    if stored is not None:
        files = files.join(stored.select("path").distinct(), "path", "left_anti")
    records(files, charset).write.mode("append").parquet(target)


def feed_count_reconcile(spark: SparkSession, base: str, charset: str = CHARSET) -> DataFrame:
    """Declared against actual row counts per file (per kept section for bundles)."""
    return reconcile(Warehouse(spark, base).feed_files, charset)


# ----------------------------------------------------------------- daily store

STORED_COLUMNS = ["path", "line_no", "layout", *FD.OUTPUT_NAMES.values(), "cfm_day"]


def accepted_files(files: DataFrame, charset: str = CHARSET) -> DataFrame:
    """For each file, whether all row counts that it declares hold; files of an unknown layout declare none and fail."""
    counts = reconcile(files, charset).groupBy("path").agg(F.bool_and("ok").alias("ok"))
    return files.select("path").join(counts, "path", "left").select("path", F.coalesce("ok", F.lit(False)).alias("accepted"))


def store_feed_files(files: DataFrame, store: str, charset: str = CHARSET) -> DataFrame:
    """Store the rows of accepted files by confirmation date, in place of what the store has of these files.

    Rows without a real confirmation date go to quarantine.  A file that is delivered again replaces its rows on all
    dates; if it is rejected now, its earlier rows go too.  Returns which files were accepted.
    """
    verdict = materialize(accepted_files(files, charset))
    rows = records(files, charset, STORED_COLUMNS).join(verdict.filter("accepted"), "path", "left_semi")
    rows = materialize(rows)  # parsed once for both tables
    paths = verdict.select("path")
    dated = rows.filter(F.col("cfm_day").isNotNull())
    add_load(dated, f"{store}/confirmations", keys=paths, by=["cfm_day"])
    add_load(rows.filter(F.col("cfm_day").isNull()), f"{store}/quarantine", keys=paths)
    return verdict


def load_feed_folder(spark: SparkSession, folder: str, store: str, charset: str = CHARSET) -> DataFrame:
    """``store_feed_files`` for all files below a folder, whose paths name their layouts."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return store_feed_files(files, store, charset)


def stored_confirmations(spark: SparkSession, store: str) -> DataFrame | None:
    return read_history(spark, f"{store}/confirmations", "cfm_day")


def quarantined_rows(spark: SparkSession, store: str) -> DataFrame | None:
    return read_history(spark, f"{store}/quarantine", None)


def feed_daily_store(spark: SparkSession, base: str, charset: str = CHARSET) -> DataFrame:
    """Store all registrar files by confirmation date and report per file what was stored and quarantined."""
    store = f"{checkpoint_root(spark)}/feed-store-{uuid.uuid4().hex}"
    report = store_feed_files(Warehouse(spark, base).feed_files, store, charset)
    amount = F.sum("confirmed_amount").cast("decimal(27,2)")
    for name, rows, figures in (
        ("stored_rows", stored_confirmations(spark, store), [amount.alias("stored_amount")]),
        ("quarantined_rows", quarantined_rows(spark, store), []),
    ):
        if rows is None:  # no row of any file
            rows = spark.createDataFrame([], "path string, confirmed_amount decimal(16,2)")
        report = report.join(rows.groupBy("path").agg(F.count(F.lit(1)).alias(name), *figures), "path", "left")
    return report.select(
        "path", "accepted", F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce("quarantined_rows", F.lit(0)).cast("bigint").alias("quarantined_rows"),
        F.coalesce("stored_amount", F.lit(0)).cast("decimal(27,2)").alias("stored_amount"))
