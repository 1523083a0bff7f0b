"""Streaming jobs.

Each job reads a landing folder with a file source (new files only, tracked
in the checkpoint), so a restart neither loses nor repeats input.  Output is
written per micro-batch with ``foreachBatch`` into a folder named by the batch
id and overwritten there, so a batch replayed after a failure replaces its
own earlier attempt instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.codes import PURCHASE_TYPES
from fundloom.operators import attribution as A
from fundloom.operators.codes import translate
from fundloom.plans import feeds as FJ
from fundloom.session import materialize
from fundloom.sources.tables import Warehouse


def _batch_writer(sink: str, fn):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = fn(batch)
        if out is not None:
            out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id:08d}")
    return write


def trade_split_stream(spark: SparkSession, base: str, landing: str, sink: str, checkpoint: str):
    """Attribute confirmations arriving in ``landing`` (parquet files of fund_trades rows).

    Repeated serials are dropped however late they come: the stream's state
    keeps every serial, so no delayed file loses trades; rules, trees and
    products are static inputs prepared once.
    """
    w = Warehouse(spark, base)
    timeline = materialize(A.tree_timelines(w.org_tree))
    rules = materialize(w.area_rules)
    products = materialize(w.fund_products)
    schema = w.fund_trades.schema
    stream = (spark.readStream.schema(schema).parquet(landing)
              .dropDuplicates(["trd_st_trx_serialno"]))

    def split(batch: DataFrame) -> DataFrame:
        t = batch.filter(F.col("dk_saletran_status") == "0000")
        f = A.standard_facts(t, products)
        out = A.split_points(f, ["trd_st_trx_serialno"], "ta_cfm_date", rules, timeline,
                             keep=["confirm_balance", "ta_cfm_date"])
        return out.select("trd_st_trx_serialno", "area_rule_id", "sk_org", "div_ratio",
                          (F.col("confirm_balance").cast("double") * F.col("div_ratio")).alias("credited_amount"))

    return (stream.writeStream.foreachBatch(_batch_writer(sink, split))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def daily_channel_sales_stream(spark: SparkSession, base: str, landing: str, sink: str, checkpoint: str,
                               lateness_days: int = 30):
    """Running daily purchase totals per distributor, rejecting rows loaded too late.

    A row counts when ``load_time`` is before midnight starting day
    ``ta_cfm_date + lateness_days + 1``; rejected purchases are counted per
    day and distributor.  The aggregate state is one row per day and
    distributor; each batch rewrites the complete table.
    """
    w = Warehouse(spark, base)
    code_dict = materialize(w.code_dict)
    schema = w.fund_trades.schema
    s = (spark.readStream.schema(schema).parquet(landing)
         .dropDuplicates(["trd_st_trx_serialno"]))
    s = translate(s.filter(F.col("dk_saletran_status") == "0000"), code_dict, "business_code", "TRADE_TYPE",
                  "trade_type").filter(F.col("trade_type").isin(*PURCHASE_TYPES))
    deadline = F.date_add(F.col("ta_cfm_date"), lateness_days + 1).cast("timestamp")
    on_time = F.col("load_time") < deadline
    agg = s.groupBy("ta_cfm_date", "agencyno").agg(
        F.sum(F.when(on_time, F.col("confirm_balance"))).alias("amount"),
        F.sum(F.when(on_time, 1).otherwise(0)).cast("bigint").alias("trades"),
        F.sum(F.when(on_time, 0).otherwise(1)).cast("bigint").alias("late_dropped"))

    def table(batch: DataFrame) -> DataFrame:
        return batch.select("ta_cfm_date", "agencyno",
                            F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(27,2)").alias("amount"),
                            "trades", "late_dropped")

    def write(batch: DataFrame, batch_id: int) -> None:
        table(batch).write.mode("overwrite").parquet(f"{sink}/latest")

    return (agg.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def feed_ingest_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, charset: str = "GBK",
                       max_bytes: int = 1 << 28):
    """Parse registrar files as they land, each file once; rows and count checks per batch.

    A batch takes files of ``max_bytes`` in all, so many small files are not as many batches.  Paths are recorded relative to
    ``landing``.
    """
    root = landing.rstrip("/")
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = (spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
             .option("maxBytesPerTrigger", max_bytes).load(root))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        rel = batch.select(F.regexp_replace("path", r"^.*?" + root.replace(".", r"\.") + "/", "").alias("path"),
                           F.col("modificationTime").alias("modification_time"), "length", "content")
        FJ.records(rel, charset).write.mode("overwrite").parquet(f"{sink}/rows/batch_id={batch_id:08d}")
        FJ.reconcile(rel, charset).write.mode("overwrite").parquet(f"{sink}/counts/batch_id={batch_id:08d}")

    return (files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
