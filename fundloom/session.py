"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and staged tables, from ``spark.checkpoint.dir``.

    On a cluster this must be a shared folder set by the operator.  In local
    mode, when it is unset, a fresh temporary folder is created and recorded in
    the session so that later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="fundloom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def allow_legacy_charsets(spark: SparkSession) -> None:
    """Let ``decode``/``encode`` use every JVM charset, such as GBK."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def materialize(df: DataFrame) -> DataFrame:
    """Write a derived table to the checkpoint folder and read it back.

    Used for results that several joins of one job reuse (tree chains, rule
    pieces) and for each round of a loop: they are computed once, later plans
    start from the stored rows (so plans stay short), and the reliable
    checkpoint survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame) -> DataFrame:
    """Write a large derived table to the checkpoint folder as Parquet and read it back.

    Compressed columns take a fraction of the space of the rows that ``materialize`` writes, and later steps read only those
    they use; but how the rows were dealt and ordered is lost.
    """
    path = f"{checkpoint_root(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """Hint to broadcast a stored table if it has at most so many (narrow) rows; else Spark chooses how to join it."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is stored there yet; other faults are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
