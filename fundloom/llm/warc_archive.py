"""A content-addressed web archive: payloads once by strong digest, exact record headers apart.

The archive has two tables.  ``payloads`` holds the bytes of each distinct payload under its SHA-256.  ``records`` holds
one WARC/1.1 header block per page and the key of its payload.  Original records come back through a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"  # the alphabet of RFC 4648
RADIX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"  # the digits that conv() writes
CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC digests are written: four groups of 40 bits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), RADIX32, BASE32)


def _record_id(page_id: Column, key: Column) -> Column:
    digest = F.md5(F.concat_ws(" ", page_id.cast("string"), F.hex(key)))
    return F.concat(
        F.lit("<urn:uuid:"),
        F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
        F.lit(">"),
    )


def write_archive(pages: DataFrame, path: str, *, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) below ``path``.

    Of pages whose equal payload has at least ``min_revisit_bytes`` bytes, the one with the largest page_id is the
    response and the others revisit it; all pages with smaller payloads are responses.  A null html is an empty
    payload, a null url leaves its header out.  Repeated rows give repeated records.  A page without an id revisits a
    numbered page with the same payload, if there is one.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("key", F.unhex(F.sha2("payload", 256)))
    store = keyed.groupBy("key").agg(F.first("payload").alias("payload"), F.max("page_id").alias("response_id"))
    store = store.select(
        "key", "payload", "response_id", F.octet_length("payload").alias("n_bytes"), base32_sha1(F.col("payload")).alias("sha1")
    )
    store.write.option("compression", "zstd").parquet(f"{path}/payloads")

    facts = pages.sparkSession.read.parquet(f"{path}/payloads").drop("payload")
    revisit = (F.col("n_bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    revisit = F.coalesce(revisit & F.col("response_id").isNotNull(), F.lit(False))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=UTF-8{CRLF}Content-Length: "),
        F.col("n_bytes").cast("string"),
        F.lit(CRLF * 2),
    )
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"), F.col("key"))),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("response_id"), F.col("key")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block_bytes.cast("string")),
    ]
    header = F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), http)
    records = keyed.drop("payload").join(facts, "key").select(
        "page_id", "key", F.when(revisit, F.col("response_id")).alias("refers_to"), header.alias("header")
    )
    records.write.option("compression", "zstd").parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: what its header says, its payload, and the payload's length and digest.

    Each stored payload is hashed again; one that does not match its key ends the job with an error.  ``payload`` is
    read only where a caller uses it.
    """
    intact = F.unhex(F.sha2("payload", 256)) == F.col("key")
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "key",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(intact, base32_sha1(F.col("payload")))
        .otherwise(F.raise_error(F.lit("a stored payload does not match its digest")))
        .alias("payload_digest"),
    )
    return (
        spark.read.parquet(f"{path}/records")
        .join(payloads, "key")
        .select(
            "page_id",
            "refers_to",
            F.regexp_extract("header", r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
            F.nullif(F.regexp_extract("header", r"\r\nWARC-Target-URI: ([^\r]*)", 1), F.lit("")).alias("url"),
            "payload_bytes",
            "payload_digest",
            "header",
            "payload",
        )
    )


def original_records(spark: SparkSession, path: str) -> DataFrame:
    """The exact bytes of every WARC record, in column ``record``; a revisit ends after its HTTP header."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n"))
    return read_archive(spark, path).select("page_id", record.alias("record"))
