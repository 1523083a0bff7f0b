"""Registrar feed files: line splitting, fixed-width cutting and field typing.

Files arrive as rows of (path, modification_time, length, content).  Widths
are in bytes of the source charset, so described, fixed and bundle files are
read as ISO-8859-1 (one character per byte), cut by byte offsets and each
field decoded from the source charset afterwards.  Delimited files are the
opposite: decoded first, because a multi-byte character can end in the
delimiter byte.  Everything is column expressions; a file's lines stay in the
task that reads the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.session import allow_legacy_charsets

# Confirmation record layout: field name, type (C text, A alphanumeric, N
# zero-padded number), width in bytes, implied decimals.
CONFIRMATION_LAYOUT = (
    ("AppSheetSerialNo", "C", 24, 0),
    ("TransactionCfmDate", "A", 8, 0),
    ("BusinessCode", "C", 3, 0),
    ("FundCode", "C", 6, 0),
    ("TAAccountID", "C", 12, 0),
    ("TransactionAccountID", "C", 17, 0),
    ("DistributorCode", "C", 9, 0),
    ("BranchCode", "C", 9, 0),
    ("ConfirmedVol", "N", 16, 2),
    ("ConfirmedAmount", "N", 16, 2),
    ("NAV", "N", 7, 4),
    ("Charge", "N", 10, 2),
    ("InvestorName", "C", 40, 0),
)
OUTPUT_NAMES = {
    "AppSheetSerialNo": "app_sheet_serial_no", "TransactionCfmDate": "cfm_date", "BusinessCode": "business_code",
    "FundCode": "fund_code", "TAAccountID": "ta_account_id", "TransactionAccountID": "transaction_account_id",
    "DistributorCode": "distributor_code", "BranchCode": "branch_code", "ConfirmedVol": "confirmed_vol",
    "ConfirmedAmount": "confirmed_amount", "NAV": "nav", "Charge": "charge", "InvestorName": "investor_name",
}
DATE_FIELDS = ("TransactionCfmDate",)
DESCRIBED_MARK, DESCRIBED_END, SECTION_END = "OFDCFDAT", "OFDCFEND", "END"


def lines(files: DataFrame, charset: str | None = None) -> DataFrame:
    """(path, line_no, line) per line, split at LF with a trailing CR dropped.

    ``charset`` None keeps bytes as ISO-8859-1 characters (for byte slicing).
    """
    if charset is not None:
        allow_legacy_charsets(files.sparkSession)
    text = F.decode(F.col("content"), charset or "ISO-8859-1")
    x = files.select("path", F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    return x.select("path", (F.col("pos") + 1).cast("int").alias("line_no"),
                    F.regexp_replace("line", "\r$", "").alias("line"))


def field_text(raw: Column, charset: str) -> Column:
    """Bytes held as ISO-8859-1 characters, decoded in the source charset.

    Callers enable the JVM's full charset list first (``allow_legacy_charsets``).
    """
    return F.decode(F.encode(raw, "ISO-8859-1"), charset)


def real_date(value: Column) -> Column:
    """The date that a text written yyyyMMdd names, else null."""
    t = F.trim(value)
    return F.when(t.rlike("^[0-9]{8}$"), F.to_date(F.try_to_timestamp(t, F.lit("yyyyMMdd"))))


def typed(value: Column, name: str, kind: str, width: int, decimals: int) -> Column:
    """Trimmed text (empty is null), implied-decimal numbers, yyyyMMdd dates as yyyy-MM-dd."""
    t = F.trim(value)
    text = F.when(t == "", F.lit(None).cast("string")).otherwise(t)
    if kind == "N":
        dec = f"decimal({width},{decimals})"
        num = t.cast("decimal(38,0)") / F.lit(10 ** decimals)
        return F.when(t.rlike("^[0-9]+$"), num.cast(dec)).otherwise(F.lit(None).cast(dec))
    if name in DATE_FIELDS:
        return F.coalesce(F.date_format(real_date(t), "yyyy-MM-dd"), text)
    return text


def cut_fixed(df: DataFrame, line: str, charset: str, names: Column | None = None) -> DataFrame:
    """Cut each row into the layout's fields.

    With ``names`` (an array of field names per file) fields follow that
    order; otherwise the full layout in its own order.  ``cfm_day`` is the
    confirmation date where it is a real one.
    """
    widths = {n: w for n, _, w, _ in CONFIRMATION_LAYOUT}
    cols = []
    if names is None:
        off = 0
        for n, kind, w, d in CONFIRMATION_LAYOUT:
            cols.append(typed(field_text(F.substring(F.col(line), off + 1, w), charset), n, kind, w, d).alias(OUTPUT_NAMES[n]))
            if n in DATE_FIELDS:
                cols.append(real_date(field_text(F.substring(F.col(line), off + 1, w), charset)).alias("cfm_day"))
            off += w
        return df.select("*", *cols)
    width_of = F.create_map(*[x for n, w in widths.items() for x in (F.lit(n), F.lit(w))])
    ws = F.transform(names, lambda n: F.coalesce(F.element_at(width_of, n), F.lit(0)))
    starts = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.aggregate(
        F.slice(ws, 1, i - 1), F.lit(0), lambda a, b: a + b) + 1)
    df = df.withColumn("_starts", F.when(F.size(names) > 0, starts))
    for n, kind, w, d in CONFIRMATION_LAYOUT:
        idx = F.array_position(names, n)
        start = F.element_at(F.col("_starts"), F.when(idx > 0, idx).cast("int"))
        piece = F.when(idx > 0, F.substring(F.col(line), start, F.lit(w)))
        cols.append(typed(field_text(piece, charset), n, kind, w, d).alias(OUTPUT_NAMES[n]))
        if n in DATE_FIELDS:
            cols.append(real_date(field_text(piece, charset)).alias("cfm_day"))
    return df.select("*", *cols).drop("_starts")


def nonempty(ls: DataFrame) -> DataFrame:
    return ls.filter(F.col("line") != "")


def described(files: DataFrame, charset: str = "GBK") -> tuple[DataFrame, DataFrame]:
    """Rows and per-file counts of self-described files.

    Line 10 holds the field count n, lines 11..10+n the field names, the
    next line the declared row count; data rows run to 'OFDCFEND' or the end.
    """
    allow_legacy_charsets(files.sparkSession)
    ls = lines(files)
    first = ls.filter((F.col("line_no") == 1) & (F.col("line") == DESCRIBED_MARK)).select("path")
    ls = ls.join(first, "path", "left_semi")
    n = ls.filter(F.col("line_no") == 10).select("path", F.trim("line").try_cast("int").alias("_n"))
    ls = ls.join(n, "path")
    names = ls.filter((F.col("line_no") > 10) & (F.col("line_no") <= 10 + F.col("_n"))).groupBy("path").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("line_no", F.trim("line").alias("name")))),
                    lambda s: s["name"]).alias("_names"))
    declared = ls.filter(F.col("line_no") == 11 + F.col("_n")).select("path", F.trim("line").try_cast("bigint").alias("declared"))
    end = ls.filter((F.col("line_no") > 11 + F.col("_n")) & (F.col("line") == DESCRIBED_END)).groupBy("path").agg(
        F.min("line_no").alias("_end"))
    body = ls.join(end, "path", "left").filter(
        (F.col("line_no") > 11 + F.col("_n")) & (F.col("_end").isNull() | (F.col("line_no") < F.col("_end")))
        & (F.col("line") != ""))
    body = body.join(names, "path")
    rows = cut_fixed(body, "line", charset, F.col("_names"))
    counts = rows.groupBy("path").agg(F.count(F.lit(1)).alias("actual"))
    info = declared.join(end.select("path", F.lit(True).alias("has_end")), "path", "left")
    report = files.select("path").join(first, "path", "left_semi").join(info, "path", "left").join(counts, "path", "left")
    report = report.select("path", F.lit(None).cast("string").alias("section"), "declared",
                           F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
                           F.coalesce("has_end", F.lit(False)).alias("has_end"))
    return rows.drop("_names", "_n", "_end", "line"), report


def fixed(files: DataFrame, charset: str = "GBK") -> tuple[DataFrame, DataFrame]:
    """Rows and counts of fixed-layout files: count line, rows, 'END'."""
    allow_legacy_charsets(files.sparkSession)
    ls = lines(files.filter(F.col("path").contains("/fixed/")))
    declared = ls.filter(F.col("line_no") == 1).select("path", F.trim("line").try_cast("bigint").alias("declared"))
    end = ls.filter((F.col("line_no") > 1) & (F.col("line") == SECTION_END)).groupBy("path").agg(F.min("line_no").alias("_end"))
    body = ls.join(end, "path", "left").filter(
        (F.col("line_no") > 1) & (F.col("_end").isNull() | (F.col("line_no") < F.col("_end"))) & (F.col("line") != ""))
    rows = cut_fixed(body, "line", charset)
    counts = rows.groupBy("path").agg(F.count(F.lit(1)).alias("actual"))
    report = declared.join(end.select("path", F.lit(True).alias("has_end")), "path", "left").join(counts, "path", "left")
    report = report.select("path", F.lit(None).cast("string").alias("section"), "declared",
                           F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
                           F.coalesce("has_end", F.lit(False)).alias("has_end"))
    return rows.drop("_end", "line"), report


def delimited(files: DataFrame, charset: str = "GBK") -> tuple[DataFrame, DataFrame]:
    """Rows and counts of pipe-delimited files: count line, header of names, rows."""
    ls = lines(files.filter(F.col("path").contains("/delimited/")), charset)
    ls = nonempty(ls)
    w = Window.partitionBy("path").orderBy("line_no")
    ls = ls.withColumn("_k", F.row_number().over(w))
    declared = ls.filter(F.col("_k") == 1).select("path", F.trim("line").try_cast("bigint").alias("declared"))
    names = ls.filter(F.col("_k") == 2).select("path", F.split(F.col("line"), r"\|", -1).alias("_names"))
    body = ls.filter(F.col("_k") > 2).join(names, "path").withColumn("_vals", F.split(F.col("line"), r"\|", -1))
    cols = []
    for n, kind, width, d in CONFIRMATION_LAYOUT:
        idx = F.array_position(F.col("_names"), n)
        v = F.when(idx > 0, F.try_element_at(F.col("_vals"), idx.cast("int")))
        cols.append(typed(v, n, kind, width, d).alias(OUTPUT_NAMES[n]))
        if n in DATE_FIELDS:
            cols.append(real_date(v).alias("cfm_day"))
    rows = body.select("path", "line_no", *cols)
    counts = rows.groupBy("path").agg(F.count(F.lit(1)).alias("actual"))
    report = declared.join(counts, "path", "left").select(
        "path", F.lit(None).cast("string").alias("section"), "declared",
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"), F.lit(None).cast("boolean").alias("has_end"))
    return rows, report


def bundle(files: DataFrame, charset: str = "GBK") -> tuple[DataFrame, DataFrame]:
    """Rows and per-section counts of bundle files; the first section of each name wins.

    A section header is the first non-empty line of a file or the first one
    after an 'END' line; its name is the first 12 characters and the next 8
    the declared count.  A running sum of header flags numbers the sections.
    """
    allow_legacy_charsets(files.sparkSession)
    ls = nonempty(lines(files.filter(F.col("path").contains("/bundle/"))))
    w = Window.partitionBy("path").orderBy("line_no")
    prev = F.lag("line").over(w)
    header = prev.isNull() | (prev == SECTION_END)
    ls = ls.withColumn("_h", F.when(header, 1).otherwise(0)).withColumn(
        "_sec", F.sum("_h").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    heads = ls.filter(F.col("_h") == 1).select(
        "path", "_sec", F.rtrim(field_text(F.substring("line", 1, 12), charset)).alias("section"),
        F.trim(F.substring("line", 13, 8)).try_cast("bigint").alias("declared"))
    first = heads.groupBy("path", "section").agg(F.min("_sec").alias("_sec"))
    kept = heads.join(first, ["path", "section", "_sec"])
    ends = ls.filter((F.col("_h") == 0) & (F.col("line") == SECTION_END)).groupBy("path", "_sec").agg(
        F.min("line_no").alias("_end"))
    body = ls.filter(F.col("_h") == 0).join(kept, ["path", "_sec"]).join(ends, ["path", "_sec"], "left").filter(
        F.col("_end").isNull() | (F.col("line_no") < F.col("_end")))
    rows = cut_fixed(body, "line", charset)
    counts = rows.groupBy("path", "_sec").agg(F.count(F.lit(1)).alias("actual"))
    report = kept.join(ends.select("path", "_sec", F.lit(True).alias("has_end")), ["path", "_sec"], "left").join(
        counts, ["path", "_sec"], "left").select(
        "path", "section", "declared", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
        F.coalesce("has_end", F.lit(False)).alias("has_end"))
    return rows.drop("_h", "_sec", "_end", "line"), report
