"""Jobs over the tables of a folder, one for each operator; each takes (spark, base folder) and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.llm import (
    domain_score, fingerprints, jaccard_join, language, mixing, outliers, packing, shared_lines, suffix_dedup, warc_archive, weak_quality,
)
from fundloom.llm.tables import new_folder, read, word_count


def reject_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of all documents, and which of them the rules and the robust distance keep."""
    return outliers.reject_outliers(read(spark, base, "documents"))


def score_domain(spark: SparkSession, base: str) -> DataFrame:
    """Cross-entropy difference of all documents; the target are those labelled good and not toxic."""
    labels = read(spark, base, "labels")
    target = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0))
    return domain_score.score_domain(read(spark, base, "documents"), target)


def fingerprint_edits(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents, and their likeness to an edited text and to the next document."""
    return fingerprints.compare_edits(read(spark, base, "documents"))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to a content-addressed archive and list the records read back from it."""
    path = new_folder(spark, "archive")
    warc_archive.write_archive(read(spark, base, "pages"), path)
    return warc_archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def classify_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of all documents by a scorer that learned from weak labels, and which of them it keeps."""
    return weak_quality.classify_quality(read(spark, base, "documents"))


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words that the training mix takes from each document."""
    return mixing.mix_sources(read(spark, base, "documents"))


def predict_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the others are marked as held out."""
    documents = read(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    samples = language.language_samples(documents.where(~held_out))
    found = language.identify_language(F.col("text"), samples)
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def remove_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What every document loses when strings of 50 bytes that earlier documents have are removed."""
    cut = suffix_dedup.remove_repeats(read(spark, base, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Number of shingles and near-duplicate group of every document."""
    return jaccard_join.near_duplicate_groups(read(spark, base, "documents"))


def pack_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Place every document, measured in words, in training sequences of five permitted lengths."""
    documents = read(spark, base, "documents")
    return packing.pack_documents(documents.select("doc_id", word_count(F.col("text")).alias("size")))


def drop_shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """What every document loses when lines that ten or more documents have are dropped."""
    cut = shared_lines.drop_shared_lines(read(spark, base, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
