"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the one before kept, and the folder of the tables, and returns a
DataFrame.  All but the last return documents with the same columns (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.llm import jaccard_join, mixing, packing, suffix_dedup, weak_quality
from fundloom.llm.tables import read, stored, word_count


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return weak_quality.drop_bad(docs)


def ngram_jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that earlier documents have; a document of which nothing is left goes."""
    return suffix_dedup.cut_repeats(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its share of the mix."""
    return mixing.draw_mix(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences of several permitted lengths."""
    return packing.pack_documents(docs.select("doc_id", word_count(F.col("text")).alias("size")))


STAGES = [
    ("quality_classifier", quality_classifier),
    ("ngram_jaccard_join", ngram_jaccard_join),
    ("suffix_array_dedup", suffix_array_dedup),
    ("mix_to_target_weights", mix_to_target_weights),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
