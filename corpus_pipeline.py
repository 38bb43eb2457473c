"""Turns a table of documents into packed training sequences.

``run`` applies the stages in order to ``<data_dir>/documents.parquet``. Each stage
takes what the one before kept, as a table with the columns of documents, and the last
one returns where every piece of every document lies in the training sequences. The
result of each stage is stored in the shared folder that ``spark.checkpoint.dir``
names, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import exact, jobs, mixing, packing, quality, simhash
from visitlens.session import fresh_path
from visitlens.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; labels come from ``data_dir``."""
    score = "quality_score"
    while score in docs.columns:
        score += "_"
    scored = quality.score_quality(docs, jobs.quality_model(spark, data_dir), score_col=score)
    return scored.where(F.col(score) >= jobs.GOOD_QUALITY).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of identical texts, the document with the largest id stays."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of texts with fingerprints at most four bits apart, the smallest id stays."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, most_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; each copy is a row."""
    whole = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("whole"))
    mixed = mixing.mix(whole, source_weights=(5, 2, 1), budget=1.5, most_copies=2, weight=jobs.length_weight(F.col("text")))
    return mixing.repeat_mixed(mixed).select("whole.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every piece in sequences of 4096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_path(spark, f"corpus-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
