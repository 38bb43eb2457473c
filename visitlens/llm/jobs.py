"""Corpus jobs over stored tables, each taking ``(spark, data_dir)``.

They read whole tables, apply one operator with production parameters and return
a row for each document or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import alignment, centroids, exact, mixing, ngrams, packing, quality, secret_scan, sharding, simhash, toxicity
from visitlens.llm.common import word_count
from visitlens.llm.labelled import labelled_sample
from visitlens.sources.tables import read_table

SHARDS = tuple(f"shard-{n:03d}" for n in range(256))
#: Scores from which a document counts as good, and as toxic.
GOOD_QUALITY, TOXIC = 0.7, 0.3


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, most_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def length_weight(text: Column) -> Column:
    """Short documents teach little context: under 50 words, half the chance."""
    return F.when(word_count(text) < 50, 0.5).otherwise(1.0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a training mix of 1.5 times the corpus takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(docs, source_weights=(5, 2, 1), budget=1.5, most_copies=2, weight=length_weight(F.col("text")))
    return mixed.select("doc_id", "mixed.size", "mixed.source_size", "mixed.target",
                        (F.col("mixed.copies") * F.col("mixed.size")).alias("taken"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot and shard of every document on 256 shards."""
    docs = read_table(spark, data_dir, "documents").select("doc_id")
    return sharding.assign_shards(docs, SHARDS).select("doc_id", "placed.slot", "placed.shard")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays among identical texts, and their number."""
    return exact.duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, under a model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _remainder(F.col("doc_id"), 10) == 0
    scored = ngrams.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    """Tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _remainder(doc_id: Column, of: int) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % of


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Quality model of the documents whose labels are for learning."""
    labels = read_table(spark, data_dir, "labels").where(_remainder(F.col("doc_id"), 4) != 2)
    return quality.fit(labelled_sample(read_table(spark, data_dir, "documents"), labels, "quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to train on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, data_dir))
    return scored.select("doc_id", (_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_remainder(F.col("doc_id"), 4) != 2)
    scored = toxicity.score_toxicity(docs, toxicity.fit(labelled_sample(docs, labels, "toxic")))
    return scored.select("doc_id", (_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer match in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                      os.path.join(folder, "piece_bpe_32k.model"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets lie in every document, so that they can be masked before training."""
    docs = read_table(spark, data_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.fit(secret_scan.labelled_transitions(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *map(number, secret_scan.KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of 16 centroids for every embedding, and how tight its cluster is."""
    found = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
