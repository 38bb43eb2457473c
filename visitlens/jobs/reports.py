"""Jobs over the labelled history table: URLs, domains, vocabulary and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators import histories as H
from visitlens.operators import vocabulary as V
from visitlens.sources.tables import read_table


def _histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "histories")


def extract_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct visit URL of the training histories with its domain."""
    return H.distinct_url_domains(_histories(spark, data_dir))


def domain_rule_changes(spark: SparkSession, data_dir: str, old: str = "padded", new: str = "current") -> DataFrame:
    """URLs whose domain differs between two versions of the domain rule, to review before retraining."""
    return H.domain_rule_changes(_histories(spark, data_dir), old, new)


def project_visit_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL of every visit of each history, as an array."""
    return H.project_visit_urls(_histories(spark, data_dir))


def visit_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history's bag of domains, in visit order."""
    return H.with_domains(_histories(spark, data_dir))


def domain_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history as one comma-separated domain document."""
    return H.domain_documents(_histories(spark, data_dir))


def visit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit with position and domain."""
    return H.visit_rows(_histories(spark, data_dir))


def url_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits by how the domain rule treats their URL."""
    return H.url_quality_report(_histories(spark, data_dir))


def history_domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and domain make-up of each history."""
    return H.history_domain_profile(_histories(spark, data_dir))


def domain_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and histories per class and domain."""
    return H.domain_label_counts(_histories(spark, data_dir))


def top_domains_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most visited domains of each class."""
    return H.top_domains_per_label(_histories(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five histories with the smallest uid."""
    return H.preview_rows(_histories(spark, data_dir))


def domain_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains ranked by total occurrences, capped at 262,144 terms."""
    return V.domain_vocabulary(_histories(spark, data_dir))


def domain_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history's raw counts over the vocabulary fitted on all histories."""
    histories = _histories(spark, data_dir)
    vocab = V.domain_vocabulary(histories).select("term")
    complete = vocab.count() < V.VOCAB_CAP
    return V.domain_count_maps(histories, vocab, keep=("uid",), complete=complete)


def approx_domain_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 most frequent domains with counts estimated in bounded memory."""
    return V.approx_domain_vocabulary(_histories(spark, data_dir))


def approx_distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct domains."""
    return V.approx_distinct_domains(_histories(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all visit tokens covered by the top 1,000 / 10,000 / 100,000 /
    262,144 terms, to size the vocabulary cap."""
    return V.vocabulary_coverage(_histories(spark, data_dir))
