"""Jobs over class labels and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators import folds
from visitlens.operators import labels as L
from visitlens.plans.saved import replace_table
from visitlens.sources.tables import read_table


def compose_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """gender:age labels from the split-label profile panel."""
    return L.compose_labels(read_table(spark, data_dir, "profiles"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored label and whether it is a valid class."""
    return L.label_distribution(read_table(spark, data_dir, "histories"))


def index_labels_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed labels numbered by falling row count (the basic model's class order)."""
    return L.index_labels_frequency(read_table(spark, data_dir, "histories"))


def index_labels_alphabet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed labels numbered in code-point order."""
    return L.index_labels_alphabet(read_table(spark, data_dir, "histories"))


def index_labels_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with their fixed class index; the others go to output table
    ``label_quarantine``."""
    histories = read_table(spark, data_dir, "histories")
    replace_table(L.label_quarantine(histories), data_dir, "label_quarantine")
    return L.index_labels_fixed(histories)


def decode_labels_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every index of the frequency indexing fitted on histories, with its label."""
    return L.decode_labels_fitted(read_table(spark, data_dir, "histories"))


def decode_labels_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows indexed and decoded with the fixed ten-class list."""
    return L.decode_labels_fixed(read_table(spark, data_dir, "histories"))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation fold of every distinct uid."""
    return folds.assign_folds(read_table(spark, data_dir, "histories"))


def uid_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors with more than one history row, their classes, and whether those conflict."""
    return L.uid_label_conflicts(read_table(spark, data_dir, "histories"))
