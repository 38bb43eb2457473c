"""Label reports and the three ways classes are numbered.

* frequency: by falling row count, ties by label (the basic model);
* alphabet: by ascending label (the tuned model's observed labels);
* fixed: by position in the declared ten-class list, independent of the data.

Distinct label values are few, so ranking them in one window is cheap; the
row counts behind them come from a partially aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.labels import (AGE_BRACKETS, GENDERS, LABELS, compose_label,
                                        is_valid_label, label_index)


def label_space(spark) -> DataFrame:
    """Every gender and age pair as a label, in sorted order, with its index.

    This is the label dimension the end-to-end model decodes with; it has
    len(GENDERS) x len(AGE_BRACKETS) = 10 rows.
    """
    labels = sorted(f"{g}:{a}" for g in GENDERS for a in AGE_BRACKETS)
    return spark.createDataFrame([(float(i), lab) for i, lab in enumerate(labels)],
                                 "idx double, label string")


def compose_labels(profiles: DataFrame) -> DataFrame:
    """uid and 'gender:age' from a split-label panel."""
    return profiles.select("uid", compose_label("gender", "age").alias("gender_age"))


def label_distribution(histories: DataFrame) -> DataFrame:
    """Rows per stored label value, null included, with a validity flag."""
    return (histories.groupBy("gender_age").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                     .select("gender_age", "rows", is_valid_label("gender_age").alias("valid")))


def index_labels_frequency(histories: DataFrame, label: str = "gender_age") -> DataFrame:
    """Non-null labels with row counts, ranked by count then label."""
    counts = (histories.where(F.col(label).isNotNull())
                       .groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    w = Window.orderBy(F.col("rows").desc(), F.col(label).asc())
    return counts.select(label, "rows", (F.row_number().over(w) - 1).cast("double").alias("idx"))


def index_labels_alphabet(histories: DataFrame, label: str = "gender_age") -> DataFrame:
    """Distinct non-null labels ranked in code-point order."""
    labels = histories.where(F.col(label).isNotNull()).select(label).distinct()
    w = Window.orderBy(F.col(label).asc())
    return labels.select(label, (F.row_number().over(w) - 1).cast("double").alias("idx"))


def index_labels_fixed(histories: DataFrame, label: str = "gender_age") -> DataFrame:
    """Rows with a valid label and its fixed index; see ``label_quarantine``."""
    return (histories.where(is_valid_label(label))
                     .select("uid", label, label_index(label).alias("idx")))


def label_quarantine(histories: DataFrame, label: str = "gender_age") -> DataFrame:
    """Rows whose label is null, empty or not one of the ten classes."""
    return histories.where(~is_valid_label(label))


def fit_frequency_indexer(histories: DataFrame, label: str = "gender_age"):
    """StringIndexer ordered by falling frequency (ties alphabetical)."""
    return StringIndexer(inputCol=label, outputCol="label",
                         stringOrderType="frequencyDesc").fit(histories.where(F.col(label).isNotNull()))


def decode_labels_fitted(histories: DataFrame, label: str = "gender_age") -> DataFrame:
    """Every index of the fitted frequency indexing with the label it decodes to."""
    model = fit_frequency_indexer(histories, label)
    spark = histories.sparkSession
    indices = spark.range(len(model.labels)).select(F.col("id").cast("double").alias("idx"))
    decoder = IndexToString(inputCol="idx", outputCol="label", labels=model.labels)
    return decoder.transform(indices)


def decode_labels_fixed(histories: DataFrame, label: str = "gender_age") -> DataFrame:
    """Valid rows indexed by the fixed list and decoded back with the same list."""
    decoder = IndexToString(inputCol="idx", outputCol="decoded", labels=list(LABELS))
    return decoder.transform(index_labels_fixed(histories, label)).select("uid", "idx", "decoded")


def uid_label_conflicts(histories: DataFrame, label: str = "gender_age") -> DataFrame:
    """Visitors stored in more than one history row, and whether their labels agree.

    One row per uid with more than one row: rows, rows with no label, rows
    with a label that is not a class, the sorted distinct valid classes, and
    ``conflicting`` when there is more than one. Training sees every such row,
    so a visitor with two classes adds label noise. Only valid classes are
    collected (at most ten per uid) and the rest is counted, so one grouping
    combines a hot uid's rows map-side and the shuffle carries at most one
    row per uid and partition.
    """
    l = F.col(label)
    valid = is_valid_label(label)
    per_uid = histories.where(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(l.isNull(), 1)).cast("bigint").alias("null_labels"),
        F.count(F.when(l.isNotNull() & ~valid, 1)).cast("bigint").alias("invalid_labels"),
        F.collect_set(F.when(valid, l)).alias("_classes"))
    return per_uid.where(F.col("rows") > 1).select(
        "uid", "rows", "null_labels", "invalid_labels",
        F.array_sort("_classes").alias("classes"),
        (F.size("_classes") > 1).alias("conflicting"))


# SQL statements of the label reports over a ``histories`` / ``profiles``
# table, in a portable dialect; tests run them in DuckDB against the jobs.
_LABEL_LIST_SQL = ", ".join(f"'{x}'" for x in LABELS)

COMPOSE_LABEL_SQL = "SELECT uid, gender || ':' || age AS gender_age FROM profiles"

LABEL_DISTRIBUTION_SQL = f"""
SELECT gender_age, count(*)::BIGINT AS rows,
       coalesce(gender_age IN ({_LABEL_LIST_SQL}), false) AS valid
FROM histories GROUP BY gender_age"""

INDEX_LABELS_FREQUENCY_SQL = """
SELECT gender_age, rows,
       (row_number() OVER (ORDER BY rows DESC, gender_age ASC) - 1)::DOUBLE AS idx
FROM (SELECT gender_age, count(*)::BIGINT AS rows FROM histories
      WHERE gender_age IS NOT NULL GROUP BY gender_age)"""

INDEX_LABELS_ALPHABET_SQL = """
SELECT gender_age, (row_number() OVER (ORDER BY gender_age ASC) - 1)::DOUBLE AS idx
FROM (SELECT DISTINCT gender_age FROM histories WHERE gender_age IS NOT NULL)"""

INDEX_LABELS_FIXED_SQL = f"""
SELECT uid, gender_age, (list_position([{_LABEL_LIST_SQL}], gender_age) - 1)::DOUBLE AS idx
FROM histories WHERE gender_age IN ({_LABEL_LIST_SQL})"""

DECODE_LABELS_FITTED_SQL = f"""
SELECT idx, gender_age AS label FROM ({INDEX_LABELS_FREQUENCY_SQL})"""

DECODE_LABELS_FIXED_SQL = f"""
SELECT uid, idx, gender_age AS decoded FROM ({INDEX_LABELS_FIXED_SQL})"""

UID_LABEL_CONFLICTS_SQL = f"""
SELECT uid, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE gender_age IS NULL)::BIGINT AS null_labels,
       count(*) FILTER (WHERE gender_age IS NOT NULL
                        AND gender_age NOT IN ({_LABEL_LIST_SQL}))::BIGINT AS invalid_labels,
       coalesce(list_sort(list_distinct(list(gender_age) FILTER (WHERE gender_age IN ({_LABEL_LIST_SQL})))),
                []) AS classes,
       count(DISTINCT gender_age) FILTER (WHERE gender_age IN ({_LABEL_LIST_SQL})) > 1 AS conflicting
FROM histories WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) > 1"""
