"""A bounded sample of labelled documents, which classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier is fitted on at most, at any input size.
SAMPLE_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int = SAMPLE_ROWS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(label as 0 or 1, UTF-8 text) of up to ``most_rows`` labelled documents, chosen by hash of the id.

    Labels other than 0 and 1 and null ids do not count.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id", "label").limit(most_rows))
    return docs.join(F.broadcast(chosen), docs[id_col] == chosen["_id"]).select("label", docs[text_col].cast("binary").alias("text"))
