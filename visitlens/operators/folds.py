"""Cross-validation folds assigned by uid alone.

The fold is ``pmod(xxhash64(uid), k)``: repeatable in every run, at every
data size and in every table, and a repeated uid always lands in one fold
(so its rows never straddle training and evaluation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 3


def fold_of(uid: Column | str, k: int = NUM_FOLDS) -> Column:
    """Fold number of a uid: pmod(xxhash64(uid), k)."""
    uid = F.col(uid) if isinstance(uid, str) else uid
    return F.pmod(F.xxhash64(uid), F.lit(k)).cast("int")


def assign_folds(histories: DataFrame, k: int = NUM_FOLDS) -> DataFrame:
    """Fold of every distinct uid (null counts as one uid)."""
    return histories.select("uid").distinct().select("uid", fold_of("uid", k).alias("fold"))
