"""Class labels: gender and age bracket joined as 'G:AGE'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten classes in sorted (code-point) order; a label's position in this
# tuple is its class index in the end-to-end model.
LABELS = ("F:18-24", "F:25-34", "F:35-44", "F:45-54", "F:>=55",
          "M:18-24", "M:25-34", "M:35-44", "M:45-54", "M:>=55")

# The parts the labels are made of.
GENDERS = ("F", "M")
AGE_BRACKETS = ("18-24", "25-34", "35-44", "45-54", ">=55")


def compose_label(gender: Column | str, age: Column | str) -> Column:
    """'gender:age' exactly as stored; null when either part is null."""
    gender = F.col(gender) if isinstance(gender, str) else gender
    age = F.col(age) if isinstance(age, str) else age
    return F.concat(gender, F.lit(":"), age)


def is_valid_label(label: Column | str) -> Column:
    """True when the value is exactly one of LABELS (case and spaces matter).

    Never null; written as ``IS NOT NULL AND IN (...)`` so a filter on it is
    pushed into the Parquet scan.
    """
    label = F.col(label) if isinstance(label, str) else label
    return label.isNotNull() & label.isin(*LABELS)


def label_index(label: Column | str) -> Column:
    """0-based position of the label in LABELS as a double; null if absent."""
    label = F.col(label) if isinstance(label, str) else label
    pos = F.array_position(F.array(*[F.lit(x) for x in LABELS]), label)
    return F.when(pos > 0, (pos - 1).cast("double"))


def label_at(index: Column | str) -> Column:
    """Label for a 0-based class index into LABELS."""
    index = F.col(index) if isinstance(index, str) else index
    return F.element_at(F.array(*[F.lit(x) for x in LABELS]), index.cast("int") + 1)
