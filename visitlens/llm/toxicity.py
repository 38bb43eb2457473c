"""Toxicity by weak supervision.

Many voters look at a text: one for each word stem that toxic texts have far more
often than others, and some patterns of writing. A label model takes the votes as
drawn from one of two classes, with a mean for each class (how accurate a voter is)
and common covariances (which voters say the same), and estimates both by
expectation-maximisation. The label that people gave is one more voter. The model's
posterior labels train a linear classifier on stems and patterns, which scores the
whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEM_LENGTHS = (4, 5, 6)
#: Texts whose votes are compared at once.
_ROWS_AT_ONCE = 1000
#: Ways of writing that often go with insults: shouting, heaped exclamation marks, masked letters.
PATTERNS = (r"\b[A-Z]{4,}\b.*\b[A-Z]{4,}\b", r"!{2,}", r"\b[a-z]+\*+[a-z]+\b")


def stems(text: str | None) -> set[str]:
    """Beginnings of all different words of a text; shorter words are whole."""
    words = {w.strip(".,;:!?\"'()[]{}*%$&#|") for w in set((text or "").lower().split())}
    return {w[:n] for w in words if w for n in STEM_LENGTHS if len(w) >= n or n == STEM_LENGTHS[0]}


def telling_stems(sample: DataFrame) -> list[str]:
    """Stems that toxic texts of a bounded sample (label, text) have far more often, most telling first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[label].update(stems(_text(text)))
            toxic = {s: n for s, n in found[1].items()}
            every = toxic.keys() | found[0].keys()
            yield pa.RecordBatch.from_pydict({"stem": pa.array(every, pa.string()), "toxic": pa.array([toxic.get(s, 0) for s in every], pa.int64()),
                                              "clean": pa.array([found[0][s] for s in every], pa.int64())})

    toxic_rows, clean_rows = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not toxic_rows or not clean_rows:
        return []
    sums = sample.mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    expected = (F.col("clean") + 0.5) * (toxic_rows / clean_rows)
    rated = sums.where((F.col("toxic") >= 3) & (F.col("toxic") > 5 * expected))
    rated = rated.withColumn("rate", (F.col("toxic") - expected) / F.sqrt(expected))
    return [r["stem"] for r in rated.orderBy(F.desc("rate"), "stem").collect()]  # few, as the sample is bounded


def posterior_labels(row: np.ndarray, voter: np.ndarray, start: np.ndarray, turns: int = 20) -> np.ndarray:
    """Probability of the second class for each text, by the label model.

    ``row`` (rising) and ``voter`` say who votes for which text. ``start`` is a first
    guess of the labels; it says which class is which.
    """
    rows, voters = len(start), int(voter.max(initial=-1)) + 1
    together = np.zeros((voters, voters))
    edges = np.searchsorted(row, np.arange(0, rows + _ROWS_AT_ONCE, _ROWS_AT_ONCE))
    for block, (low, high) in enumerate(zip(edges, edges[1:])):
        votes = np.zeros((_ROWS_AT_ONCE, voters), np.float32)
        votes[row[low:high] - block * _ROWS_AT_ONCE, voter[low:high]] = 1
        together += votes.T @ votes
    belief = np.clip(start.astype(float), 0.05, 0.95)
    for _ in range(turns):
        share = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        high = np.bincount(voter, belief[row], voters) / belief.sum()
        low = np.bincount(voter, 1 - belief[row], voters) / (1 - belief).sum()
        within = together / rows - share * np.outer(high, high) - (1 - share) * np.outer(low, low) + 0.02 * np.eye(voters)
        weight = np.linalg.solve(within, high - low)
        odds = np.bincount(row, weight[voter], rows) - (high + low) / 2 @ weight + np.log(share / (1 - share))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each stem and pattern, and bias."""

    stems: dict[str, int]
    weights: np.ndarray
    bias: float

    def features(self, text: str | None) -> list[int]:
        own = self.stems
        found = [own[s] for s in stems(text) if s in own]
        return found + [len(own) + i for i, p in enumerate(_COMPILED) if p.search(text or "")]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[self.features(text)].sum() + self.bias, -30, 30))))


_COMPILED = [re.compile(p) for p in PATTERNS]


def _text(value: pa.Scalar) -> str | None:
    value = value.as_py()
    return value.decode("utf-8", "replace") if isinstance(value, bytes) else value


def fit(sample: DataFrame, turns: int = 400) -> ToxicityModel:
    """Fit on a bounded sample (label, text); see ``labelled_sample``.

    Labels choose the voters, vote themselves and start the label model. With labels of one kind only,
    or none, all texts get the share of toxic labels.
    """
    known = {stem: i for i, stem in enumerate(telling_stems(sample))}
    size = len(known) + len(PATTERNS)
    blank = ToxicityModel(known, np.zeros(size), 0.0)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([blank.features(_text(t)) for t in batch.column(1)], pa.list_(pa.int64()))], ["label", "found"])

    table = sample.mapInArrow(compute, "label int, found array<long>").toArrow()
    label = table.column("label").to_numpy()
    share = (label.sum() + 1) / (len(label) + 2)
    if not known:
        return ToxicityModel(known, np.zeros(size), float(np.log(share / (1 - share))))
    found = table.column("found").to_pylist()
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    feature = np.array([x for f in found for x in f], np.int64)
    labelled = np.flatnonzero(label)
    order = np.argsort(np.concatenate([row, labelled]), kind="stable")
    voter = np.concatenate([feature, np.full(len(labelled), size)])[order]
    belief = posterior_labels(np.concatenate([row, labelled])[order], voter, label)
    weights, bias = np.zeros(size), float(np.log(share / (1 - share)))
    speed, bias_speed = np.zeros(size), 0.0
    often = np.bincount(feature, minlength=size) + 1.0
    for _ in range(turns):
        margin = np.bincount(row, weights[feature], len(found)) + bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - belief
        slope = np.bincount(feature, error[row], size) + 0.05 * weights
        speed = 0.9 * speed - 0.5 * slope / often
        bias_speed = 0.9 * bias_speed - 0.5 * error.mean()
        weights, bias = weights + speed, bias + bias_speed
    return ToxicityModel(known, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add column ``score_col``, from 0 to 1, to every row; null text counts as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index(text_col))
            scores = pa.array([model.score(_text(t)) for t in text], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    kept = docs.drop(score_col)
    return kept.mapInArrow(compute, kept.select("*", F.lit(0.0).cast("double").alias(score_col)).schema)
