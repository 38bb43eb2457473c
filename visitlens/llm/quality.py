"""Text quality by a support vector machine on naive Bayes features.

Features are indicators of n-grams of word shapes: which kinds of characters a word
has, in order, without repeats. Shapes tell running text from shouting, markup and
symbol noise in any language, also with words never seen before. How much a text
repeats itself is a further indicator. Each indicator is scaled by the logarithm of
how much likelier it is in good texts than in bad ones; a linear hinge-loss model is
fitted to them by dual coordinate descent, and its margins are mapped to
probabilities on a part of the sample kept aside.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import map_texts

_BUCKETS = 1 << 18
_CACHED_WORDS = 300_000
#: Words of more bytes, as in scripts without spaces, are taken in parts of this many characters.
_LONG_WORD, _PART = 100, 32
_KINDS = ((re.compile(r"[^\W\d_A-Z]+"), "a"), (re.compile(r"[A-Z]+"), "A"), (re.compile(r"\d+"), "0"), (re.compile(r"(\W)\1+"), r"\1"))


class _Shapes(dict):
    """Numbers of word shapes, computed when first asked for; parts of long words (str) are not kept."""

    def __missing__(self, word: bytes | str) -> int:
        shape = word if isinstance(word, str) else word.decode("utf-8", "replace")
        upper = shape.isupper() and len(shape) > 1
        for pattern, kind in _KINDS:
            shape = pattern.sub(kind, shape)
        number = zlib.crc32((shape + "^" * upper).encode())
        if isinstance(word, bytes):
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = number
        return number


def _parts(word: bytes) -> list[bytes] | list[str]:
    if len(word) <= _LONG_WORD:
        return [word]
    whole = word.decode("utf-8", "replace")
    return [whole[at:at + _PART] for at in range(0, len(whole), _PART)]


def features(text: bytes | None, shapes: dict) -> np.ndarray:
    """Different features of a whole text; null is empty."""
    words = (text or b"").split()
    if not words:
        return np.zeros(1, np.int64)
    if len(max(words, key=len)) > _LONG_WORD:
        words = [part for word in words for part in _parts(word)]
    one = np.fromiter(map(shapes.__getitem__, words), np.uint64, len(words))
    two = one[1:] * np.uint64(31) + one[:-1] + np.uint64(1)
    three = two[1:] * np.uint64(37) + one[:-2] + np.uint64(2)
    variety = int(10 * len(set(words)) / len(words))
    same = np.fromiter(map(hash, words), np.int64, len(words))
    repeats = int(10 * float((same[1:] == same[:-1]).mean())) if len(words) > 1 else 0
    length = min(len(words).bit_length(), 12)
    own = np.array([1000 + 20 * length + variety, 2000 + repeats], np.uint64)
    return np.unique(np.concatenate([one, two, three, own]) % np.uint64(_BUCKETS)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Weight of each feature, bias, and the line from margins to log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, found: np.ndarray) -> float:
        margin = float(self.weights[found].sum()) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def _hinge(rows: list[np.ndarray], sign: np.ndarray, ratio: np.ndarray, cost: float, turns: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the linear hinge-loss model; the bias is a feature of value 1."""
    values = [ratio[r] for r in rows]
    lengths = np.array([v @ v + 1 for v in values])
    dual, weights, bias = np.zeros(len(rows)), np.zeros(_BUCKETS), 0.0
    random = np.random.default_rng(5)
    for _ in range(turns):
        for i in random.permutation(len(rows)):
            gain = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - gain / lengths[i], 0.0), cost)
            step = (new - dual[i]) * sign[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weights, bias


def _line(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic line through margins, by Newton steps."""
    good = label.sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    x = np.stack([margin, np.ones(len(margin))], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * line
        line = line - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope).clip(-2, 2)
    return max(float(line[0]), 1e-3), float(line[1])


def fit(sample: DataFrame, cost: float = 0.1, turns: int = 8) -> QualityModel:
    """Fit on a bounded sample (label, text); see ``labelled_sample``.

    With labels of one kind only, or none, all texts get the share of good labels.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = _Shapes()
        for batch in batches:
            found = [features(text.as_py(), shapes) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["label", "found"])

    table = map_texts(sample, compute, "label int, found array<long>").toArrow()
    label = table.column("label").to_numpy()
    rows = [np.array(r.as_py(), np.int64) for r in table.column("found")]
    order = np.array(sorted(range(len(rows)), key=lambda i: zlib.crc32(rows[i].tobytes())), np.int64)
    label, rows = label[order], [rows[i] for i in order]
    if len(set(label.tolist())) < 2:
        share = (label.sum() + 1) / (len(label) + 2)
        return QualityModel(np.zeros(_BUCKETS), 0.0, 1.0, float(np.log(share / (1 - share))))
    aside = np.arange(len(rows)) % 5 == 0
    if len(set(label[aside].tolist())) < 2 or len(set(label[~aside].tolist())) < 2:
        aside[:] = False
    kept = np.flatnonzero(~aside)
    good = np.bincount(np.concatenate([rows[i] for i in kept if label[i] == 1]), minlength=_BUCKETS) + 1.0
    bad = np.bincount(np.concatenate([rows[i] for i in kept if label[i] == 0]), minlength=_BUCKETS) + 1.0
    ratio = np.log(good / (label[kept] == 1).sum()) - np.log(bad / (label[kept] == 0).sum())
    ratio[(good == 1) & (bad == 1)] = 0
    weights, bias = _hinge([rows[i] for i in kept], np.where(label[kept] == 1, 1.0, -1.0), ratio, cost, turns)
    weights = (weights * ratio).astype(np.float32)
    judged = np.flatnonzero(aside) if aside.any() else kept
    margin = np.array([weights[rows[i]].sum() + bias for i in judged])
    return QualityModel(weights, bias, *_line(margin, label[judged]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add column ``score_col``, from 0 to 1, to every row; null text counts as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = _Shapes()
        for batch in batches:
            text = batch.column(batch.schema.get_field_index(text_col))
            scores = pa.array([model.score(features(_bytes(t), shapes)) for t in text], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    kept = docs.drop(score_col)
    return map_texts(kept, compute, kept.select("*", F.lit(0.0).cast("double").alias(score_col)).schema)


def _bytes(text: pa.Scalar) -> bytes | None:
    value = text.as_py()
    return value.encode() if isinstance(value, str) else value
