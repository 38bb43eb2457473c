"""Multinomial logistic regression over many terms, with the weights kept on the executors.

Spark ML's optimiser runs on the driver and gets a gradient of classes x terms numbers at
every evaluation. Here weights, gradient and the optimiser's memory are cut into blocks of
terms that stay on the executors; the driver gets sums and inner products only. Model,
penalty and steps are those of ``LogisticRegression``: standardised features, an intercept,
L-BFGS, and OWL-QN where there is an L1 penalty.

The intercept is one more term that no row has: its mean is -1, so that centring adds it to
every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame

MEMORY = 10  # earlier steps that the optimiser remembers
CHUNK_ENTRIES = 1 << 17


class Rows(NamedTuple):
    """Some rows' labels, and their term counts as entries (row, place in ``terms``, count)."""
    labels: np.ndarray
    terms: np.ndarray
    row: np.ndarray
    place: np.ndarray
    count: np.ndarray


class Block(NamedTuple):
    """A range of terms: what scales them, their weights and gradient, and the last changes of both."""
    scale: np.ndarray
    mean: np.ndarray
    penalised: np.ndarray
    weights: np.ndarray
    gradient: np.ndarray
    steps: list
    turns: list
    sums: dict


class Table(NamedTuple):
    """Rows dealt over the executors, and how many there are of each class."""
    rows: RDD
    parts: int
    terms: int
    classes: np.ndarray


class Point(NamedTuple):
    """Weights on the executors, and what the driver knows of them."""
    blocks: RDD
    smooth: float
    value: float
    slope: float
    start_slope: float
    norm: float
    products: np.ndarray


class SearchFailed(ArithmeticError):
    pass


def _place(key: int) -> int:
    return key


def _chunks(part: int, rows: Iterable, parts: int) -> Iterator[tuple[int, Rows]]:
    labels, vectors, entries, made = [], [], 0, 0

    def chunk() -> tuple[int, Rows]:
        terms, place = np.unique(np.concatenate([v.indices for v in vectors]), return_inverse=True)
        row = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(v.indices) for v in vectors])
        return (part + made) % parts, Rows(np.array(labels, dtype=np.int64), terms, row, place.astype(np.int32),
                                           np.concatenate([v.values for v in vectors]))

    for label, vector in rows:
        labels.append(label)
        vectors.append(vector)
        entries += len(vector.indices) + 1
        if entries >= CHUNK_ENTRIES:
            yield chunk()
            labels, vectors, entries, made = [], [], 0, made + 1
    if vectors:
        yield chunk()


def table(data: DataFrame, terms: int, classes: int) -> Table:
    """Rows (label, features) with sparse features over ``terms`` terms, persisted until ``close``."""
    parts = data.sparkSession.sparkContext.defaultParallelism
    rows = (data.select("label", "features").rdd
            .mapPartitionsWithIndex(lambda part, found: _chunks(part, found, parts))
            .partitionBy(parts, _place).persist(StorageLevel.MEMORY_AND_DISK))
    counts = rows.map(lambda r: np.bincount(r[1].labels, minlength=classes)).fold(np.zeros(classes, np.int64), np.add)
    return Table(rows, parts, terms, counts)


def close(*tables: Table) -> None:
    for data in tables:
        data.rows.unpersist()


def _width(data: Table) -> int:
    return -(-(data.terms + 1) // data.parts)


def _first_blocks(data: Table) -> RDD:
    """Zero weights, and intercepts that follow the classes' shares; 0 for classes after the last one seen."""
    width, terms, total = _width(data), data.terms, int(data.classes.sum())
    seen = np.log1p(np.trim_zeros(data.classes, "b"))
    intercept = np.pad(seen - seen.mean(), (0, len(data.classes) - len(seen)))
    parts = data.parts

    def moments(found: Iterable) -> Iterator:
        sums = np.zeros((2, width * parts))
        for _, rows in found:
            for power in (1, 2):
                sums[power - 1, rows.terms] += np.bincount(rows.place, rows.count ** power, len(rows.terms))
        for block in range(parts):
            yield block, sums[:, block * width:(block + 1) * width]

    def start(found: Iterable) -> Iterator[tuple[int, Block]]:
        sums = {}
        for block, part in found:
            sums[block] = sums.get(block, 0) + part
        for block, (one, two) in sums.items():
            mean = one / total
            spread = np.sqrt(np.maximum(two - total * mean ** 2, 0) / max(total - 1, 1))
            scale = np.divide(1, spread, out=np.zeros(width), where=spread > 0)
            weights, penalised = np.zeros((width, len(intercept))), np.ones((width, 1))
            if block == terms // width:
                at = terms % width
                mean[at], scale[at], penalised[at], weights[at] = -1, 1, 0, intercept
            yield block, Block(scale, mean, penalised, weights, np.zeros_like(weights), [], [], {})

    return data.rows.mapPartitions(moments).partitionBy(parts, _place).mapPartitions(start, True)


def _steepest(weights: np.ndarray, gradient: np.ndarray, l1: np.ndarray) -> np.ndarray:
    """The gradient with the L1 penalty; 0 where the penalty holds a weight at 0."""
    at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
    return np.where(weights == 0, at_zero, gradient + np.sign(weights) * l1)


def _move(block: Block, mix: np.ndarray, step: float, l1: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steepest ascent, the direction that ``mix`` makes of it and earlier changes, and the weights a step along it."""
    kept = len(mix) // 2
    steepest = _steepest(block.weights, block.gradient, l1 * block.penalised)
    direction = mix[-1] * steepest
    for share, vector in zip(mix, block.steps[:kept] + block.turns[:kept]):
        direction += share * vector
    if not l1:
        return steepest, direction, block.weights + step * direction
    direction[direction * steepest >= 0] = 0
    weights = block.weights + step * direction
    side = np.where(block.weights != 0, np.sign(block.weights), -np.sign(steepest))
    return steepest, direction, np.where(np.sign(weights) == side, weights, 0)


def _with_weights(blocks: RDD, data: Table, weights_of: Callable[[Block], np.ndarray]) -> RDD:
    """Each part of the rows, after all weights: (block, weights of raw counts, their share of the intercepts)."""
    parts = data.parts

    def send(found: Iterable) -> Iterator:
        for at, block in found:
            weights = weights_of(block) * block.scale[:, None]
            for part in range(parts):
                yield part, (at, weights, -block.mean @ weights)

    return blocks.mapPartitions(send).partitionBy(parts, _place).union(data.rows)


def _scores(found: Iterable, width: int, parts: int) -> Iterator[tuple[Rows, np.ndarray]]:
    """Chunks of rows with each class's score."""
    weights, offset = None, 0
    for _, record in found:
        if not isinstance(record, Rows):
            at, part, share = record
            if weights is None:
                weights = np.zeros((width * parts, part.shape[1]))
            weights[at * width:(at + 1) * width] = part
            offset = offset + share
            continue
        mine = weights[record.terms].T
        yield record, np.stack([np.bincount(record.row, w[record.place] * record.count, len(record.labels)) for w in mine], 1) + offset


def _evaluate(data: Table, blocks: RDD, mix: np.ndarray, step: float, l1: float, l2: float) -> Point:
    """The point a step along a direction, with its gradient."""
    width, parts, total, classes = _width(data), data.parts, int(data.classes.sum()), len(data.classes)

    def gradients(found: Iterable) -> Iterator:
        gradient, excess, loss = None, np.zeros(classes), 0.0
        for rows, scores in _scores(found, width, parts):
            if gradient is None:
                gradient = np.zeros((width * parts, classes))
            scores -= scores.max(1, keepdims=True)
            each = np.arange(len(scores))
            right = scores[each, rows.labels].copy()
            np.exp(scores, out=scores)
            sums = scores.sum(1)
            loss += float((np.log(sums) - right).sum())
            scores /= sums[:, None]
            scores[each, rows.labels] -= 1
            excess += scores.sum(0)
            gradient[rows.terms] += np.stack([np.bincount(rows.place, s[rows.row] * rows.count, len(rows.terms)) for s in scores.T], 1)
        if gradient is not None:
            for block in range(parts):
                yield block, (gradient[block * width:(block + 1) * width], excess, loss)

    def arrive(found: Iterable) -> Iterator[tuple[int, Block]]:
        held, sums = {}, {}
        for at, record in found:
            if isinstance(record, Block):
                held[at] = record
            else:
                sums[at] = [a + b for a, b in zip(sums[at], record)] if at in sums else record
        for at, block in held.items():
            raw, excess, loss = sums[at]
            before, direction, weights = _move(block, mix, step, l1)
            gradient = (raw - np.outer(block.mean, excess)) * (block.scale[:, None] / total) + l2 * block.penalised * weights
            kept = min(len(mix) // 2, MEMORY - 1)
            steps = [weights - block.weights, *block.steps[:kept]]
            turns = [gradient - block.gradient, *block.turns[:kept]]
            steepest = _steepest(weights, gradient, l1 * block.penalised)
            vectors = np.stack([*steps, *turns, steepest]).reshape(2 * len(steps) + 1, -1)
            known = {"smooth": (loss / total if at == 0 else 0) + l2 / 2 * float((block.penalised * weights ** 2).sum()),
                     "l1": l1 * float(np.abs(block.penalised * weights).sum()), "slope": float((steepest * direction).sum()),
                     "start_slope": float((before * direction).sum()), "norm": float((gradient ** 2).sum()), "products": vectors @ vectors.T}
            yield at, block._replace(weights=weights, gradient=gradient, steps=steps, turns=turns, sums=known)

    partial = _with_weights(blocks, data, lambda block: _move(block, mix, step, l1)[2]).mapPartitions(gradients)
    found = blocks.union(partial.partitionBy(parts, _place)).mapPartitions(arrive, True).persist(StorageLevel.MEMORY_AND_DISK)
    found.localCheckpoint()  # else every step would carry all earlier ones in its plan
    known = found.map(lambda b: b[1].sums).collect()
    sums = {name: sum(k[name] for k in known) for name in known[0]}
    return Point(found, sums["smooth"], sums["smooth"] + sums["l1"], sums["slope"], sums["start_slope"], sums["norm"] ** 0.5, sums["products"])


def _direction(products: np.ndarray) -> np.ndarray:
    """The L-BFGS direction as shares of earlier steps, earlier turns of the gradient, and the gradient."""
    kept = len(products) // 2
    mix, passed = np.zeros(len(products)), np.zeros(kept)
    mix[-1] = 1
    for i in range(kept):
        passed[i] = products[i] @ mix / products[i, kept + i]
        mix[kept + i] -= passed[i]
    if kept:
        mix *= products[0, kept] / products[kept, kept]
    for i in reversed(range(kept)):
        mix[i] += passed[i] - products[kept + i] @ mix / products[i, kept + i]
    if not np.isfinite(mix).all() or (kept and products[0, kept] < 0):
        raise SearchFailed("the remembered steps are of no use")
    return -mix


def _backtrack(try_step: Callable[[float], Point], start: Point, step: float, shrink: float) -> Point:
    """A step that lowers the value enough and flattens the slope.

    Like Spark ML's search, it judges the first step by the unpenalised value at the start.
    """
    for i in range(20):
        found = try_step(step)
        slope = found.start_slope
        if (found.value if i else start.smooth) > start.value + 1e-4 * step * slope:
            step *= shrink
        elif found.slope < 0.9 * slope:
            step *= 2.1
        elif found.slope > -0.9 * slope:
            step *= shrink
        else:
            return found
        if not 1e-10 < step < 1e10:
            break
    raise SearchFailed("no step lowers the value enough")


def _between(a: tuple, b: tuple) -> float:
    """The lowest place of the cubic through two (step, value, slope), away from both ends."""
    (left, low, fall), (right, high, rise) = sorted((a, b))
    first = fall + rise - 3 * (low - high) / (left - right)
    root = np.sqrt(first * first - fall * rise)
    step = right - (right - left) * (rise + root - first) / (rise - fall + 2 * root)
    return float(np.clip(step, left + 0.1 * (right - left), left + 0.9 * (right - left)))


def _strong_wolfe(try_step: Callable[[float], Point], start: Point, step: float) -> Point:
    """A step that lowers the value enough and flattens the slope, narrowed down by cubics."""
    low = high = None
    for i in range(10):
        found = try_step(step)
        slope = found.start_slope
        low = low or (0.0, start.value, slope)
        here = (step, found.value, found.slope)
        if slope > 0:
            raise SearchFailed("the direction leads upwards")
        if not np.isfinite(found.value):
            step /= 2
            continue
        if found.value > start.value + 1e-4 * step * slope or (i and found.value >= low[1]):
            high = here
            break
        if abs(found.slope) <= 0.9 * abs(slope):
            return found
        if found.slope >= 0:
            low, high = here, low
            break
        low, step = here, step * 1.5
    for _ in range(10 if high else 0):
        step = _between(low, high)
        found = try_step(step)
        here = (step, found.value, found.slope)
        if found.value > start.value + 1e-4 * step * slope or found.value >= low[1]:
            high = here
            continue
        if abs(found.slope) <= 0.9 * abs(slope):
            return found
        if found.slope * (high[0] - low[0]) >= 0:
            high = low
        low = here
    raise SearchFailed("no step lowers the value enough")


def fit(data: Table, lr: LogisticRegression) -> tuple[RDD, list[float]]:
    """Fitted weights in blocks, persisted, and the value after each iteration."""
    l1 = lr.getRegParam() * lr.getElasticNetParam()
    l2 = lr.getRegParam() - l1
    first = _first_blocks(data).persist(StorageLevel.MEMORY_AND_DISK)
    at = _evaluate(data, first, np.zeros(1), 0.0, l1, l2)
    first.unpersist()
    products, values, failed = at.products[-1:, -1:], [at.value], False
    while len(values) <= lr.getMaxIter():
        recent = values[-20:]
        if (len(values) > 20 and abs(at.value - max(recent)) <= lr.getTol() * values[0]) or \
                products[-1, -1] ** 0.5 <= max(lr.getTol() * at.value, 1e-8):
            break
        tried: list[Point] = []

        def try_step(step: float) -> Point:
            if tried:
                tried[-1].blocks.unpersist()
            tried.append(_evaluate(data, at.blocks, mix, step, l1, l2))
            return tried[-1]

        try:
            mix = _direction(products)
            if l1:
                found = _backtrack(try_step, at, 0.5 / at.norm if len(values) == 1 else 1.0, 0.1 if len(values) == 1 else 0.5)
            else:
                found = _strong_wolfe(try_step, at, 1 / at.norm if len(values) == 1 else 1.0)
        except SearchFailed:
            if tried:
                tried[-1].blocks.unpersist()
            if failed:
                break
            products, failed = products[-1:, -1:], True
            continue
        at.blocks.unpersist()
        at, products, failed = found, found.products, False
        values.append(at.value)
    return at.blocks, values


def fit_accuracy(data: Table, held_out: Table, lr: LogisticRegression) -> tuple[int, float | None]:
    """How many rows are held out, and the share that a model of the other rows gives their own label."""
    width, parts, total = _width(data), data.parts, int(held_out.classes.sum())
    blocks, _ = fit(data, lr)
    right = (_with_weights(blocks, held_out, lambda block: block.weights)
             .mapPartitions(lambda found: [sum(int((scores.argmax(1) == rows.labels).sum()) for rows, scores in _scores(found, width, parts))])
             .sum())
    blocks.unpersist()
    return total, right / total if total else None


def fit_model(data: Table, lr: LogisticRegression) -> LogisticRegressionModel:
    """The fitted Spark ML model, whose weights reach the driver this once."""
    blocks, _ = fit(data, lr)
    found = sorted(blocks.map(lambda b: (b[0], b[1].weights * b[1].scale[:, None], b[1].mean)).collect(), key=lambda b: b[0])
    blocks.unpersist()
    weights = np.concatenate([w for _, w, _ in found])
    intercept = -np.concatenate([mean for _, _, mean in found]) @ weights
    weights = weights[:data.terms]
    if lr.getRegParam() == 0:
        weights = weights - weights.mean(1, keepdims=True)
    classes = len(intercept)
    model = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel", lr.uid,
        DenseMatrix(classes, data.terms, weights.ravel()), DenseVector(intercept - intercept.mean()), classes, True)
    return lr._copyValues(model)
