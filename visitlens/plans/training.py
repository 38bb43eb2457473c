"""Fitting, cross-validation by uid folds, grid search and model selection.

Domain extraction is stateless, so it runs once before cross-validation and
its result is persisted. One pass counts every term in each fold; a training
split's vocabulary ranks the counts of the other folds, so nothing leaks from the
held-out one. Folds are worked off one by one, so that the features of only one are
held; its grid points are fitted concurrently, like ``CrossValidator(parallelism=n)``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.labels import LABELS, is_valid_label
from visitlens.operators.folds import NUM_FOLDS, fold_of
from visitlens.plans import wide_logistic
from visitlens.plans.models import (ELASTIC_NET, basic_pipeline, end_to_end_pipeline,
                                    logistic_stage, with_tokens)
from visitlens.plans.stages import DomainStage, StableVocabulary, token_stage

# The full tuning grid, in grid order: mix, then iterations, then penalty.
ELASTIC_NET_GRID = (0.1, 0.5, 0.9)
MAX_ITER_GRID = (5, 10)
REG_PARAM_GRID = (0.001, 0.01)

# With more terms than this, weights and gradients stay on the executors while fitting.
WIDE_TERMS = 1 << 14


def full_grid() -> list[dict]:
    """The twelve grid points in grid order."""
    return [{"elasticNetParam": e, "maxIter": m, "regParam": r}
            for e, m, r in product(ELASTIC_NET_GRID, MAX_ITER_GRID, REG_PARAM_GRID)]


def single_point_grid() -> list[dict]:
    """The one point the tuned model uses."""
    return [dict(ELASTIC_NET)]


def training_rows(histories: DataFrame) -> DataFrame:
    """Rows whose label is exactly one of the ten classes."""
    return histories.where(is_valid_label("gender_age"))


def _wide_table(data: DataFrame, terms: int, classes: int) -> wide_logistic.Table | None:
    """The rows for a fit on the executors; None where Spark ML's own fit is to be used,
    as for few terms, two classes or rows of one class only."""
    if terms <= WIDE_TERMS or classes < 3:
        return None
    table = wide_logistic.table(data, terms, classes)
    if (table.classes > 0).sum() > 1:
        return table
    wide_logistic.close(table)
    return None


def _fit_classifier(lr: LogisticRegression, train: DataFrame, terms: int, classes: int) -> LogisticRegressionModel:
    table = _wide_table(train, terms, classes)
    if table is None:
        return lr.fit(train)
    try:
        return wide_logistic.fit_model(table, lr)
    finally:
        wide_logistic.close(table)


def fit_stages(rows: DataFrame, feature_stages: list, lr: LogisticRegression,
                after: list) -> PipelineModel:
    """Fit feature stages in parallel, the classifier on their features,
    and assemble the fitted stages into one PipelineModel.

    The columns that later stages read are persisted once, after the stateless
    stages and before the first estimator, so domain extraction runs once for all
    fitting passes and no visits are kept.
    """
    fitted, persisted = [], []
    data = rows
    try:
        for at, stage in enumerate(feature_stages):
            if hasattr(stage, "fit"):
                if not persisted:
                    read = {later.getInputCol() for later in feature_stages[at:]} | {lr.getLabelCol()}
                    data = data.select(*[c for c in data.columns if c in read]).persist(StorageLevel.MEMORY_AND_DISK)
                    persisted.append(data)
                model = stage.fit(data)
            else:
                model = stage
            data = model.transform(data)
            fitted.append(model)
        # Only the label and features are kept for the iterations, persisted once.
        train = data.select(lr.getLabelCol(), lr.getFeaturesCol()).persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(train)
        vocabulary = next(stage for stage in fitted if isinstance(stage, CountVectorizerModel))
        indexer = next(stage for stage in fitted if isinstance(stage, StringIndexerModel))
        lr_model = _fit_classifier(lr, train, vocabulary.getVocabSize(), len(indexer.labels))
    finally:
        for df in persisted:
            df.unpersist()
    return PipelineModel(stages=fitted + [lr_model] + after)


def fit_basic(rows: DataFrame) -> PipelineModel:
    """Basic model on rows that already have ``tokens``."""
    vocab, indexer, lr = basic_pipeline().getStages()
    return fit_stages(rows, [vocab, indexer], lr, [])


def fit_end_to_end(rows: DataFrame, params: dict | None = None) -> PipelineModel:
    """Fit the end-to-end model on valid rows with the given penalty settings."""
    lr = LogisticRegression(**(params or ELASTIC_NET))
    stages = end_to_end_pipeline(lr).getStages()
    return fit_stages(rows, stages[:4], lr, stages[5:])


def _labelled_tokens(rows: DataFrame) -> DataFrame:
    """uid, fold, indexed label and tokens, computed once for all folds."""
    indexer = StringIndexerModel.from_labels(list(LABELS), inputCol="gender_age", outputCol="label")
    withdomains = DomainStage(inputCol="visits", outputCol="domains").transform(rows)
    tokens = token_stage("domains", "tokens").transform(withdomains)
    return indexer.transform(tokens).select(fold_of("uid").alias("fold"), "label", "tokens")


@dataclass
class FoldResult:
    """Held-out row count and per-grid-point accuracy of one fold."""
    fold: int
    rows: int
    accuracy: list[float] = field(default_factory=list)


def evaluate_accuracy(predictions: DataFrame, label: str = "label",
                      prediction: str = "prediction") -> float:
    """Share of rows whose prediction equals the label (Spark ML's evaluator)."""
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    evaluator = MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction,
                                                  metricName="accuracy")
    return evaluator.evaluate(predictions)


def _accuracy(predictions: DataFrame) -> tuple[int, float | None]:
    row = predictions.agg(F.count(F.lit(1)).alias("n"),
                          F.sum((F.col("label") == F.col("prediction")).cast("long")).alias("c")).first()
    n = int(row.n)
    return n, (float(row.c) / n if n else None)


def fold_term_counts(data: DataFrame, k: int) -> DataFrame:
    """(term, f0, f1, ...): how often each term occurs in each of ``k`` folds."""
    terms = data.select("fold", F.explode_outer("tokens").alias("term")).where(F.col("term").isNotNull())
    return terms.groupBy("term").agg(*[F.sum((F.col("fold") == fold).cast("long")).alias(f"f{fold}") for fold in range(k)])


def _others(counts: DataFrame, fold: int, k: int) -> DataFrame:
    """(term, count) over all folds but one."""
    count = sum((F.col(f"f{other}") for other in range(k) if other != fold), F.lit(0))
    return counts.select("term", count.alias("count")).where("count > 0")


def cross_validate(rows: DataFrame, grid: list[dict], k: int = NUM_FOLDS,
                   parallelism: int = 4) -> list[FoldResult]:
    """Held-out accuracy of every grid point on every uid fold.

    Returns one FoldResult per fold whose ``accuracy`` lists the grid points in
    grid order. Up to ``parallelism`` points of a fold are fitted at a time.
    """
    data = _labelled_tokens(rows).persist(StorageLevel.MEMORY_AND_DISK)
    counts = fold_term_counts(data, k).persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    try:
        for fold in range(k):
            vocabulary = StableVocabulary(inputCol="tokens", outputCol="features").from_counts(_others(counts, fold, k))
            features = vocabulary.transform(data).select("fold", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
            table = held_out = None
            try:
                features.count()  # fills the cache once, before concurrent fits would each do so
                train, test = features.where(F.col("fold") != fold), features.where(F.col("fold") == fold)

                table = _wide_table(train, vocabulary.getVocabSize(), len(LABELS))
                held_out = table and wide_logistic.table(test, table.terms, len(LABELS))

                def run(point: dict) -> tuple[int, float | None]:
                    lr = LogisticRegression(**point)
                    return wide_logistic.fit_accuracy(table, held_out, lr) if table else _accuracy(lr.fit(train).transform(test))

                with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(grid)))) as pool:
                    scores = list(pool.map(run, grid))
            finally:
                features.unpersist()
                wide_logistic.close(*[t for t in (table, held_out) if t])
            results.append(FoldResult(fold, scores[0][0], [accuracy for _, accuracy in scores]))
        return results
    finally:
        counts.unpersist()
        data.unpersist()


def mean_accuracy(results: list[FoldResult], point: int) -> float:
    """Mean held-out accuracy of one grid point over the folds."""
    values = [r.accuracy[point] for r in results if r.accuracy[point] is not None]
    return sum(values) / len(values) if values else 0.0


def best_point(grid: list[dict], results: list[FoldResult]) -> tuple[int, float]:
    """Index and mean accuracy of the winner; ties go to the earliest point."""
    means = [mean_accuracy(results, i) for i in range(len(grid))]
    best = max(range(len(grid)), key=lambda i: (means[i], -i))
    return best, means[best]


def hyperparameters(model: PipelineModel) -> dict:
    """regParam, maxIter and elasticNetParam read back from a fitted model."""
    lr = logistic_stage(model)
    return {name: lr.getOrDefault(lr.getParam(name))
            for name in ("regParam", "maxIter", "elasticNetParam")}


def save(model: PipelineModel, path: str) -> None:
    """Save a fitted model, replacing any earlier one at the path."""
    model.write().overwrite().save(path)


def load(path: str, spark=None) -> PipelineModel:
    """Load a saved model, custom domain stage included."""
    reader = PipelineModel.read()
    if spark is not None:
        reader = reader.session(spark)
    return reader.load(path)


__all__ = ["best_point", "cross_validate", "evaluate_accuracy", "fit_basic", "fit_stages", "fit_end_to_end", "full_grid",
           "hyperparameters", "load", "save", "single_point_grid", "training_rows", "with_tokens"]
