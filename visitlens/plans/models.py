"""The two classifiers.

basic
    vocabulary -> frequency-ordered label index -> unpenalised logistic
    regression. It reads a ``tokens`` column, so callers extract domains
    first (``with_tokens``) and decode predictions with the fitted label list
    afterwards (``basic_predictions``).
end-to-end
    fixed label index -> domain stage -> tokens -> vocabulary -> logistic
    regression with an elastic-net penalty -> decoding with the same fixed
    list. Raw visits in, a label string out, so one saved object serves batch,
    request and stream scoring, and a class missing from training still
    decodes correctly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.domains import domain_tokens, visit_domains
from visitlens.functions.labels import LABELS
from visitlens.plans.stages import DomainStage, StableVocabulary, token_stage

ELASTIC_NET = {"regParam": 0.01, "elasticNetParam": 0.5, "maxIter": 10}

def with_tokens(df: DataFrame, visits: str = "visits") -> DataFrame:
    """Adds the ``tokens`` column the basic model reads."""
    return df.withColumn("tokens", domain_tokens(visit_domains(visits)))


def basic_pipeline() -> Pipeline:
    """Unfitted basic model: vocabulary, frequency label index, logistic regression."""
    return Pipeline(stages=[
        StableVocabulary(inputCol="tokens", outputCol="features"),
        StringIndexer(inputCol="gender_age", outputCol="label", stringOrderType="frequencyDesc"),
        LogisticRegression(),
    ])


def end_to_end_pipeline(lr: LogisticRegression | None = None) -> Pipeline:
    """Unfitted end-to-end model: raw visits in, label string out."""
    indexer = StringIndexerModel.from_labels(list(LABELS), inputCol="gender_age", outputCol="label")
    return Pipeline(stages=[
        indexer,
        DomainStage(inputCol="visits", outputCol="domains"),
        token_stage("domains", "tokens"),
        StableVocabulary(inputCol="tokens", outputCol="features"),
        lr or LogisticRegression(**ELASTIC_NET),
        IndexToString(inputCol="prediction", outputCol="gender_age_pred", labels=list(LABELS)),
    ])


def stage_of(model: PipelineModel, kind: type):
    """The first fitted stage of a type (stages are found by type, not position)."""
    for stage in model.stages:
        if isinstance(stage, kind):
            return stage
    raise LookupError(f"no {kind.__name__} stage in model")


def _hide_label(df: DataFrame, keep: tuple[str, ...]) -> tuple[DataFrame, list]:
    """Rename a kept stored label so no label indexer sees it while scoring."""
    renamed = [F.col(f"_kept_{c}").alias(c) if c == "gender_age" else F.col(c) for c in keep]
    inputs = df.select(*[F.col(c).alias(f"_kept_{c}") if c == "gender_age" else F.col(c)
                         for c in keep], "visits")
    return inputs, renamed


def basic_predictions(model: PipelineModel, df: DataFrame, keep: tuple[str, ...],
                      out: str = "predicted") -> DataFrame:
    """Score rows with the basic model: tokens in, label decoded with its fitted list."""
    labels = stage_of(model, StringIndexerModel).labels
    inputs, renamed = _hide_label(df, keep)
    scored = model.transform(with_tokens(inputs))
    decoder = IndexToString(inputCol="prediction", outputCol="_decoded", labels=labels)
    return decoder.transform(scored).select(*renamed, F.col("_decoded").alias(out))


def end_to_end_predictions(model: PipelineModel, df: DataFrame, keep: tuple[str, ...],
                           out: str = "gender_age_pred", confidence: str | None = None) -> DataFrame:
    """Score rows with the end-to-end model; ``confidence`` names a column for the
    probability that the model gives to the label it predicts.

    Scoring inputs never carry a label column: a stored or placeholder label
    (such as the empty label stream rows get to match the training columns)
    is renamed away first, so the label indexer skips itself.
    """
    inputs, renamed = _hide_label(df, keep)
    sure = [F.get(vector_to_array("probability"), F.col("prediction").cast("int")).alias(confidence)] if confidence else []
    return model.transform(inputs).select(*renamed, F.col("gender_age_pred").alias(out), *sure)


def logistic_stage(model: PipelineModel) -> LogisticRegressionModel:
    """The fitted logistic-regression stage of a model."""
    return stage_of(model, LogisticRegressionModel)


def linear_weights(model: PipelineModel) -> tuple[pa.Table, pa.Table]:
    """The end-to-end model as plain tables (label, domain, weight) and (label, bias).

    A weight is what one visit to the domain adds to the label's score; weights of 0 are
    left out. A label that the classifier has no class for can never win: its bias is
    minus infinity.
    """
    fitted = logistic_stage(model)
    terms = pa.array(stage_of(model, CountVectorizerModel).vocabulary)
    weights = fitted.coefficientMatrix.toArray()
    row, term = np.nonzero(weights)
    labels = pa.array(LABELS)
    bias = [float(b) for b in fitted.interceptVector] + [float("-inf")] * (len(LABELS) - len(weights))
    return (pa.table({"label": labels.take(pa.array(row)), "domain": terms.take(pa.array(term)), "weight": weights[row, term]}),
            pa.table({"label": labels, "bias": bias}))
