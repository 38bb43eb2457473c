"""Fits over many terms keep weights on the executors and equal Spark ML's own."""

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from visitlens.functions.labels import LABELS
from visitlens.plans import training
from visitlens.plans.models import end_to_end_predictions, logistic_stage


@pytest.fixture(scope="module")
def histories(spark):
    """Made-up visitors of four classes, each with favourite sites; some have no visits."""
    draw = random.Random(5)
    rows = []
    for i in range(240):
        label = draw.randrange(4)
        sites = [draw.randrange(30) if draw.random() < 0.5 else 30 + 5 * label + draw.randrange(6) for _ in range(draw.randrange(12))]
        rows.append((f"u{i}", LABELS[2 * label], [(f"http://s{site}.test/", 1) for site in sites]))
    return spark.createDataFrame(rows, "uid string, gender_age string, visits array<struct<url:string,timestamp:bigint>>").repartition(3).cache()


@pytest.fixture
def both_ways(monkeypatch):
    """What a function returns with Spark ML's fit, and without it."""
    def run(function):
        expected = function()
        with monkeypatch.context() as patch:
            patch.setattr(training, "WIDE_TERMS", 0)
            patch.setattr(LogisticRegression, "fit", None)
            return expected, function()
    return run


@pytest.mark.parametrize("params", [{"regParam": 0.01, "elasticNetParam": 0.5, "maxIter": 6},
                                    {"regParam": 0.1, "elasticNetParam": 0.0, "maxIter": 6},
                                    {"regParam": 0.0, "elasticNetParam": 0.0, "maxIter": 6}])
def test_model_equals_spark_mls(histories, both_ways, tmp_path, params):
    expected, got = both_ways(lambda: training.fit_end_to_end(histories, params))
    training.save(got, str(tmp_path / "model"))
    got = training.load(str(tmp_path / "model"))
    assert training.hyperparameters(got) == params
    wanted, found = logistic_stage(expected), logistic_stage(got)
    assert abs(wanted.coefficientMatrix.toArray() - found.coefficientMatrix.toArray()).max() < 1e-8
    assert abs(wanted.interceptVector.toArray() - found.interceptVector.toArray()).max() < 1e-8
    predicted = [{r.uid: r.gender_age_pred for r in end_to_end_predictions(model, histories, keep=("uid",)).collect()}
                 for model in (expected, got)]
    assert predicted[0] == predicted[1]


def test_folds_are_judged_the_same(histories, both_ways):
    expected, got = both_ways(lambda: training.cross_validate(histories, training.full_grid()[:1]))
    assert expected == got


def test_rows_of_one_class_are_left_to_spark_ml(histories, monkeypatch):
    monkeypatch.setattr(training, "WIDE_TERMS", 0)
    model = training.fit_end_to_end(histories.withColumn("gender_age", F.lit(LABELS[3])))
    assert {r.gender_age_pred for r in model.transform(histories.drop("gender_age")).collect()} == {LABELS[3]}
