"""Spark ML stages, pipelines, tuning and model persistence."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from visitlens.functions.labels import LABELS
from visitlens.jobs import models as jobs
from visitlens.plans import saved, training
from visitlens.plans.models import end_to_end_predictions
from visitlens.plans.stages import DomainStage

VISITS = "array<struct<url:string,timestamp:bigint>>"


@pytest.fixture(scope="module")
def valid_rows(spark, sf_mid):
    return training.training_rows(spark.read.parquet(f"{sf_mid}/histories.parquet"))


@pytest.fixture(scope="module")
def fitted(valid_rows):
    return training.fit_end_to_end(valid_rows)


def test_domain_stage_saves_and_keeps_columns(spark):
    df = spark.createDataFrame(
        [("u1", ["keep"], [("http://www.a.test/x", 1), ("ftp://b", 2)])],
        f"uid string, urls array<string>, visits {VISITS}")
    path = os.path.join(tempfile.mkdtemp(prefix="stage-"), "s")
    DomainStage(inputCol="visits", outputCol="doms").write().overwrite().save(path)
    stage = DomainStage.load(path)
    assert (stage.getInputCol(), stage.getOutputCol()) == ("visits", "doms")
    row = stage.transform(df).first()
    assert row.urls == ["keep"] and row.doms == ["a.test", None]
    assert stage.transform(df).columns == ["uid", "urls", "visits", "doms"]


def test_end_to_end_predicts_labels_without_python(spark, fitted, sf_mid):
    histories = spark.read.parquet(f"{sf_mid}/histories.parquet")
    pred = end_to_end_predictions(fitted, histories, keep=("uid",))
    plan = pred._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    rows = pred.collect()
    assert len(rows) == histories.count() and {r.gender_age_pred for r in rows} <= set(LABELS)


def test_probabilities_sum_to_one(fitted, valid_rows):
    scored = fitted.transform(valid_rows.drop("gender_age").limit(50))
    for r in scored.select("probability").collect():
        assert sum(r.probability.toArray()) == pytest.approx(1.0)


def test_visit_order_and_times_do_not_matter(spark, fitted, sf_mid):
    histories = spark.read.parquet(f"{sf_mid}/histories.parquet").where(F.size("visits") > 1)
    shuffled = histories.withColumn("visits", F.transform(F.reverse("visits"), lambda v: F.struct(
        v["url"].alias("url"), F.lit(0).cast("bigint").alias("timestamp"))))
    a = Counter(tuple(r) for r in end_to_end_predictions(fitted, histories, keep=("uid",)).collect())
    b = Counter(tuple(r) for r in end_to_end_predictions(fitted, shuffled, keep=("uid",)).collect())
    assert a == b


def test_absent_class_still_decodes(spark, valid_rows):
    subset = valid_rows.where(F.col("gender_age") != "F:25-34")
    model = training.fit_end_to_end(subset)
    labelled = valid_rows.where(F.col("gender_age") == "M:35-44").limit(30)
    pred = end_to_end_predictions(model, labelled, keep=("gender_age",))
    assert {r.gender_age_pred for r in pred.collect()} <= set(LABELS)


def test_round_trip_predicts_the_same(spark, sf_mid):
    rows = jobs.model_round_trip(spark, sf_mid).collect()
    assert rows and all(r.before == r.after and r.before in LABELS for r in rows)


def test_holdout_beats_chance(spark, data_root):
    got = jobs.holdout_evaluation(spark, os.path.join(data_root, "sf0.1")).first()
    assert got.rows > 0 and got.accuracy > 0.3


def test_cross_validation_folds_partition_rows(valid_rows):
    results = training.cross_validate(valid_rows, training.single_point_grid())
    assert [r.fold for r in results] == [0, 1, 2]
    assert sum(r.rows for r in results) == valid_rows.count()
    assert all(0.0 <= r.accuracy[0] <= 1.0 for r in results)


def test_best_point_takes_highest_mean_and_earliest_tie():
    grid = training.full_grid()
    results = [training.FoldResult(k, 10, [0.5] * 12) for k in range(3)]
    for r in results:
        r.accuracy[7] = 0.8
        r.accuracy[9] = 0.8
    assert training.best_point(grid, results) == (7, pytest.approx(0.8))
    assert grid[0] == {"elasticNetParam": 0.1, "maxIter": 5, "regParam": 0.001}
    assert grid[-1] == {"elasticNetParam": 0.9, "maxIter": 10, "regParam": 0.01}


def test_tuned_training_reports_its_settings(spark, sf_small):
    row = jobs.train_tuned_model(spark, sf_small).first()
    assert (row.reg_param, row.max_iter, row.elastic_net_param) == (0.01, 10, 0.5)
    assert 0.0 <= row.cv_accuracy <= 1.0


def test_basic_training_beats_majority_share(spark, sf_mid):
    rows = jobs.train_basic_model(spark, sf_mid).collect()
    assert rows and {r.predicted for r in rows} <= set(LABELS)
    majority = max(Counter(r.gender_age for r in rows).values()) / len(rows)
    assert sum(r.predicted == r.gender_age for r in rows) / len(rows) > majority


def test_select_best_reports_the_winner(spark, sf_small):
    row = jobs.select_best_model(spark, sf_small).first()
    grid = {(p["elasticNetParam"], p["maxIter"], p["regParam"]) for p in training.full_grid()}
    assert (row.elastic_net_param, row.max_iter, row.reg_param) in grid
    assert 0.0 <= row.mean_accuracy <= 1.0


def test_training_quarantine_holds_bad_lines_and_labels(spark, odd_dir):
    import json as _json
    from tests import rules
    jobs.train_basic_model(spark, odd_dir)
    path = saved.current_model(spark, odd_dir, "basic") + "-quarantine"
    got = Counter((r.line_no, r.reason) for r in spark.read.parquet(path).collect())
    exp = Counter()
    for r in spark.read.parquet(f"{odd_dir}/train_lines.parquet").collect():
        if r.value.strip() == "":
            continue
        if not rules.is_json_object(r.value):
            exp[(r.line_no, "malformed line")] += 1
        elif _json.loads(r.value).get("gender_age") not in LABELS:
            exp[(r.line_no, "invalid label")] += 1
    assert got == exp


def test_scoring_uses_the_model_trained_last_and_never_trains(spark, sf_small, monkeypatch):
    folder = os.path.join(tempfile.mkdtemp(prefix="tables-"), "copy")
    os.symlink(sf_small, folder)
    with pytest.raises(LookupError, match="train_tuned_model"):
        jobs.score_history_table(spark, folder)
    jobs.train_tuned_model(spark, folder)
    first = saved.current_model(spark, folder, "tuned")
    jobs.train_tuned_model(spark, folder)
    last = saved.current_model(spark, folder, "tuned")
    assert first != last
    monkeypatch.setattr(training, "fit_stages", None)
    histories = spark.read.parquet(f"{sf_small}/histories.parquet")
    for path, given in ((last, None), (first, first)):
        expected = end_to_end_predictions(training.load(path), histories, keep=("uid",), out="gender_age")
        got = jobs.score_history_table(spark, folder, given)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_fits_keep_no_visits_in_memory(valid_rows, monkeypatch):
    kept = []
    persist = type(valid_rows).persist
    monkeypatch.setattr(type(valid_rows), "persist", lambda df, *a: kept.append(df.columns) or persist(df, *a))
    training.fit_end_to_end(valid_rows)
    assert kept and not {"visits", "domains"} & {c for columns in kept for c in columns}
