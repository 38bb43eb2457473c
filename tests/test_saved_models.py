"""What saved models are used for: exported weights, comparison on unseen visitors, output tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.rules import LABELS, tokens
from visitlens.jobs import models as jobs
from visitlens.operators.folds import assign_folds
from visitlens.plans import saved, training
from visitlens.plans.models import basic_predictions, end_to_end_predictions
from visitlens.sources import json_lines


@pytest.fixture(scope="module")
def trained(spark, sf_mid):
    jobs.train_basic_model(spark, sf_mid)
    jobs.train_tuned_model(spark, sf_mid)
    return {kind: training.load(saved.current_model(spark, sf_mid, kind)) for kind in ("basic", "tuned")}


def test_exported_weights_predict_like_the_model(spark, sf_mid, trained):
    rows = jobs.export_model_weights(spark, sf_mid).collect()
    bias = {r.label: r.weight for r in rows if r.domain is None}
    weight = defaultdict(lambda: defaultdict(float))
    for r in rows:
        if r.domain is not None:
            assert r.weight != 0
            weight[r.domain][r.label] = r.weight
    assert sorted(bias) == LABELS and len({(r.label, r.domain) for r in rows}) == len(rows)
    histories = spark.read.parquet(f"{sf_mid}/histories.parquet")
    scored, right = end_to_end_predictions(trained["tuned"], histories, keep=("gender_age", "visits")).collect(), 0
    for row in scored:
        count = Counter(tokens(row.visits))
        total = sorted(((bias[label] + sum(n * weight[t][label] for t, n in count.items()), label) for label in LABELS), reverse=True)
        assert total[0][1] == row.gender_age_pred or total[0][0] - total[1][0] < 1e-6
        right += total[0][1] == row.gender_age
    stored = [saved.current_table(spark, sf_mid, name) for name in ("model_weights", "model_bias")]
    assert [t.count() for t in stored] == [len(rows) - 10, 10]


def test_models_are_compared_on_unseen_visitors(spark, sf_mid, trained):
    lines = json_lines.parse_history_lines(spark.read.parquet(f"{sf_mid}/train_lines.parquet")).collect()
    known = {r.uid for r in lines if r.gender_age in LABELS and r.uid is not None}
    histories = spark.read.parquet(f"{sf_mid}/histories.parquet")
    unseen = [r for r in histories.collect() if r.gender_age in LABELS and r.uid not in known]
    rows = spark.createDataFrame(unseen, histories.schema)
    want = {"basic": basic_predictions(trained["basic"], rows, keep=("gender_age",)),
            "tuned": end_to_end_predictions(trained["tuned"], rows, keep=("gender_age",), out="predicted")}
    got = {r.model: r for r in jobs.compare_saved_models(spark, sf_mid).collect()}
    assert got.keys() == want.keys()
    for kind, predictions in want.items():
        correct = sum(r.gender_age == r.predicted for r in predictions.collect())
        assert (got[kind].rows, got[kind].correct, got[kind].accuracy) == (len(unseen), correct, correct / len(unseen))


def test_confident_predictions_are_counted(spark, sf_mid, trained):
    scored = trained["tuned"].transform(jobs.unseen_histories(spark, sf_mid).withColumnRenamed("gender_age", "stored")).collect()
    sure = [(max(r.probability), r.gender_age_pred == r.stored) for r in scored]
    got = {r.min_percent: r for r in jobs.confidence_thresholds(spark, sf_mid).collect()}
    assert sorted(got) == list(range(0, 100, 10)) and got[0].rows == len(sure) > 0
    for percent, r in got.items():
        kept = [right for confidence, right in sure if confidence >= percent / 100]
        assert (r.rows, r.correct, r.share) == (len(kept), sum(kept), len(kept) / len(sure))
        assert r.accuracy == (sum(kept) / len(kept) if kept else None)


def test_only_a_better_model_is_deployed(spark, sf_mid, trained, tmp_path):
    folder = str(tmp_path / "lines")
    spark.read.parquet(f"{sf_mid}/train_lines.parquet").select("value").write.text(folder)
    # Deployed first: a model that learned one label only, so that any other does better.
    one = training.training_rows(json_lines.read_history_files(spark, folder)).withColumn("gender_age", F.lit("F:18-24"))
    weak = saved.new_model_path(spark, "weak")
    training.save(training.fit_end_to_end(one), weak)
    saved.publish_model(spark, sf_mid, "deployed", weak)
    first = {r.model: r for r in jobs.retrain_and_promote(spark, sf_mid, folder).collect()}
    promoted = saved.current_model(spark, sf_mid, "deployed")
    assert promoted != weak and first["candidate"].chosen and not first["deployed"].chosen
    known = {r.uid for r in training.training_rows(json_lines.read_history_files(spark, folder)).collect()} - {None}
    folds = {r.uid: r.fold for r in assign_folds(spark.read.parquet(f"{sf_mid}/histories.parquet")).collect()}
    tests = [r for r in spark.read.parquet(f"{sf_mid}/histories.parquet").collect()
             if r.gender_age in LABELS and r.uid not in known and folds[r.uid] == 0]
    assert first["deployed"].rows == first["candidate"].rows == len(tests)
    assert first["deployed"].correct == sum(r.gender_age == "F:18-24" for r in tests)
    # The same training again is no better than what it deployed.
    second = {r.model: r for r in jobs.retrain_and_promote(spark, sf_mid, folder).collect()}
    assert second["deployed"].correct == first["candidate"].correct and second["deployed"].chosen
    assert saved.current_model(spark, sf_mid, "deployed") == promoted


def test_training_reads_a_folder_of_files(spark, sf_mid, trained, tmp_path):
    folder = str(tmp_path / "lines")
    spark.read.parquet(f"{sf_mid}/train_lines.parquet").select("value").write.text(folder)
    before = saved.current_model(spark, sf_mid, "basic")
    rows = jobs.train_basic_model(spark, sf_mid, folder).count()
    assert rows == training.training_rows(json_lines.parse_history_lines(spark.read.parquet(f"{sf_mid}/train_lines.parquet"))).count()
    assert saved.current_model(spark, sf_mid, "basic") != before


def test_end_to_end_model_learns_the_labels(spark, sf_mid, trained):
    """A model whose labels are decoded in another order would be right for a tenth of its rows."""
    rows = training.training_rows(json_lines.parse_history_lines(spark.read.parquet(f"{sf_mid}/train_lines.parquet")))
    scored = end_to_end_predictions(trained["tuned"], rows, keep=("gender_age",))
    assert scored.agg(F.avg((F.col("gender_age") == F.col("gender_age_pred")).cast("int"))).first()[0] > 0.5


def test_a_later_table_takes_the_place_of_an_earlier_one(spark, tmp_path):
    data = str(tmp_path)
    with pytest.raises(LookupError):
        saved.current_table(spark, data, "numbers")
    for count in (3, 2):
        assert saved.replace_table(spark.range(count), data, "numbers").count() == count
        assert saved.current_table(spark, data, "numbers").count() == count


def test_folds_are_judged_by_models_of_the_other_folds(spark, sf_mid):
    from pyspark.ml.classification import LogisticRegression
    from visitlens.plans.models import ELASTIC_NET
    from visitlens.plans.stages import StableVocabulary
    rows = training.training_rows(spark.read.parquet(f"{sf_mid}/histories.parquet"))
    data = training._labelled_tokens(rows).cache()
    for found in training.cross_validate(rows, training.single_point_grid()):
        train, test = data.where(F.col("fold") != found.fold), data.where(F.col("fold") == found.fold)
        vocabulary = StableVocabulary().fit(train)
        model = LogisticRegression(**ELASTIC_NET).fit(vocabulary.transform(train))
        right = model.transform(vocabulary.transform(test)).where("label = prediction").count()
        assert found.rows == test.count() and abs(found.accuracy[0] - right / found.rows) < 0.02
