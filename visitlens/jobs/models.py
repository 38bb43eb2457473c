"""Training, tuning, evaluation and batch-scoring jobs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.json_text import parse_json_object
from visitlens.functions.labels import LABELS, is_valid_label
from visitlens.jobs.ingest import accepted_messages, accepted_requests
from visitlens.operators.folds import fold_of
from visitlens.operators.linear import accuracy, accuracy_by_confidence
from visitlens.plans import saved, training
from visitlens.plans.models import (ELASTIC_NET, basic_predictions, end_to_end_predictions,
                                    linear_weights, with_tokens)
from visitlens.plans.stages import DomainStage, StableVocabulary
from visitlens.sources import json_lines
from visitlens.sources.schemas import HISTORY_DDL
from visitlens.sources.tables import read_table
from visitlens.session import fresh_path


def _valid_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.training_rows(read_table(spark, data_dir, "histories"))


def _fit_logistic(spark: SparkSession, data_dir: str, lr: LogisticRegression) -> DataFrame:
    """Fit on valid histories' domain counts; one row per class summarising the weights."""
    rows = with_tokens(_valid_histories(spark, data_dir))
    indexer = StringIndexerModel.from_labels(list(LABELS), inputCol="gender_age", outputCol="label")
    fitted = training.fit_stages(rows, [indexer, StableVocabulary()], lr, [])
    model = fitted.stages[-1]
    coef = model.coefficientMatrix.toArray()
    out = []
    for i in range(coef.shape[0]):
        label = LABELS[i] if i < len(LABELS) else str(i)
        out.append((label, float(model.interceptVector[i]),
                    int((coef[i] != 0.0).sum()), float(abs(coef[i]).max()) if coef.shape[1] else 0.0))
    return spark.createDataFrame(
        out, "label string, intercept double, nonzero_weights bigint, max_abs_weight double")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised multinomial logistic regression on domain counts (defaults).

    Returns one row per class summarising the fitted weights."""
    return _fit_logistic(spark, data_dir, LogisticRegression())


def fit_logistic_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression with penalty 0.01, mix 0.5 and 10 iterations; per-class summary."""
    return _fit_logistic(spark, data_dir, LogisticRegression(**ELASTIC_NET))


def fit_basic_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the basic model on valid histories and predict them."""
    rows = with_tokens(_valid_histories(spark, data_dir))
    model = training.fit_basic(rows)
    return basic_predictions(model, rows, keep=("uid", "gender_age"))


def fit_end_to_end_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the end-to-end model on valid histories and score every history row."""
    model = training.fit_end_to_end(_valid_histories(spark, data_dir))
    return end_to_end_predictions(model, read_table(spark, data_dir, "histories"), keep=("uid",))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the basic model on folds 1 and 2 and measure accuracy on fold 0."""
    rows = with_tokens(_valid_histories(spark, data_dir)).withColumn("fold", fold_of("uid"))
    model = training.fit_basic(rows.where(F.col("fold") != 0))
    pred = basic_predictions(model, rows.where(F.col("fold") == 0), keep=("gender_age",))
    return (pred.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                     F.coalesce(F.sum((F.col("gender_age") == F.col("predicted")).cast("bigint")),
                                F.lit(0)).cast("bigint").alias("correct"))
                .select("rows", "correct",
                        F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("accuracy")))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the end-to-end model on each uid fold."""
    results = training.cross_validate(_valid_histories(spark, data_dir), training.single_point_grid())
    return spark.createDataFrame([(r.fold, r.rows, r.accuracy[0]) for r in results],
                                 "fold int, rows bigint, accuracy double")


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out accuracy of every point of the twelve-point grid."""
    grid = training.full_grid()
    results = training.cross_validate(_valid_histories(spark, data_dir), grid)
    return spark.createDataFrame(
        [(p["elasticNetParam"], p["maxIter"], p["regParam"], training.mean_accuracy(results, i))
         for i, p in enumerate(grid)],
        "elastic_net_param double, max_iter int, reg_param double, mean_accuracy double")


def select_best_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Grid-search, refit the winner on all valid rows, save it, report its settings."""
    rows = _valid_histories(spark, data_dir)
    grid = training.full_grid()
    results = training.cross_validate(rows, grid)
    best, mean = training.best_point(grid, results)
    model = training.fit_end_to_end(rows, grid[best])
    path = model_path or saved.new_model_path(spark, "best")
    training.save(model, path)
    hp = training.hyperparameters(training.load(path))
    return spark.createDataFrame(
        [(float(hp["regParam"]), int(hp["maxIter"]), float(hp["elasticNetParam"]), mean)],
        "reg_param double, max_iter int, elastic_net_param double, mean_accuracy double")


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, score, save, load in a new session and score again, side by side."""
    model = training.fit_end_to_end(_valid_histories(spark, data_dir))
    path = fresh_path(spark, "round-trip-model")
    training.save(model, path)
    reloaded = training.load(path, spark.newSession())
    histories = read_table(spark, data_dir, "histories")
    before = end_to_end_predictions(
        model, histories.select("uid", "visits"), keep=("uid", "visits"), out="before")
    both = end_to_end_predictions(reloaded, before, keep=("uid", "before"), out="after")
    return both


def domain_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The domain stage, saved and reloaded, applied to the histories."""
    path = fresh_path(spark, "domain-stage")
    DomainStage(inputCol="visits", outputCol="domains").write().overwrite().save(path)
    stage = DomainStage.load(path)
    return stage.transform(read_table(spark, data_dir, "histories")).select("uid", "gender_age", "domains")


# --- training jobs from JSON-lines files, and scoring with what they saved, or with
# the model at a given path ---

def _lines(spark: SparkSession, data_dir: str, lines_path: str | None) -> DataFrame:
    """Training lines: those of the JSON-lines files under ``lines_path``, or else the stored ones."""
    return json_lines.read_text_lines(spark, lines_path) if lines_path else read_table(spark, data_dir, "train_lines")


def _lines_training(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Histories read from the training lines; bad lines and invalid labels are
    written to a quarantine table and left out."""
    parsed = json_lines.parse_history_lines(lines)
    bad = json_lines.bad_lines(lines).select("*", F.lit("malformed line").alias("reason"))
    invalid = (lines.select("*",
                            parse_json_object(F.col("value"), HISTORY_DDL)
                            .alias("h"))
               .where(F.col("h").isNotNull() & ~is_valid_label(F.col("h.gender_age")))
               .select(*lines.columns, F.lit("invalid label").alias("reason")))
    bad.unionByName(invalid).write.mode("overwrite").parquet(quarantine_path)
    return training.training_rows(parsed)


def _train_basic(lines: DataFrame, path: str) -> None:
    rows = with_tokens(_lines_training(lines, path + "-quarantine"))
    training.save(training.fit_basic(rows), path)


def _train_tuned(lines: DataFrame, path: str) -> float:
    rows = _lines_training(lines, path + "-quarantine")
    grid = training.single_point_grid()
    results = training.cross_validate(rows, grid)
    best, mean = training.best_point(grid, results)
    training.save(training.fit_end_to_end(rows, grid[best]), path)
    return mean


def train_basic_model(spark: SparkSession, data_dir: str, lines_path: str | None = None) -> DataFrame:
    """Train and save the basic model from the stored training lines, or the JSON-lines
    files under ``lines_path``; the saved model's prediction for every training row."""
    path = saved.new_model_path(spark, "basic")
    lines = _lines(spark, data_dir, lines_path)
    _train_basic(lines, path)
    saved.publish_model(spark, data_dir, "basic", path)
    rows = training.training_rows(json_lines.parse_history_lines(lines))
    return basic_predictions(training.load(path), rows, keep=("uid", "gender_age"))


def train_tuned_model(spark: SparkSession, data_dir: str, lines_path: str | None = None) -> DataFrame:
    """Cross-validate, refit and save the tuned end-to-end model; report it.

    Reads the stored training lines, or the JSON-lines files under ``lines_path``."""
    path = saved.new_model_path(spark, "tuned")
    mean = _train_tuned(_lines(spark, data_dir, lines_path), path)
    saved.publish_model(spark, data_dir, "tuned", path)
    hp = training.hyperparameters(training.load(path))
    return spark.createDataFrame(
        [(float(hp["regParam"]), int(hp["maxIter"]), float(hp["elasticNetParam"]), mean)],
        "reg_param double, max_iter int, elastic_net_param double, cv_accuracy double")


def score_history_table(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Batch-score the history table with the saved tuned model into a table."""
    model = training.load(model_path or saved.current_model(spark, data_dir, "tuned"))
    histories = read_table(spark, data_dir, "histories").drop("gender_age")
    predictions = end_to_end_predictions(model, histories, keep=("uid",), out="gender_age")
    return saved.replace_table(predictions, data_dir, "history_predictions")


def backfill_score_messages(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Re-score a stored topic dump in one batch with the saved tuned model."""
    model = training.load(model_path or saved.current_model(spark, data_dir, "tuned"))
    rows = accepted_messages(spark, data_dir, "backfill_rejects")
    predictions = end_to_end_predictions(model, rows, keep=("partition", "offset", "uid"), out="gender_age")
    return saved.replace_table(predictions, data_dir, "backfill_predictions")


def score_requests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Answer posted requests with the saved tuned model.

    Writes unparsable requests to a rejects table and one JSON-lines response
    per request (histories in pos order) to a responses table; returns one
    row per history."""
    model = training.load(model_path or saved.current_model(spark, data_dir, "tuned"))
    rows = accepted_requests(spark, data_dir, "request_rejects").withColumn(
        "visits", F.transform("urls", lambda u: F.struct(u.alias("url"))))
    pred = end_to_end_predictions(model, rows, keep=("request_id", "pos", "uid"), out="gender_age")
    scored = saved.replace_table(pred, data_dir, "request_predictions")
    responses = (scored.groupBy("request_id")
                 .agg(F.array_sort(F.collect_list(F.struct("pos", F.to_json(F.struct("uid", "gender_age"))
                                                            .alias("line")))).alias("lines"))
                 .select("request_id", F.array_join(F.col("lines.line"), "\n").alias("response")))
    saved.replace_table(responses, data_dir, "request_responses")
    return scored


def export_model_weights(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The saved tuned model as plain numbers, for scorers outside the cluster.

    Writes output tables ``model_weights`` and ``model_bias``, which ``linear.linear_model``
    reads; returns both, where a null domain marks a label's bias.
    """
    model = training.load(model_path or saved.current_model(spark, data_dir, "tuned"))
    weights, bias = map(spark.createDataFrame, linear_weights(model))
    weights = saved.replace_table(weights, data_dir, "model_weights")
    bias = saved.replace_table(bias, data_dir, "model_bias")
    return weights.union(bias.select("label", F.lit(None).cast("string"), "bias"))


def unseen_histories(spark: SparkSession, data_dir: str, lines_path: str | None = None) -> DataFrame:
    """Validly labelled stored histories of visitors that no training line is about."""
    lines = json_lines.parse_history_lines(_lines(spark, data_dir, lines_path))
    trained = training.training_rows(lines).select("uid").distinct()
    return _valid_histories(spark, data_dir).join(trained, "uid", "left_anti")


def compare_saved_models(spark: SparkSession, data_dir: str, basic_path: str | None = None,
                         tuned_path: str | None = None) -> DataFrame:
    """Accuracy of the saved basic and tuned models on visitors neither was trained on."""
    basic = training.load(basic_path or saved.current_model(spark, data_dir, "basic"))
    tuned = training.load(tuned_path or saved.current_model(spark, data_dir, "tuned"))
    rows = unseen_histories(spark, data_dir)
    scored = {"basic": basic_predictions(basic, rows, keep=("gender_age",)),
              "tuned": end_to_end_predictions(tuned, rows, keep=("gender_age",), out="predicted")}
    first, second = (accuracy(predictions).select(F.lit(name).alias("model"), "*") for name, predictions in scored.items())
    return first.union(second)


def confidence_thresholds(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How many predictions of the saved tuned model remain at each minimum confidence, and how many
    are right, on visitors it was not trained on."""
    model = training.load(model_path or saved.current_model(spark, data_dir, "tuned"))
    scored = end_to_end_predictions(model, unseen_histories(spark, data_dir), keep=("gender_age",), out="predicted", confidence="confidence")
    return accuracy_by_confidence(scored, tuple(range(0, 100, 10)))


def retrain_and_promote(spark: SparkSession, data_dir: str, lines_path: str | None = None,
                        model_path: str | None = None) -> DataFrame:
    """Retrain the deployed model with newly labelled histories; deploy the new one only if it does better.

    The deployed model is the one at ``model_path``, or the one published last as ``deployed``. The
    candidate has its settings and learns from the training lines that it was trained on
    (``lines_path``: a folder of JSON-lines files) and from the stored histories outside fold 0. Both
    are judged on the visitors of fold 0 that no training line is about. A chosen candidate is
    published as ``deployed``; the earlier model's files stay, so scoring that uses them goes on.
    """
    deployed = training.load(model_path or saved.current_model(spark, data_dir, "deployed"))
    path = saved.new_model_path(spark, "candidate")
    old = _lines_training(_lines(spark, data_dir, lines_path), path + "-quarantine")
    new = _valid_histories(spark, data_dir).where(fold_of("uid") != 0)
    candidate = training.fit_end_to_end(old.unionByName(new), training.hyperparameters(deployed))
    tests = unseen_histories(spark, data_dir, lines_path).where(fold_of("uid") == 0)
    scored = end_to_end_predictions(deployed, tests, keep=("gender_age", "visits"), out="deployed")
    scored = end_to_end_predictions(candidate, scored, keep=("gender_age", "deployed"), out="candidate")
    found = scored.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(name) == F.col("gender_age")).alias(name)
                                                          for name in ("deployed", "candidate")]).first()
    better = found.candidate > found.deployed
    if better:
        training.save(candidate, path)
        saved.publish_model(spark, data_dir, "deployed", path)
    return spark.createDataFrame(
        [(name, found.rows, found[name], found[name] / found.rows if found.rows else None, better == (name == "candidate"))
         for name in ("deployed", "candidate")],
        "model string, rows bigint, correct bigint, accuracy double, chosen boolean")
