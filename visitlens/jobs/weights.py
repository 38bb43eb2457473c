"""Jobs that apply a given linear model (class_weights, class_bias)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.domains import url_domains, visit_domains
from visitlens.functions.labels import LABELS, is_valid_label
from visitlens.operators import linear
from visitlens.sources import messages, requests
from visitlens.sources.tables import read_table
from visitlens.streaming.latest import latest


def load_model(spark: SparkSession, data_dir: str) -> linear.LinearModel:
    """The given linear model of ``data_dir`` (class_weights, class_bias)."""
    return linear.linear_model(read_table(spark, data_dir, "class_weights"),
                               read_table(spark, data_dir, "class_bias"))


def visitor_classes(messages_read: DataFrame, model: linear.LinearModel) -> DataFrame:
    """Class of each visitor by the message with their latest visit: (uid, last_visit,
    value, gender_age).

    ``messages_read`` has uid, visits and the message ``value``, of which the greater one
    decides between messages with the same latest visit. Null uids are left out.
    """
    times = F.array_max(F.col("visits.timestamp"))
    current = latest(messages_read.where(F.col("uid").isNotNull()).select("uid", times.alias("last_visit"), "value", "visits"),
                     "uid", ("last_visit", "value"))
    return linear.predict(current, model, visit_domains("visits"), keep=("uid", "last_visit", "value"), out="gender_age")


def site_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors of each domain by predicted class, and each class's share of the domain's audience."""
    decoded = messages.decode_messages(read_table(spark, data_dir, "visit_messages"), keep=("value",))
    classes = visitor_classes(decoded, load_model(spark, data_dir)).select("uid", "gender_age")
    visited = (decoded.where(F.col("uid").isNotNull())
               .select("uid", F.explode_outer(F.array_distinct(visit_domains("visits"))).alias("domain"))
               .where(F.col("domain") != "").distinct())
    return linear.audience(visited.join(classes, "uid"))


def _scored(spark: SparkSession, data_dir: str, histories: DataFrame) -> DataFrame:
    """Stored label and prediction of every row of ``histories``."""
    return linear.predict(histories, load_model(spark, data_dir), visit_domains("visits"),
                          keep=("uid", "gender_age"), out="predicted")


def score_given_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every history row."""
    scored = _scored(spark, data_dir, read_table(spark, data_dir, "histories"))
    return scored.select("uid", F.col("predicted").alias("gender_age"))


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class score and softmax probability of every history row."""
    model = load_model(spark, data_dir)
    histories = read_table(spark, data_dir, "histories")
    return linear.class_probabilities(histories, model, visit_domains("visits"), keep=("uid",))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visited domains that decided each history's predicted class, and by how much."""
    histories = read_table(spark, data_dir, "histories")
    return linear.explain(histories, load_model(spark, data_dir), visit_domains("visits"), keep=("uid",))


def encode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction as one JSON object text {uid, gender_age}."""
    scored = score_given_weights(spark, data_dir)
    return scored.select(F.to_json(F.struct("uid", "gender_age")).alias("value"))


def _valid_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, read_table(spark, data_dir, "histories").where(is_valid_label("gender_age")))


def accuracy_given_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the given model on valid training histories."""
    return linear.accuracy(_valid_scored(spark, data_dir))


def confusion_given_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored label against the given model's prediction, with counts."""
    return linear.confusion(_valid_scored(spark, data_dir))


def class_metrics_given_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the given model."""
    return linear.class_metrics(_valid_scored(spark, data_dir))


def oov_share_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of streamed visits whose domain the model knows."""
    model = load_model(spark, data_dir)
    decoded = messages.decode_messages(read_table(spark, data_dir, "visit_messages"))
    return linear.known_domain_share(decoded, visit_domains("visits"), model)


def request_responses_given_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prediction per history of every posted request."""
    model = load_model(spark, data_dir)
    rows = requests.explode_requests(read_table(spark, data_dir, "request_log"))
    return linear.predict(rows, model, url_domains(F.col("urls")),
                          keep=("request_id", "pos", "uid"), out="gender_age")


def label_drift_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of message time: the class mix the given model predicts on
    the message stream next to the stored training label mix, to flag drift
    in the audience."""
    model = load_model(spark, data_dir)
    decoded = messages.decode_messages(read_table(spark, data_dir, "visit_messages"),
                                       keep=("timestamp",))
    # The UTC calendar day, whatever the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    pred = linear.predict(decoded.withColumn("day", utc_day), model,
                          visit_domains("visits"), keep=("day",), out="gender_age")
    labels = (read_table(spark, data_dir, "histories").where(is_valid_label("gender_age"))
              .groupBy("gender_age").count().collect())
    total = sum(r["count"] for r in labels)
    by_label = {r.gender_age: r["count"] for r in labels}
    reference = [by_label.get(lab, 0) / total if total else 0.0 for lab in LABELS]
    return linear.class_mix_by_day(pred, reference)
