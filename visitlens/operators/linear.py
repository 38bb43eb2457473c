"""Scoring with a given linear model over domain counts.

For class c, ``score_c = bias_c + sum over visits of weight(c, domain)``; a
pair missing from the weight table, or a null domain, adds 0. The predicted
class is the highest score, ties to the earlier label in sorted order, and
probabilities are the softmax of the ten scores.

Plan: each history's distinct domains are counted inside the row
(``with_term_counts``), the (history, domain, count) entries are joined with
the weight table and summed back per history. The weight table is one row
per domain with the ten class weights; it is broadcast when its row count is
within ``BROADCAST_DOMAINS`` (checked, not assumed) and shuffle-joined
otherwise. Summing is partially aggregated before the exchange, so the
shuffle carries about one row per history. Biases are ten numbers, one per
class, and travel as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.labels import LABELS, label_at
from visitlens.operators.terms import with_term_counts

BROADCAST_DOMAINS = 500_000
_N = len(LABELS)


@dataclass
class LinearModel:
    """Weights as a DataFrame (domain, w: array of ten doubles) and ten biases."""
    weights: DataFrame
    bias: list[float]
    broadcastable: bool

    def weight_side(self) -> DataFrame:
        w = self.weights.select(F.col("domain").alias("_domain"), F.col("w").alias("_w"))
        return F.broadcast(w) if self.broadcastable else w


def linear_model(class_weights: DataFrame, class_bias: DataFrame) -> LinearModel:
    """Pivot the weight table to one row per domain and read the ten biases."""
    weights = (class_weights.where(F.col("label").isin(*LABELS))
               .groupBy("domain")
               .agg(*[F.max(F.when(F.col("label") == lab, F.col("weight"))).alias(f"w{i}")
                      for i, lab in enumerate(LABELS)])
               .select("domain", F.array(*[F.coalesce(F.col(f"w{i}"), F.lit(0.0))
                                           for i in range(_N)]).alias("w")))
    bias_rows = class_bias.where(F.col("label").isin(*LABELS)).select("label", "bias").collect()
    by_label = {r.label: float(r.bias) for r in bias_rows}
    bias = [by_label.get(lab, 0.0) for lab in LABELS]
    n_domains = class_weights.select("domain").distinct().count()
    return LinearModel(weights, bias, n_domains <= BROADCAST_DOMAINS)


def class_scores(df: DataFrame, model: LinearModel, domains: Column,
                 keep: tuple[str, ...], **also: Column) -> DataFrame:
    """``keep`` columns plus ``scores``: the ten class scores of each input row.

    ``also`` names further aggregates over a row's entries: ``e`` (term, n) and its weights ``_w``.
    """
    rid = "_rid"
    rows = (df.select(*keep, domains.alias("_d"))
              .withColumn(rid, F.monotonically_increasing_id()))
    rows = with_term_counts(rows, F.col("_d"), "_tc").drop("_d")
    entries = rows.select(rid, *keep, F.explode_outer("_tc").alias("e"))
    joined = entries.join(model.weight_side(), F.col("e.term") == F.col("_domain"), "left")
    # The kept columns depend on the row id; grouping by them too keeps the
    # buffers fixed-width so Spark can use hash (not sort) aggregation.
    sums = joined.groupBy(rid, *keep).agg(
        *[F.sum(F.col("e.n") * F.col("_w")[i]).alias(f"_s{i}") for i in range(_N)],
        *[column.alias(name) for name, column in also.items()])
    scores = F.array(*[F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) + F.lit(model.bias[i])
                       for i in range(_N)])
    return sums.select(*keep, scores.alias("scores"), *also)


def predicted_label(scores: Column | str) -> Column:
    """Label of the highest score; ties go to the earlier label."""
    scores = F.col(scores) if isinstance(scores, str) else scores
    idx = F.array_position(scores, F.array_max(scores))
    return F.element_at(F.array(*[F.lit(x) for x in LABELS]), idx.cast("int"))


def softmax(scores: Column | str) -> Column:
    """Softmax of an array of scores, shifted by the maximum for stability."""
    scores = F.col(scores) if isinstance(scores, str) else scores
    top = F.array_max(scores)
    e = F.transform(scores, lambda s: F.exp(s - top))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def predict(df: DataFrame, model: LinearModel, domains: Column,
            keep: tuple[str, ...], out: str = "gender_age") -> DataFrame:
    """``keep`` columns plus the predicted label of each row."""
    scored = class_scores(df, model, domains, keep)
    return scored.select(*keep, predicted_label("scores").alias(out))


def explain(df: DataFrame, model: LinearModel, domains: Column, keep: tuple[str, ...]) -> DataFrame:
    """How much each visited domain speaks for a row's predicted class.

    One row per input row and domain that tells ``gender_age``, the predicted class, from
    ``runner_up``, the class with the next highest score: ``contribution`` is the number of
    visits times the difference of the two weights. A row's contributions and the
    difference of the biases add up to its lead in score.

    Only domains that the model knows are gathered, once each, so a row's list is never
    longer than its visits.
    """
    known = F.collect_list(F.when(F.col("_w").isNotNull(), F.struct(F.col("e.term"), F.col("e.n"), F.col("_w").alias("w"))))
    scored = class_scores(df, model, domains, keep, known=known)
    # Ascending by negated score, then by position: ties go to the earlier label.
    order = F.array_sort(F.transform("scores", lambda score, i: F.struct((-score).alias("down"), i.alias("i"))))
    ranked = scored.select(*keep, "known", order.alias("_order"))
    ranked = ranked.select(*keep, F.col("_order")[0]["i"].alias("_first"), F.col("_order")[1]["i"].alias("_second"),
                           F.explode_outer("known").alias("d"))
    contribution = F.col("d.n") * (F.get("d.w", F.col("_first")) - F.get("d.w", F.col("_second")))
    return (ranked.select(*keep, label_at("_first").alias("gender_age"), label_at("_second").alias("runner_up"),
                          F.col("d.term").alias("domain"), F.col("d.n").alias("visits"), contribution.alias("contribution"))
            .where("contribution != 0"))


def class_probabilities(df: DataFrame, model: LinearModel, domains: Column,
                        keep: tuple[str, ...] = ("uid",)) -> DataFrame:
    """One row per (input row, class): label, score and softmax probability."""
    scored = class_scores(df, model, domains, keep)
    labels = F.array(*[F.lit(x) for x in LABELS])
    return (scored.select(*keep, F.posexplode(F.arrays_zip(
                F.col("scores").alias("score"), softmax("scores").alias("probability"))).alias("i", "c"))
            .select(*keep, F.element_at(labels, F.col("i") + 1).alias("label"),
                    F.col("c.score").alias("score"), F.col("c.probability").alias("probability")))


def accuracy(pred: DataFrame, label: str = "gender_age", predicted: str = "predicted") -> DataFrame:
    """rows, correct and accuracy (null when there are no rows)."""
    return (pred.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                     F.sum((F.col(label) == F.col(predicted)).cast("bigint")).alias("correct"))
                .select("rows", F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
                        F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("accuracy")))


def accuracy_by_confidence(pred: DataFrame, percents: tuple[int, ...], label: str = "gender_age",
                           predicted: str = "predicted", confidence: str = "confidence") -> DataFrame:
    """What remains of the predictions, and how much of it is right, at each minimum confidence.

    All thresholds are counted in one aggregation and unpivoted, so each has a row even
    when nothing reaches it. ``share`` and ``accuracy`` are null where nothing can be divided.
    """
    right = F.col(label) == F.col(predicted)
    counts = [F.count(F.lit(1)).alias("_all")]
    for p in percents:
        sure = F.col(confidence) >= F.lit(p / 100)
        counts += [F.count_if(sure).alias(f"n{p}"), F.count_if(sure & right).alias(f"c{p}")]
    stack = "stack(%d, %s) as (min_percent, rows, correct)" % (len(percents), ", ".join(f"{p}, n{p}, c{p}" for p in percents))
    return pred.agg(*counts).select("_all", F.expr(stack)).select(
        "min_percent", "rows", F.when(F.col("_all") > 0, F.col("rows") / F.col("_all")).alias("share"),
        "correct", F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("accuracy"))


def confusion(pred: DataFrame, label: str = "gender_age", predicted: str = "predicted") -> DataFrame:
    """Counts per (stored label, predicted label) pair that occurs."""
    return pred.groupBy(label, predicted).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def class_metrics(pred: DataFrame, label: str = "gender_age", predicted: str = "predicted") -> DataFrame:
    """Per-class support, predicted, correct, precision, recall and F1; ten rows.

    All thirty counts come from one aggregation and are unpivoted, so every
    class has a row even when it never occurs.
    """
    l, p = F.col(label), F.col(predicted)
    aggs = []
    for i, lab in enumerate(LABELS):
        aggs += [F.sum((l == lab).cast("bigint")).alias(f"s{i}"),
                 F.sum((p == lab).cast("bigint")).alias(f"p{i}"),
                 F.sum(((l == lab) & (p == lab)).cast("bigint")).alias(f"c{i}")]
    stack = "stack(%d, %s) as (label, support, predicted, correct)" % (
        _N, ", ".join(f"'{lab}', s{i}, p{i}, c{i}" for i, lab in enumerate(LABELS)))
    counts = pred.agg(*aggs).select(F.expr(stack))
    support = F.coalesce("support", F.lit(0)).cast("bigint")
    pred_n = F.coalesce("predicted", F.lit(0)).cast("bigint")
    correct = F.coalesce("correct", F.lit(0)).cast("bigint")
    out = counts.select("label", support.alias("support"), pred_n.alias("predicted"),
                        correct.alias("correct"))
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("correct") / F.col("support"))
    out = out.select("*", precision.alias("precision"), recall.alias("recall"))
    f1 = (F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None).cast("double"))
           .when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
           .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
    return out.select("*", f1.alias("f1"))


def known_domain_share(df: DataFrame, domains: Column, model: LinearModel) -> DataFrame:
    """visits with a non-null domain, how many fall on the model's domains, and the share."""
    rows = with_term_counts(df.select(domains.alias("_d")), F.col("_d"), "_tc")
    entries = rows.select(F.explode_outer("_tc").alias("e")).where(F.col("e").isNotNull())
    joined = entries.join(model.weight_side(), F.col("e.term") == F.col("_domain"), "left")
    out = joined.agg(F.coalesce(F.sum("e.n"), F.lit(0)).cast("bigint").alias("visits"),
                     F.coalesce(F.sum(F.when(F.col("_domain").isNotNull(), F.col("e.n"))), F.lit(0))
                      .cast("bigint").alias("known"))
    return out.select("visits", "known",
                      F.when(F.col("visits") > 0, F.col("known") / F.col("visits")).alias("share"))


def class_mix_by_day(pred: DataFrame, reference_share: list[float], day: str = "day",
                     predicted: str = "gender_age") -> DataFrame:
    """Per day, every class's predicted count and share next to a reference share.

    One aggregation counts all ten classes per day and ``stack`` unpivots
    them, so each day has ten rows (zeros included) without a join.
    """
    counts = pred.groupBy(day).agg(*[F.sum((F.col(predicted) == lab).cast("bigint")).alias(f"c{i}")
                                     for i, lab in enumerate(LABELS)])
    stack = "stack(%d, %s) as (gender_age, messages, training_share)" % (
        _N, ", ".join(f"'{lab}', c{i}, cast({reference_share[i]!r} as double)"
                      for i, lab in enumerate(LABELS)))
    total = sum(F.coalesce(F.col(f"c{i}"), F.lit(0)) for i in range(_N))
    rows = counts.select(day, total.alias("_total"), F.expr(stack))
    share = F.when(F.col("_total") > 0, F.col("messages") / F.col("_total"))
    return rows.select(day, "gender_age", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                         share.alias("share"), "training_share",
                         (share - F.col("training_share")).alias("share_gap"))


def audience(visited: DataFrame, predicted: str = "gender_age") -> DataFrame:
    """visitors and share of each class among the rows (domain, class) of each domain.

    All classes are counted in one aggregation per domain and unpivoted, so the share
    needs no second pass; classes without visitors have no row.
    """
    counts = visited.groupBy("domain").agg(*[F.sum((F.col(predicted) == label).cast("bigint")).alias(f"c{i}") for i, label in enumerate(LABELS)])
    stack = "stack(%d, %s) as (gender_age, visitors)" % (_N, ", ".join(f"'{label}', c{i}" for i, label in enumerate(LABELS)))
    rows = counts.select("domain", sum(F.col(f"c{i}") for i in range(_N)).alias("_all"), F.expr(stack))
    return rows.where("visitors > 0").select("domain", "gender_age", "visitors", (F.col("visitors") / F.col("_all")).alias("share"))
