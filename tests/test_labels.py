"""Label numbering, decoding and folds."""

from collections import Counter

from tests import rules
from visitlens.jobs import labels
from visitlens.functions.labels import LABELS


def test_label_list_is_sorted_product():
    assert list(LABELS) == sorted(f"{g}:{a}" for g in ("M", "F")
                                  for a in ("18-24", "25-34", "35-44", "45-54", ">=55"))
    assert list(LABELS) == rules.LABELS


def test_decode_fixed_round_trips(spark, odd_dir):
    rows = labels.decode_labels_fixed(spark, odd_dir).collect()
    assert rows and all(LABELS[int(r.idx)] == r.decoded for r in rows)


def test_decode_fixed_survives_missing_classes(spark):
    df = spark.createDataFrame([("u1", "M:>=55", None), ("u2", "F:18-24", None),
                                ("u3", "m:25-34", None), ("u4", None, None)],
                               "uid string, gender_age string, visits array<struct<url:string,timestamp:bigint>>")
    from visitlens.operators import labels as L
    got = {r.uid: (r.idx, r.decoded) for r in L.decode_labels_fixed(df).collect()}
    assert got == {"u1": (9.0, "M:>=55"), "u2": (0.0, "F:18-24")}
    assert {r.uid for r in L.label_quarantine(df).collect()} == {"u3", "u4"}


def test_folds_are_by_uid_and_balanced(spark, data_root):
    import os
    folder = os.path.join(data_root, "sf0.1")
    got = labels.assign_folds(spark, folder).collect()
    uids = {r.uid for r in spark.read.parquet(f"{folder}/histories.parquet").select("uid").collect()}
    assert {r.uid for r in got} == uids and len(got) == len(uids)
    again = {r.uid: r.fold for r in labels.assign_folds(spark, folder).collect()}
    assert all(again[r.uid] == r.fold for r in got)
    counts = Counter(r.fold for r in got)
    assert set(counts) == {0, 1, 2}
    if len(got) >= 3000:
        assert all(0.30 <= c / len(got) <= 0.37 for c in counts.values())


def test_label_space(spark):
    from visitlens.operators.labels import label_space
    rows = label_space(spark).orderBy("idx").collect()
    assert [r.label for r in rows] == list(LABELS) and [r.idx for r in rows] == [float(i) for i in range(10)]


def test_evaluate_accuracy(spark):
    from visitlens.plans.training import evaluate_accuracy
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 2.0), (2.0, 2.0), (3.0, 3.0)], "label double, prediction double")
    assert evaluate_accuracy(df) == 0.75


def _conflicts_by_python(rows):
    by_uid = {}
    for r in rows:
        by_uid.setdefault(r.uid, []).append(r.gender_age)
    out = {}
    by_uid.pop(None, None)  # rows without a uid are not one visitor
    for uid, labels_ in by_uid.items():
        if len(labels_) < 2:
            continue
        classes = sorted({x for x in labels_ if x in LABELS})
        out[uid] = (len(labels_), sum(x is None for x in labels_),
                    sum(x is not None and x not in LABELS for x in labels_),
                    classes, len(classes) > 1)
    return out


def test_uid_label_conflicts_match_python(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        got = {r.uid: (r.rows, r.null_labels, r.invalid_labels, list(r.classes), r.conflicting)
               for r in labels.uid_label_conflicts(spark, folder).collect()}
        rows = spark.read.parquet(f"{folder}/histories.parquet").select("uid", "gender_age").collect()
        assert got == _conflicts_by_python(rows)


def test_uid_label_conflicts_shuffle_once(spark, sf_mid):
    plan = labels.uid_label_conflicts(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
