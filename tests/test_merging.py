"""One clean history per visitor, against a plain-Python merge."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.rules import LABELS, is_json_object
from visitlens.jobs import ingest
from visitlens.operators import merging
from visitlens.plans import saved, training
from visitlens.sources import json_lines

HISTORY = "uid string, gender_age string, visits array<struct<url:string,timestamp:bigint>>"


def merge(rows):
    """{uid: (label, [(url, timestamp), ...])} of (uid, label, visits) rows."""
    labels, most = defaultdict(set), defaultdict(Counter)
    for uid, label, visits in rows:
        if uid is not None:
            labels[uid] |= {label} & set(LABELS)
            most[uid] |= Counter((None, None) if v is None else (v[0], v[1]) for v in visits or [])
    order = lambda v: (v[1] is None, v[1] or 0, v[0] is None, v[0] or "")
    return {uid: (*found, sorted(most[uid].elements(), key=order)) for uid, found in labels.items() if len(found) == 1}


def as_dict(rows):
    got = {r.uid: (r.gender_age, [tuple(v) for v in r.visits]) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_stored_rows_and_lines_are_merged(spark, request, folder):
    data = request.getfixturevalue(folder)
    lines = [r.value for r in spark.read.parquet(f"{data}/train_lines.parquet").collect() if r.value.strip()]
    parsed = [json.loads(text) for text in lines if is_json_object(text)]
    rows = [(r.uid, r.gender_age, r.visits) for r in spark.read.parquet(f"{data}/histories.parquet").collect()]
    rows += [(p.get("uid"), p.get("gender_age"), [v and (v.get("url"), v.get("timestamp")) for v in p.get("visits") or []]) for p in parsed]
    merged = ingest.merge_training_histories(spark, data)
    want = merge(rows)
    assert as_dict(merged.collect()) == want
    left_out = {r.reason: r["count"] for r in saved.current_table(spark, data, "unmerged_histories").groupBy("reason").count().collect()}
    assert left_out.get("malformed line", 0) == len(lines) - len(parsed)
    assert left_out.get("no visitor", 0) == sum(uid is None for uid, _, _ in rows)
    assert left_out.get("no valid label", 0) + left_out.get("conflicting labels", 0) == sum(uid is not None and uid not in want for uid, _, _ in rows)
    again = json_lines.read_history_files(spark, saved.current_lines(spark, data, "merged_histories"))
    assert training.training_rows(again).count() == len(want)


def test_small_cases(spark):
    a, b = ("http://a.test", 2), ("http://b.test", 1)
    rows = [("twice", "F:18-24", [a, a, b]), ("twice", None, [a, b, b]), ("twice", "f:18-24", None),
            ("odd", "M:18-24", [None, (None, None), (None, 5), ("", 5), a]),
            ("empty", "M:18-24", []), ("null", "M:18-24", None), (" null", "M:>=55", [a]),
            ("both", "M:18-24", [a]), ("both", "F:18-24", [a]), ("none", "unknown", [a]), (None, "M:18-24", [a])]

    def run(given):
        checked = merging.with_reason(spark.createDataFrame(given, HISTORY))
        return as_dict(merging.merge_histories(checked.where(F.col("reason").isNull())).collect())

    got = run(rows)
    assert got == merge(rows) == run(rows[::-1] + rows)
    assert got["twice"] == ("F:18-24", [b, b, a, a])
    assert got["odd"][1] == [a, ("", 5), (None, 5), (None, None), (None, None)]
    assert got["empty"][1] == got["null"][1] == [] and not {"both", "none", None} & set(got)
    assert run([]) == {}
