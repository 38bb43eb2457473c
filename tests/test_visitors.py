"""One class per visitor, kept up to date by the stream, and the audience of each site."""

import json
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.rules import domain
from visitlens.jobs import streams, weights
from visitlens.sources.messages import decode_messages
from visitlens.streaming.latest import LatestTable


def _accepted(spark, folder):
    rows = decode_messages(spark.read.parquet(f"{folder}/visit_messages.parquet"), keep=("value",)).collect()
    return [r for r in rows if r.uid is not None]


def _current(messages):
    """Each uid's message with the latest visit, ties to the greater bytes, in plain Python."""
    best = {}
    for m in messages:
        times = [v.timestamp for v in m.visits or [] if v is not None and v.timestamp is not None]
        rank = (bool(times), max(times, default=0), bytes(m.value))
        if m.uid not in best or rank > best[m.uid][0]:
            best[m.uid] = (rank, m)
    return best


def test_current_classes_follow_the_latest_visit(spark, sf_mid, tmp_path):
    best = _current(_accepted(spark, sf_mid))
    got = {r.uid: r for r in streams.current_visitor_classes(spark, sf_mid, str(tmp_path)).collect()}
    assert got.keys() == best.keys()
    assert all(r.last_visit == (best[uid][0][1] if best[uid][0][0] else None) for uid, r in got.items())
    model = weights.load_model(spark, sf_mid)
    rows = spark.createDataFrame([(uid, m.visits) for uid, (_, m) in best.items()], "uid string, visits array<struct<url:string,timestamp:bigint>>")
    alone = weights.linear.predict(rows, model, weights.visit_domains("visits"), keep=("uid",))
    assert {r.uid: r.gender_age for r in alone.collect()} == {uid: r.gender_age for uid, r in got.items()}
    again = streams.current_visitor_classes(spark, sf_mid, str(tmp_path))  # resumes, with nothing new to read
    assert {r.uid: r.gender_age for r in again.collect()} == {uid: r.gender_age for uid, r in got.items()}


def test_table_is_alike_in_any_order_and_when_batches_repeat(spark, tmp_path):
    r = random.Random(8)
    rows = [(f"u{r.randint(0, 9)}", r.choice([None, *range(5)]), bytes([r.randint(100, 255)]), "x") for _ in range(60)]
    want = {}
    for uid, at, value, _ in rows:
        want[uid] = max(want.get(uid, (-1, b"")), (-0.5 if at is None else at, value))
    for turn in range(2):
        r.shuffle(rows)
        table = LatestTable(str(tmp_path / str(turn)), "uid", ("at", "value"), whole_every=3)
        assert table.read(spark) is None
        for batch in range(8):
            part = spark.createDataFrame(rows[batch * 8:batch * 8 + 8], "uid string, at long, value binary, gender_age string")
            table.write(part, batch)
            if batch in (2, 5):
                table.write(part, batch)
        got = table.read(spark).collect()
        assert {x.uid: (-0.5 if x.at is None else x.at, bytes(x.value)) for x in got} == want and len(got) == len(want)


def test_site_audience_counts_each_visitor_once(spark, sf_mid):
    classes = {r.uid: r.gender_age for r in streams.current_visitor_classes(spark, sf_mid).collect()}
    audience = defaultdict(set)
    for m in _accepted(spark, sf_mid):
        for v in m.visits or []:
            if v is not None and domain(v.url):
                audience[domain(v.url)].add(m.uid)
    want = {(d, label): (n, n / len(uids)) for d, uids in audience.items() for label, n in Counter(classes[u] for u in uids).items()}
    got = {(r.domain, r.gender_age): (r.visitors, r.share) for r in weights.site_audience(spark, sf_mid).collect()}
    assert got == want


def test_stream_stops_midway_and_resumes(spark, sf_small, tmp_path):
    from visitlens.streaming import scoring, sources
    from visitlens.streaming.sinks import FolderSink
    spark.read.parquet(f"{sf_small}/visit_messages.parquet").repartition(10).write.parquet(str(tmp_path / "in"))
    scorer = scoring.weights_scorer(weights.load_model(spark, sf_small))
    start = lambda: scoring.score_stream(sources.dump_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1), scorer, FolderSink(str(tmp_path / "out")),
                                         FolderSink(str(tmp_path / "rejects"), fmt="parquet"), str(tmp_path / "checkpoint"))
    query = start()
    scoring.stop_after_batch(query, 1)
    committed = len([p for p in (tmp_path / "checkpoint" / "commits").iterdir() if p.name.isdigit()])
    assert not query.isActive and 2 <= committed < 10
    start().awaitTermination()
    got = Counter(tuple(r) for r in scoring.read_predictions(spark, str(tmp_path / "out")).collect())
    assert got == Counter(tuple(r) for r in streams.stream_score_given_weights(spark, sf_small, str(tmp_path / "whole")).collect())
    again = streams.stream_score_given_weights(spark, sf_small, str(tmp_path / "whole"))  # nothing left to read
    assert got == Counter(tuple(r) for r in again.collect())


def test_file_stream_keeps_rejected_lines(spark, tmp_path):
    from visitlens.streaming import sources
    # Made-up lines for the test, including malformed ones.
    lines = [json.dumps({"uid": "a", "visits": [{"url": "http://a.test/", "timestamp": 1}]}), "", "  ", "{bad", '{"uid": "b", "gender_age": "x"}', '{"uid": "a"} more']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.json").write_text("\n".join(lines))
    got = streams.stream_histories(sources.json_lines_stream(spark, str(tmp_path / "in")), str(tmp_path / "run"))
    assert sorted(r.uid for r in got.collect()) == ["a", "b"]
    (tmp_path / "in" / "two.json").write_text(lines[0])
    got = streams.stream_histories(sources.json_lines_stream(spark, str(tmp_path / "in")), str(tmp_path / "run"))
    assert sorted(r.uid for r in got.collect()) == ["a", "a", "b"]
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "run" / "rejects")).collect()) == ['{"uid": "a"} more', "{bad"]
