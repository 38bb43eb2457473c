"""Streams give the batch answer, reject bad messages and resume cleanly."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from visitlens.jobs import streams, weights
from visitlens.streaming import scoring, sources
from visitlens.streaming.sinks import FolderSink


def test_stream_equals_batch(spark, sf_mid):
    stream = Counter(tuple(r) for r in streams.stream_score_given_weights(spark, sf_mid).collect())
    batch = Counter()
    from visitlens.jobs.ingest import decode_messages
    from visitlens.functions.domains import visit_domains
    from visitlens.operators import linear
    model = weights.load_model(spark, sf_mid)
    decoded = decode_messages(spark, sf_mid)
    for r in linear.predict(decoded, model, visit_domains("visits"), keep=("uid",)).collect():
        batch[tuple(r)] += 1
    assert stream == batch


def test_topic_view_decodes_text(spark, sf_mid):
    rows = streams.stream_source_kafka(spark, sf_mid).collect()
    raw = spark.read.parquet(f"{sf_mid}/visit_messages.parquet").collect()
    assert len(rows) == len(raw)
    by_key = {(r.topic, r.partition, r.offset): r.value for r in raw}
    for r in rows:
        v = by_key[(r.topic, r.partition, r.offset)]
        assert r.value == (None if v is None else bytes(v).decode("utf-8", "replace"))


def test_resume_from_checkpoint(spark, sf_small):
    base = tempfile.mkdtemp(prefix="resume-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    dump = spark.read.parquet(f"{sf_small}/visit_messages.parquet")
    scorer = scoring.weights_scorer(weights.load_model(spark, sf_small))

    def run():
        stream = sources.dump_stream(spark, landing)
        q = scoring.score_stream(stream, scorer, FolderSink(out),
                                 FolderSink(os.path.join(base, "rejects"), fmt="parquet"), ckpt)
        q.awaitTermination()

    def arrive(part, name):
        # Files are written elsewhere and moved in whole, as a file stream expects.
        staging = os.path.join(base, name)
        part.write.parquet(staging)
        os.makedirs(landing, exist_ok=True)
        for f in os.listdir(staging):
            if f.endswith(".parquet"):
                os.rename(os.path.join(staging, f), os.path.join(landing, f"{name}-{f}"))

    arrive(dump.where(F.col("partition") < 3), "a")
    run()
    first = scoring.read_predictions(spark, out).count()
    arrive(dump.where(F.col("partition") >= 3), "b")
    run()
    got = Counter(tuple(r) for r in scoring.read_predictions(spark, out).collect())
    full = Counter(tuple(r) for r in streams.stream_score_given_weights(spark, sf_small).collect())
    assert 0 < first < sum(full.values())
    assert got == full


def test_bad_messages_do_not_stop_the_stream(spark):
    base = tempfile.mkdtemp(prefix="bad-")
    landing = os.path.join(base, "landing")
    # Made-up messages for the test, including malformed ones.
    rows = [(None, b'{"uid":"u1","visits":[{"url":"http://a.test/","timestamp":1}]}', "t", 0, 0, None, 0),
            (None, b"{bad", "t", 0, 1, None, 0), (None, None, "t", 0, 2, None, 0),
            (None, b"", "t", 0, 3, None, 0), (None, b'{"uid":"u2"} trailing', "t", 0, 4, None, 0),
            (None, b'{"uid":"u3","visits":null}', "t", 0, 5, None, 0)]
    df = spark.createDataFrame(rows, sources.TOPIC_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(base, "tmp"))
    os.makedirs(landing)
    for f in os.listdir(os.path.join(base, "tmp")):
        if f.endswith(".parquet"):
            os.rename(os.path.join(base, "tmp", f), os.path.join(landing, f))
    bias = spark.createDataFrame([(lab, float(i)) for i, lab in enumerate(
        ["F:18-24", "F:25-34", "F:35-44", "F:45-54", "F:>=55",
         "M:18-24", "M:25-34", "M:35-44", "M:45-54", "M:>=55"])], "label string, bias double")
    wts = spark.createDataFrame([("F:18-24", "a.test", 100.0)], "label string, domain string, weight double")
    from visitlens.operators import linear
    scorer = scoring.weights_scorer(linear.linear_model(wts, bias))
    out = os.path.join(base, "out")
    q = scoring.score_stream(sources.dump_stream(spark, landing), scorer, FolderSink(out),
                             FolderSink(os.path.join(base, "rej"), fmt="parquet"), os.path.join(base, "ck"))
    q.awaitTermination()
    got = {r.uid: r.gender_age for r in scoring.read_predictions(spark, out).collect()}
    assert got == {"u1": "F:18-24", "u3": "M:>=55"}
    assert spark.read.parquet(os.path.join(base, "rej")).count() == 4


def test_kafka_reader_options():
    opts = sources.kafka_options("broker:9092", "visits_in")
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["subscribe"] == "visits_in"
    assert opts["startingOffsets"] == "latest"
    assert sources.kafka_options("b", "t", "earliest")["startingOffsets"] == "earliest"
    assert "minPartitions" not in opts
    assert sources.kafka_options("b", "t", min_partitions=64)["minPartitions"] == "64"


def test_command_line_runs_a_job(spark, sf_small, capsys):
    from visitlens.__main__ import find_job, main
    assert find_job("score_given_weights").__module__ == "visitlens.jobs.weights"
    main(["run", "label_distribution", sf_small])
    assert "gender_age" in capsys.readouterr().out


def test_dump_reads_alike_from_a_file_and_a_folder(spark, sf_small, tmp_path):
    spark.read.parquet(f"{sf_small}/visit_messages.parquet").repartition(3).write.parquet(str(tmp_path / "visit_messages.parquet"))
    counts = [streams.stream_source_kafka(spark, folder).count() for folder in (sf_small, str(tmp_path))]
    assert counts[0] == counts[1] > 0
