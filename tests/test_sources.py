import json
import os

from pyspark.sql import functions as F

from tests import rules
from visitlens.functions.json_text import is_json_object
from visitlens.sources import json_lines, messages, requests
from visitlens.sources.tables import read_table, table_path


def test_json_acceptance_cases(spark):
    cases = {
        '{"uid":"a"}': True, '  {"uid":"a"}\r': True, '{"uid":"a"} x': False,
        '{"uid":"a"}}': False, '{"uid":"a"}]': False, '{"a":1},{}]junk': False,
        '{"a":1}{"b":2}': False, '{bad': False, '{uid:"a"}': False, "{'a':1}": False,
        '[{"a":1}]': False, '"{x"': False, "123": False, "null": False, "": False,
        "   ": False, '{"a":1,}': False, '{"a":[1,2]}': True, '{}': True,
        '{"a":1,"a":2}': True, '{"a":01}': False, '{"a":"\\q"}': False, '{"a":1} // c': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ok for r in df.select("s", is_json_object(F.col("s")).alias("ok")).collect()}
    assert got == cases
    assert all(rules.is_json_object(k) == v for k, v in cases.items())


def test_lines_match_python_json(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/train_lines.parquet")
    rows = lines.select("value", is_json_object(F.col("value")).alias("ok")).collect()
    for r in rows:
        assert r.ok == rules.is_json_object(r.value), r.value[:200]
    parsed = json_lines.parse_history_lines(lines).collect()
    non_blank = [r.value for r in rows if r.value.strip() != ""]
    assert len(parsed) == len(non_blank)
    bad = json_lines.bad_lines(lines).count()
    assert bad == sum(1 for v in non_blank if not rules.is_json_object(v))


def test_messages_match_python_json(spark, sf_mid):
    msgs = spark.read.parquet(f"{sf_mid}/visit_messages.parquet")
    acc = messages.decode_messages(msgs).collect()
    rej = messages.rejected_messages(msgs).collect()
    raw = msgs.select("partition", "offset", "value").collect()
    assert len(acc) + len(rej) == len(raw)
    expected = {(r.partition, r.offset) for r in raw if rules.is_json_object(r.value)}
    assert {(r.partition, r.offset) for r in acc} == expected
    by_key = {(r.partition, r.offset): r.value for r in raw}
    for r in acc:
        obj = json.loads(bytes(by_key[(r.partition, r.offset)]).decode())
        uid = obj.get("uid")
        assert r.uid == (None if uid is None else (uid if isinstance(uid, str) else json.dumps(uid)))
        vis = obj.get("visits")
        assert (r.visits is None) == (vis is None)
        if vis is not None:
            assert [None if v is None else v.url for v in r.visits] == \
                   [None if v is None else v.get("url") for v in vis]


def _python_requests(body):
    """Brute-force statement of request unwrapping; None means rejected."""
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if isinstance(value, str):
        try:
            value = json.loads(value)
        except ValueError:
            return None
    out = []
    if isinstance(value, list):
        for i, rec in enumerate(value):
            if not isinstance(rec, dict):
                return None
            vis = rec.get("visits")
            out.append((i, rec.get("uid"), None if vis is None else [v.get("url") if v else None for v in vis]))
        return out
    if isinstance(value, dict) and isinstance(value.get("uid"), list) and isinstance(value.get("visits"), list):
        if len(value["uid"]) != len(value["visits"]):
            return None
        for i, (u, vis) in enumerate(zip(value["uid"], value["visits"])):
            out.append((i, u, None if vis is None else [v.get("url") if v else None for v in vis]))
        return out
    if isinstance(value, dict) and isinstance(value.get("uid"), dict) and isinstance(value.get("visits"), dict):
        for k, u in value["uid"].items():
            vis = value["visits"].get(k)
            out.append((int(k), u, None if vis is None else [v.get("url") if v else None for v in vis]))
        return out
    return None


def test_requests_match_python(spark, sf_mid):
    log = spark.read.parquet(f"{sf_mid}/request_log.parquet")
    rows = requests.explode_requests(log).collect()
    rejected = {r.request_id for r in requests.rejected_requests(log).collect()}
    expected_rows, expected_rej = set(), set()
    for r in log.collect():
        got = _python_requests(r.body)
        if got is None:
            expected_rej.add(r.request_id)
        else:
            for pos, uid, urls in got:
                expected_rows.add((r.request_id, pos, uid, None if urls is None else tuple(urls)))
    assert rejected == expected_rej
    assert {(r.request_id, r.pos, r.uid, None if r.urls is None else tuple(r.urls)) for r in rows} == expected_rows
    assert len(rows) == len(expected_rows)


def test_ingest_quality_report(spark, sf_mid):
    from visitlens.jobs import ingest
    got = {r.source: r for r in ingest.ingest_quality_report(spark, sf_mid).collect()}
    lines = spark.read.parquet(f"{sf_mid}/train_lines.parquet").collect()
    blank = sum(1 for r in lines if r.value.strip() == "")
    ok = sum(1 for r in lines if rules.is_json_object(r.value))
    assert tuple(got["train_lines"])[1:] == (len(lines), blank, ok, len(lines) - blank - ok)
    msgs = spark.read.parquet(f"{sf_mid}/visit_messages.parquet").collect()
    ok = sum(1 for r in msgs if rules.is_json_object(r.value))
    assert (got["visit_messages"].rows, got["visit_messages"].accepted,
            got["visit_messages"].rejected) == (len(msgs), ok, len(msgs) - ok)
    log = spark.read.parquet(f"{sf_mid}/request_log.parquet").collect()
    ok = sum(1 for r in log if _python_requests(r.body) is not None)
    assert (got["request_log"].rows, got["request_log"].accepted) == (len(log), ok)


def test_repeated_key_keeps_last_value(spark):
    from visitlens.functions.json_text import parse_json_object
    from visitlens.sources.schemas import MESSAGE_DDL
    df = spark.createDataFrame([('{"uid":"a","visits":[],"uid":"b"}',)], "s string")
    row = df.select(parse_json_object(F.col("s"), MESSAGE_DDL).alias("m")).first().m
    assert row.uid == "b" and row.visits == []


def test_request_documents_match_python(spark, sf_mid):
    from visitlens.jobs import ingest
    log = spark.read.parquet(f"{sf_mid}/request_log.parquet").collect()
    exp = {}
    for req in log:
        for pos, uid, urls in _python_requests(req.body) or []:
            doms = [rules.domain(u) for u in (urls or [])]
            exp[(req.request_id, pos)] = (uid, ", ".join(d for d in doms if d is not None))
    got = {(r.request_id, r.pos): (r.uid, r.document)
           for r in ingest.request_documents(spark, sf_mid).collect()}
    assert got == exp


def test_scanned_fields_match_python(spark, odd_dir):
    from collections import Counter
    from visitlens.jobs import ingest
    lines = spark.read.parquet(f"{odd_dir}/train_lines.parquet").collect()

    def text(v):
        return v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))

    exp = Counter()
    for r in lines:
        if r.value.strip() == "":
            continue
        if not rules.is_json_object(r.value):
            exp[(None, None, None)] += 1
            continue
        obj = json.loads(r.value)
        vis = obj.get("visits")
        urls = None if vis is None else tuple(None if v is None else v.get("url") for v in vis)
        exp[(text(obj.get("uid")), text(obj.get("gender_age")), urls)] += 1
    got = Counter((r.uid, r.gender_age, None if r.visits is None else
                   tuple(None if v is None else v.url for v in r.visits))
                  for r in ingest.scan_visits_json(spark, odd_dir).collect())
    assert got == exp


def test_request_bodies_of_every_shape(spark):
    """Bodies made up for the test, each with the rows it must give; None: rejected."""
    cases = [
        ('[null]', None), ('[1]', None), ('["{}"]', None), ('[{"uid":"a"},3]', None),
        ('[{"uid":"a","visits":"zz"}]', None), ('[{"uid":"a","visits":"[]"}]', None), ('[{"uid":"a","visits":[1]}]', None),
        ('{"uid":{"5":"a"},"visits":{"7":[]}}', None), ('{"uid":{"0":"a"},"visits":{"0":[],"1":[]}}', None),
        ('{"uid":{"x":"a"},"visits":{"x":[]}}', None), ('{"uid":["a"],"visits":[]}', None), ('{"uid":["a"],"visits":["zz"]}', None),
        ('{"uid":"a","visits":[]}', None), ('{}', None), ('', None), (None, None), ('7', None), ('[] []', None),
        ('[]', []), ('{"uid":{},"visits":{}}', []), ('{"uid":[],"visits":[]}', []),
        ('[{}, {"uid":"b","visits":null}]', [(0, None, None), (1, "b", None)]),
        ('[{"uid":"a","uid":"b","visits":[{"url":"u","k":1,"k":2},null]}]', [(0, "b", ["u", None])]),
        ('{"uid":["a",null],"visits":[[{"url":"u"}],null]}', [(0, "a", ["u"]), (1, None, None)]),
        ('{"uid":{"10":"k","2":"a","2":"b"},"visits":{"2":[{"url":"u"}],"10":null}}', [(2, "b", ["u"]), (10, "k", None)]),
    ]
    bodies = [(i, b) for i, (b, _) in enumerate(cases)] + [(100 + i, None if b is None else json.dumps(b)) for i, (b, _) in enumerate(cases)]
    log = spark.createDataFrame(bodies, "request_id long, body string")
    got = {i: [] for i, _ in bodies}
    for r in requests.explode_requests(log).collect():
        got[r.request_id].append((r.pos, r.uid, r.urls))
    for r in requests.rejected_requests(log).collect():
        assert got[r.request_id] == []
        got[r.request_id] = None
    assert got == {i: cases[i % 100][1] for i, _ in bodies}


def test_jobs_keep_what_they_reject(spark, sf_mid):
    from visitlens.jobs import ingest, labels
    from visitlens.plans.saved import current_table
    kept = lambda name: current_table(spark, sf_mid, name)
    stored = lambda name: spark.read.parquet(f"{sf_mid}/{name}.parquet")
    assert ingest.decode_messages(spark, sf_mid).count() + kept("rejected_messages").count() == stored("visit_messages").count()
    assert labels.index_labels_fixed(spark, sf_mid).count() + kept("label_quarantine").count() == stored("histories").count()
    ingest.explode_requests(spark, sf_mid)
    assert {r.request_id for r in kept("rejected_requests").collect()} == {
        r.request_id for r in stored("request_log").collect() if _python_requests(r.body) is None}


def test_rows_of_one_row_group_reach_every_core(spark, tmp_path):
    """However many splits the file is cut into, one task reads its only row group."""
    cores, size = spark.sparkContext.defaultParallelism, "spark.sql.files.maxPartitionBytes"
    folder = table_path(str(tmp_path), "visit_messages")
    spark.range(50_000).coalesce(1).write.parquet(folder)
    [file] = [os.path.join(folder, name) for name in os.listdir(folder) if name.endswith(".parquet")]
    before = spark.conf.get(size)
    spark.conf.set(size, os.path.getsize(file) // cores)
    try:
        rows = read_table(spark, str(tmp_path), "visit_messages")
        busy = rows.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(size, before)
    assert len(busy) >= cores
    assert sum(row["count"] for row in busy) == 50_000
