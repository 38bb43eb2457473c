"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from pyspark.sql import functions as F

from visitlens.functions.domains import visit_domains
from visitlens.jobs import ingest, reports, weights
from visitlens.operators import vocabulary as V


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_given_model_scoring_broadcasts_and_hash_aggregates(spark, sf_mid):
    text = plan(weights.score_given_weights(spark, sf_mid))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text and "SortAggregate" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # One exchange pivots the weight table, one gathers each history's class sums.
    assert text.count("Exchange hashpartitioning") <= 2


def test_complete_vocabulary_counts_without_shuffle(spark, sf_mid):
    histories = spark.read.parquet(f"{sf_mid}/histories.parquet")
    vocab = spark.createDataFrame([("x",)], "term string")
    text = plan(V.domain_count_maps(histories, vocab, complete=True))
    assert "Exchange" not in text


def test_top_k_limits_before_the_shuffle(spark, sf_mid):
    text = plan(reports.top_domains_per_label(spark, sf_mid))
    assert "WindowGroupLimit" in text


def test_decoding_messages_has_no_shuffle_by_key_and_no_python(spark, sf_mid):
    text = plan(ingest.decode_messages(spark, sf_mid))
    assert "Exchange hashpartitioning" not in text
    assert "EvalPython" not in text


def test_domain_extraction_prunes_visit_time(spark, sf_mid):
    df = spark.read.parquet(f"{sf_mid}/histories.parquet").select("uid", visit_domains("visits").alias("d"))
    text = plan(df)
    assert "ReadSchema: struct<uid:string,visits:array<struct<url:string>>>" in text


def test_label_filter_is_pushed_to_the_scan(spark, sf_mid):
    df = (spark.read.parquet(f"{sf_mid}/histories.parquet")
          .where(F.col("gender_age") == "F:18-24").select("uid"))
    assert "PushedFilters: [IsNotNull(gender_age), EqualTo(gender_age,F:18-24)]" in plan(df)


def test_training_rows_filter_is_pushed_to_the_scan(spark, sf_mid):
    from visitlens.plans.training import training_rows
    text = plan(training_rows(spark.read.parquet(f"{sf_mid}/histories.parquet")).select("uid"))
    assert "PushedFilters: [IsNotNull(gender_age), In(gender_age, [F:18-24" in text
