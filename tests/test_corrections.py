"""Inputs that jobs once got wrong; all personal data here is made up."""

import datetime as dt
import os
import time
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tessera.functions.jsonfmt import is_json_object, json_object
from tessera.plans import activity, corpus, crawl


def test_deeply_nested_payload_is_malformed(spark):
    rows = spark.createDataFrame([("[" * 200_000,), ("{}",)], "p string")
    assert [r.ok for r in rows.select(is_json_object("p").alias("ok")).collect()] == [False, True]


def test_header_time_out_of_range_is_null(spark):
    rows = spark.createDataFrame([(99999999999999,), (0,)], "n long")
    assert [r.t is None for r in rows.select(crawl.calendar_time(F.col("n")).alias("t")).collect()] == [True, False]


def test_unused_event_columns_are_not_read(spark, sf001):
    plan = activity.daily_event_type_pivot(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "payload" not in plan


def log_row(event, kind, minute, received, doc=5):
    start = dt.datetime(2026, 1, 5)
    return (event, 1, kind, start + dt.timedelta(minutes=minute), start + dt.timedelta(minutes=received), doc)


def write_log(spark, folder, *files):
    """One file for each list of made-up events, read in this order by a stream."""
    columns = "event_id bigint, user_id bigint, event_type string, event_time timestamp, received_at timestamp, doc_id bigint"
    for i, rows in enumerate(files):
        frame = spark.createDataFrame(rows, columns).selectExpr(
            "event_id", "user_id", "'s' AS session_key", "event_type", "event_time", "received_at", "doc_id", "1.0D AS value", "'eur' AS currency",
            "'de' AS country", "named_struct('os', 'x', 'app_version', '1') AS client", "'{}' AS payload")
        frame.coalesce(1).write.parquet(f"{folder}/part{i}")


def test_repeated_payload_keys(spark):
    rows = spark.createDataFrame([('{"page": 1, "ref": "x", "page": 2}',), ('{"a": 1} b',), (None,)], "p string")
    assert [r.o for r in rows.select(json_object("p").alias("o")).collect()] == ['{"page": 2, "ref": "x"}', None, None]


def test_word_with_letter_takes_linear_time(spark):
    stats = lambda text: spark.range(1).select(F.lit(text).alias("t")).select(*corpus.text_stats_columns(F.col("t"))).first().alpha_word_ratio
    assert stats("1a 2 b3 44 é") == 0.6
    begin = time.time()
    stats("7" * 300_000)
    assert time.time() - begin < 10
