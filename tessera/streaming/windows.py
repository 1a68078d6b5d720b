"""Windows and sessions held in Spark's streaming state.

A query writes each window once its watermark has passed it.  Windows that are still open
are read from the query's state store, so a report is complete at any time and costs no
second look at their events.  What the watermark would drop is not lost: the ingest notes
events that come later than it allows, and deliveries that correct an earlier one.  The
windows they touch are counted again from the event table, in place of the written ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sessions import sessionize
from tessera.streaming.runner import run_available, session_settings

GAP_SECONDS = 1800
#: A busy user reaches its task as sessions, not as events.
_MERGE = {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}


def _counts(each_user: DataFrame, *keys: str) -> DataFrame:
    return each_user.groupBy("window", *keys).agg(F.sum("n").alias("events"), F.count("user_id").alias("users"))


def window_counts(events: DataFrame, *keys: str) -> DataFrame:
    """``events`` and distinct ``users`` per ``window``, counted by way of each user, so that no set of users is held."""
    return _counts(events.groupBy("window", *keys, "user_id").agg(F.count("*").alias("n")), *keys)


def _written(stream: DataFrame, root: str) -> DataFrame:
    """Run a query that appends closed windows to a table, and return that table."""
    run_available(stream.writeStream.format("parquet").option("path", f"{root}/closed").option("checkpointLocation", f"{root}/_checkpoints/windows"))
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{root}/closed")


def _open(spark: SparkSession, root: str, operator: int) -> DataFrame:
    """``key`` and ``value`` of what the query still holds; its last operator has number 0."""
    return spark.read.format("statestore").option("operatorId", operator).load(f"{root}/_checkpoints/windows")


def counted_windows(stream: DataFrame, stored: DataFrame, revised: DataFrame | None, root: str, size: str, step: str, *keys: str) -> DataFrame:
    """``window_counts`` of all windows of ``size`` that start every ``step``.

    ``stream`` has a watermark, ``stored`` is the same events as a table, and ``revised``
    those that the stream missed or should not have counted.
    """
    window, spark = F.window("event_time", size, step).alias("window"), stream.sparkSession
    closed = _written(window_counts(stream.select(window, *keys, "user_id"), *keys), root)
    users = _open(spark, root, 1).select("key.window", *(f"key.{k}" for k in keys), "key.user_id", F.col("value.count").alias("n"))
    counts = _open(spark, root, 0).select("key.window", *(f"key.{k}" for k in keys), F.col("value.sum").alias("events"), F.col("value.count").alias("users"))
    found = closed.unionByName(_counts(users, *keys)).unionByName(counts)
    if revised is None:
        return found
    again = revised.select(window).distinct()
    days = revised.select(F.explode(F.array(*(F.date_add("event_date", d) for d in (-1, 0, 1)))).alias("event_date")).distinct()
    events = stored.join(F.broadcast(days), "event_date", "left_semi").select(window, *keys, "user_id")
    return found.join(again, "window", "left_anti").unionByName(window_counts(events.join(again, "window", "left_semi"), *keys))


def user_sessions(stream: DataFrame, stored: DataFrame, revised: DataFrame | None, root: str, purchase: Column) -> DataFrame:
    """Per user, runs of events less than 30 minutes apart: ``session_start, session_end, events, purchases``.

    One event can join two sessions, so all sessions of its user are found again if it was revised.
    """
    bought, spark = F.when(purchase, 1).otherwise(0), stream.sparkSession
    sessions = stream.groupBy("user_id", F.session_window("event_time", f"{GAP_SECONDS} seconds").alias("window"))
    with session_settings(spark, _MERGE):
        closed = _written(sessions.agg(F.count("*").alias("events"), F.sum(bought).alias("purchases")), root)
    held = _open(spark, root, 0).select("key.user_id", F.col("value.session_window").alias("window"), F.col("value.count").alias("events"),
                                        F.col("value.sum").alias("purchases"))
    end = F.col("window.end") - F.expr(f"INTERVAL {GAP_SECONDS} SECONDS")
    found = closed.unionByName(held).select("user_id", F.col("window.start").alias("session_start"), end.alias("session_end"), "events", "purchases")
    if revised is None:
        return found
    again = revised.select("user_id").distinct()
    anew = sessionize(stored.join(again, "user_id", "left_semi"), "user_id", "event_time", GAP_SECONDS, {"purchases": bought})
    return found.join(again, "user_id", "left_anti").unionByName(anew)
