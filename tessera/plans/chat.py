"""Conversation jobs: validation flags, training records, overlap with product sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import is_blank
from tessera.operators.intervals import overlap_join
from tessera.operators.sessions import sessionize
from tessera.plans.activity import clean_events
from tessera.session import materialize, run_dir
from tessera.sources import load

ROLES = ["system", "user", "assistant", "tool"]


def normalized_turns(turns: DataFrame) -> DataFrame:
    role = F.lower(F.trim("speaker"))
    return turns.withColumn("role", F.when(role == "bot", "assistant").otherwise(role))


def chosen_turns(turns: DataFrame) -> DataFrame:
    """One turn per (session_id, turn_index): greatest sent_at, then greatest content,
    plus ``conflict`` when the index's rows disagree on content."""
    rows = normalized_turns(turns).where(F.col("turn_index").isNotNull())
    pick = F.struct("role", "content", "sent_at")
    return (rows.groupBy("session_id", "turn_index")
            .agg(F.max_by(pick, F.struct("sent_at", "content")).alias("t"),
                 (F.count_distinct("content") + F.max(F.col("content").isNull().cast("int"))).alias("variants"))
            .select("session_id", "turn_index", "t.role", "t.content", "t.sent_at",
                    (F.col("variants") > 1).alias("conflict")))


def validate(turns: DataFrame) -> DataFrame:
    """session_id, n_turns, flags (ascending) and valid for every session."""
    chosen = chosen_turns(turns)
    w = Window.partitionBy("session_id").orderBy("turn_index")
    prev = F.lag("role").over(w)
    marked = chosen.select(
        "*", (prev.isin("user", "assistant") & (prev == F.col("role"))).alias("repeat"),
        F.row_number().over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("pos"))
    per = (marked.groupBy("session_id")
           .agg(F.count(F.lit(1)).cast("int").alias("n_turns"),
                F.min("turn_index").alias("lo"), F.max("turn_index").alias("hi"),
                F.max(F.col("conflict").cast("int")).alias("conflict"),
                F.max((F.col("role").isNull() | ~F.col("role").isin(*ROLES)).cast("int")).alias("unknown"),
                F.max(((F.col("role") == "system") & (F.col("turn_index") > 0)).cast("int")).alias("late_system"),
                F.max(F.coalesce(F.col("repeat"), F.lit(False)).cast("int")).alias("repeated"),
                F.max(is_blank(F.col("content")).cast("int")).alias("empty"),
                F.max_by("role", "turn_index").alias("last_role")))
    nulls = (turns.groupBy("session_id")
             .agg(F.max(F.col("turn_index").isNull().cast("int")).alias("null_idx")))
    s = nulls.join(per, "session_id", "left")
    flags = F.array_compact(F.array(
        F.when(F.col("conflict") == 1, "conflict"),
        F.when(F.col("empty") == 1, "empty_content"),
        F.when(F.col("late_system") == 1, "late_system"),
        F.when(F.col("n_turns").isNotNull() & ((F.col("lo") != 0) | (F.col("hi") != F.col("n_turns") - 1)),
               "missing_turn"),
        F.when(F.col("null_idx") == 1, "null_turn_index"),
        F.when(F.col("repeated") == 1, "repeated_role"),
        F.when(F.col("last_role").isNull() | (F.col("last_role") != "assistant"), "unanswered"),
        F.when(F.col("unknown") == 1, "unknown_speaker")))
    return s.select("session_id", F.coalesce("n_turns", F.lit(0)).cast("int").alias("n_turns"),
                    F.array_sort(flags).alias("flags")).withColumn("valid", F.size("flags") == 0)


def chat_validation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, conflicts, role problems, empty turns and unanswered endings per session."""
    return validate(load(spark, data_dir, "chat_turns"))


def chat_training_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sessions as ordered training records; invalid ones go to a quarantine table."""
    turns = load(spark, data_dir, "chat_turns")
    flags = materialize(validate(turns))
    out = run_dir(spark, "chat_training_records")
    flags.where(~F.col("valid")).select("session_id", "flags").write.parquet(f"{out}/quarantine")
    meta = turns.groupBy("session_id").agg(F.min("user_id").alias("user_id"), F.min("model_tag").alias("model_tag"))
    msgs = (chosen_turns(turns).groupBy("session_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn_index", "role", "content"))).alias("m")))
    records = (flags.where("valid").select("session_id", "n_turns")
               .join(meta, "session_id").join(msgs, "session_id")
               .select("session_id", "user_id", "model_tag", "n_turns",
                       F.transform("m", lambda x: F.struct(x["role"].alias("role"),
                                                           x["content"].alias("content"))).alias("messages")))
    records.write.parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def chat_activity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat sessions paired with the same user's overlapping product sessions."""
    chats = (load(spark, data_dir, "chat_turns").groupBy("session_id")
             .agg(F.min("user_id").alias("user_id"), F.min("sent_at").alias("c_start"),
                  F.max("sent_at").alias("c_end"))
             .where(F.col("user_id").isNotNull()))
    sessions = sessionize(clean_events(spark, data_dir), "user_id", "event_time", 1800) \
        .select("user_id", F.col("session_start").alias("a_start"), F.col("session_end").alias("a_end"))
    pairs = overlap_join(chats, sessions, "user_id", "c_start", "c_end", "a_start", "a_end")
    overlap = F.unix_micros(F.least("c_end", "a_end")) - F.unix_micros(F.greatest("c_start", "a_start"))
    return pairs.select("session_id", "user_id", F.col("a_start").alias("activity_session_start"),
                        overlap.alias("overlap_us"))


def chat_feedback_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback on the assistant's replies per model; a turn delivered several times counts once."""
    latest = F.max(F.struct("sent_at", "content", "feedback", "model_tag", "role")).alias("t")
    replies = (normalized_turns(load(spark, data_dir, "chat_turns")).where("turn_index is not null")
               .groupBy("session_id", "turn_index").agg(latest).select("t.*").where("role = 'assistant'"))
    return replies.groupBy("model_tag").agg(
        F.count(F.lit(1)).alias("replies"), F.count("feedback").alias("rated"), F.count_if(F.col("feedback") > 0).alias("positive"),
        F.count_if(F.col("feedback") < 0).alias("negative"), F.avg("feedback").alias("mean_feedback"))


CHAT_FEEDBACK_BY_MODEL_SQL = """
WITH turns AS (
  SELECT *, CASE lower(trim(speaker)) WHEN 'bot' THEN 'assistant' ELSE lower(trim(speaker)) END AS role
  FROM chat_turns WHERE turn_index IS NOT NULL),
chosen AS (
  SELECT * FROM turns QUALIFY row_number() OVER (PARTITION BY session_id, turn_index
    ORDER BY sent_at DESC, content DESC NULLS LAST, feedback DESC NULLS LAST, model_tag DESC NULLS LAST, role DESC NULLS LAST) = 1)
SELECT model_tag, count(*), count(feedback), count(*) FILTER (feedback > 0), count(*) FILTER (feedback < 0), avg(feedback)
FROM chosen WHERE role = 'assistant' GROUP BY model_tag
"""
