"""Loading the input tables of a data folder.

Each table is one Parquet file ``<folder>/<name>.parquet``.  The project's raw
tables are read with declared schemas, so a drifted file fails loudly instead
of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw inputs (Spark DDL).
SCHEMAS: dict[str, str] = {
    "crawl_fetches": (
        "fetch_id bigint, crawl_id string, url string, fetched_at timestamp, "
        "http_status int, fetch_error string, content_type string, redirect_url string, "
        "ip string, headers array<struct<name:string,value:string>>, body string"
    ),
    "source_docs": (
        "doc_id bigint, source string, ext_id string, url string, title string, text string, "
        "lang_hint string, license string, tags array<string>, "
        "meta struct<author:string,score:int,views:bigint>, is_deleted boolean, "
        "created_at timestamp, ingested_at timestamp"
    ),
    "annotations": (
        "annotation_id bigint, doc_id bigint, task string, annotator string, label int, "
        "confidence double, labeled_at timestamp"
    ),
    "chat_turns": (
        "session_id bigint, turn_index int, user_id bigint, speaker string, content string, "
        "model_tag string, feedback int, sent_at timestamp"
    ),
    "activity_log": (
        "event_id bigint, user_id bigint, session_key string, event_type string, "
        "event_time timestamp, received_at timestamp, doc_id bigint, value double, "
        "currency string, country string, "
        "client struct<os:string,app_version:string,user_agent:string>, payload string"
    ),
    "eval_sets": (
        "eval_id bigint, suite string, split string, prompt string, choices array<string>, "
        "answer string"
    ),
    "source_registry": (
        "source string, kind string, default_license string, mix_weight double, "
        "active boolean, updated_at timestamp"
    ),
    "host_blocklist": (
        "pattern string, category string, added_at timestamp, removed_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema if it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
