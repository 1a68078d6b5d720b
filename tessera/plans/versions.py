"""Export of the current corpus, and a report of how it changed from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import is_blank
from tessera.plans.corpus import CURRENT_DOCS_CTE, WS, current_documents
from tessera.session import run_dir
from tessera.sources.formats import read_xml, write_xml
from tessera.sources.tables import load


def corpus_xml_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current documents as XML files for other tools, and read them back."""
    docs, path = current_documents(spark, data_dir), run_dir(spark, "corpus_xml_exchange")
    write_xml(docs, path, "document")
    return read_xml(spark, path, "document", docs.schema)


def monthly_changes(feed: DataFrame) -> DataFrame:
    """``month, source, added, removed, edited`` of documents in months with any change.

    A document changes only in months in which it has versions.  Of these only the last one
    counts: it is the state at the month's end, and the one before it that at the start.
    """
    live = ~F.col("is_deleted") & ~is_blank(F.col("text"))
    state = F.struct(F.when(live, F.col("source")).alias("source"), F.when(live, F.md5("text")).alias("text"))
    last = feed.groupBy("doc_id", F.trunc("ingested_at", "month").alias("month")).agg(F.max_by(state, "ingested_at").alias("end"))
    both = last.withColumn("start", F.lag("end").over(Window.partitionBy("doc_id").orderBy("month")))
    was, now = F.col("start.source"), F.col("end.source")
    stayed = was == now
    moves = F.array(F.struct(F.when(~stayed | was.isNull(), now).alias("source"), F.lit("added").alias("change")),
                    F.struct(F.when(~stayed | now.isNull(), was).alias("source"), F.lit("removed").alias("change")),
                    F.struct(F.when(stayed & (F.col("start.text") != F.col("end.text")), now).alias("source"), F.lit("edited").alias("change")))
    return (both.select("month", F.inline(moves)).where("source IS NOT NULL").groupBy("month", "source")
            .agg(*(F.count_if(F.col("change") == c).alias(c) for c in ("added", "removed", "edited"))))


def corpus_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per month and source at its start and end, and those added, removed and edited between."""
    feed = load(spark, data_dir, "source_docs").select("doc_id", "source", "text", "is_deleted", "ingested_at")
    span = feed.agg(*(F.trunc(f("ingested_at"), "month").alias(n) for f, n in ((F.min, "first"), (F.max, "last")))).where("first IS NOT NULL")
    months = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # One row per source and month: both are few, whatever the number of documents.
    grid = feed.select("source").distinct().lateralJoin(months)
    counts = grid.join(monthly_changes(feed), ["month", "source"], "left").fillna(0)
    end = F.sum(F.col("added") - F.col("removed")).over(Window.partitionBy("source").orderBy("month"))
    return counts.withColumn("docs_end", end).select(
        "month", "source", (F.col("docs_end") - F.col("added") + F.col("removed")).alias("docs_start"), "added", "removed", "edited", "docs_end")


#: The current documents as they are; tests remove the characters that XML cannot hold.
CORPUS_XML_EXCHANGE_SQL = "WITH " + CURRENT_DOCS_CTE + """
SELECT doc_id, source, ext_id, url, title, text, lang_hint, license, tags, meta, created_at, ingested_at FROM cur
"""

CORPUS_CHANGE_REPORT_SQL = """
WITH months AS (SELECT unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS month
                FROM source_docs),
state AS (SELECT t, doc_id, source, text FROM (
            SELECT b.t, d.*, row_number() OVER (PARTITION BY b.t, doc_id ORDER BY ingested_at DESC) AS rn
            FROM (SELECT month AS t FROM months UNION SELECT month + INTERVAL 1 MONTH FROM months) b JOIN source_docs d ON d.ingested_at < b.t)
          WHERE rn = 1 AND NOT is_deleted AND NOT regexp_full_match(text, '[""" + WS + """]*')),
pairs AS (SELECT m.month, s.source, a.doc_id IS NOT NULL AS was, z.doc_id IS NOT NULL AS now, a.text AS old, z.text AS new
          FROM months m CROSS JOIN (SELECT DISTINCT source FROM source_docs) s CROSS JOIN (SELECT DISTINCT doc_id FROM source_docs) d
          LEFT JOIN state a ON a.t = m.month AND a.source = s.source AND a.doc_id = d.doc_id
          LEFT JOIN state z ON z.t = m.month + INTERVAL 1 MONTH AND z.source = s.source AND z.doc_id = d.doc_id)
SELECT month::DATE AS month, source, count_if(was)::BIGINT AS docs_start, count_if(now AND NOT was)::BIGINT AS added, count_if(was AND NOT now)::BIGINT AS removed,
       count_if(was AND now AND old <> new)::BIGINT AS edited, count_if(now)::BIGINT AS docs_end
FROM pairs GROUP BY ALL
"""
