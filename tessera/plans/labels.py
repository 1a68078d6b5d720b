"""Annotation jobs: consensus labels, annotator agreement, label-time versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.asof import asof_join
from tessera.operators.rows import newest_per_key
from tessera.plans.activity import clean_events
from tessera.plans.corpus import CURRENT_DOCS_CTE, current_documents
from tessera.sources import load


def latest_labels(annotations: DataFrame, feed: DataFrame) -> DataFrame:
    """One latest non-null label per doc_id, task and annotator, for known documents."""
    known = feed.select("doc_id").distinct()
    ann = annotations.where(F.col("label").isNotNull()).join(known, "doc_id", "left_semi")
    return newest_per_key(ann, ["doc_id", "task", "annotator"], ["labeled_at", "annotation_id"])


def consensus(labels: DataFrame) -> DataFrame:
    """Majority label per doc_id and task (null on a tie) with its agreement share."""
    agg = labels.groupBy("doc_id", "task").agg(F.count(F.lit(1)).cast("int").alias("n_annotators"),
                                               F.sum("label").cast("int").alias("votes_1"))
    n, v = F.col("n_annotators"), F.col("votes_1")
    label = F.when(v * 2 > n, 1).when(v * 2 < n, 0)
    return agg.select("doc_id", "task", "n_annotators", "votes_1", label.cast("int").alias("label"),
                      (F.greatest(v, n - v) / n).cast("double").alias("agreement"))


def label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus label per document and task from repeated, conflicting labels."""
    return consensus(latest_labels(load(spark, data_dir, "annotations"), load(spark, data_dir, "source_docs")))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each annotator's agreement with the leave-one-out majority of the others."""
    labels = latest_labels(load(spark, data_dir, "annotations"), load(spark, data_dir, "source_docs"))
    totals = labels.groupBy("doc_id", "task").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("v"))
    staged = labels.join(totals, ["doc_id", "task"])
    others_n = F.col("n") - 1
    others_v = F.col("v") - F.col("label")
    loo = F.when(others_n == 0, F.lit(None)).when(others_v * 2 > others_n, 1).when(others_v * 2 < others_n, 0)
    staged = staged.withColumn("loo", loo)
    return (staged.groupBy("annotator", "task")
            .agg(F.count(F.lit(1)).alias("labels"),
                 F.count("loo").alias("compared"),
                 F.count_if(F.col("loo") == F.col("label")).alias("agreed"))
            .withColumn("agreement", F.when(F.col("compared") > 0,
                                            F.col("agreed") / F.col("compared")).cast("double")))


def annotation_asof_doc_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each annotation with the document version current when it was labelled."""
    ann = load(spark, data_dir, "annotations").select("annotation_id", "doc_id", "labeled_at")
    versions = (load(spark, data_dir, "source_docs")
                .select("doc_id", F.col("ingested_at").alias("version_ingested_at"),
                        F.col("is_deleted").alias("version_deleted"))
                .dropDuplicates(["doc_id", "version_ingested_at"])
                .withColumn("tie", F.lit(0)))
    out = asof_join(ann, versions, by=["doc_id"], left_ts="labeled_at", right_ts="version_ingested_at",
                    right_tiebreak="tie", right_cols=["version_deleted"], prefix="")
    return out.select("annotation_id", "doc_id", "labeled_at", "version_ingested_at", "version_deleted")


def docs_annotations_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents and annotation counts, matched or not on either side."""
    docs = current_documents(spark, data_dir, "doc_id", "source")
    ann = (load(spark, data_dir, "annotations").groupBy("doc_id")
           .agg(F.count(F.lit(1)).alias("n_annotations"), F.count("label").alias("n_labelled")))
    return (docs.join(ann, "doc_id", "full")
            .select("doc_id", "source", F.col("source").isNotNull().alias("in_corpus"),
                    F.coalesce("n_annotations", F.lit(0)).cast("long").alias("n_annotations"),
                    F.coalesce("n_labelled", F.lit(0)).cast("long").alias("n_labelled")))


def docs_without_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents no annotator has looked at for quality (anti-join)."""
    docs = current_documents(spark, data_dir, "doc_id", "source", "ingested_at")
    seen = load(spark, data_dir, "annotations").where(F.col("task") == "quality").select("doc_id")
    return docs.join(seen, "doc_id", "left_anti")


def doc_popularity_with_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct viewers per current document with its consensus quality label."""
    views = (clean_events(spark, data_dir)
             .where((F.col("event_type") == "view") & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.count(F.lit(1)).alias("views"),
                                    F.count_distinct("user_id").alias("viewers")))
    docs = current_documents(spark, data_dir, "doc_id", "source")
    quality = consensus(latest_labels(load(spark, data_dir, "annotations"),
                                      load(spark, data_dir, "source_docs"))) \
        .where(F.col("task") == "quality").select("doc_id", F.col("label").alias("quality_label"))
    return (views.join(docs, "doc_id").join(quality, "doc_id", "left")
            .select("doc_id", "source", "views", "viewers", "quality_label"))


def format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write annotations as CSV (with header), JSON lines and ORC, read each back
    with the declared schema and count rows that survive unchanged (as a bag)."""
    from tessera.session import run_dir
    from tessera.sources.formats import read, write
    from tessera.sources.tables import SCHEMAS

    src = load(spark, data_dir, "annotations")
    n = src.count()
    out = run_dir(spark, "format_round_trip")
    rows = []
    for fmt in ("csv", "json", "orc"):
        path = f"{out}/{fmt}"
        write(src, path, fmt)
        back = read(spark, path, fmt, SCHEMAS["annotations"])
        n_read = back.count()
        unmatched = back.exceptAll(src).count()
        rows.append((fmt, n, n_read, n_read - unmatched))
    res = spark.createDataFrame(rows, "format string, rows_written bigint, rows_read bigint, rows_matched bigint")
    return res.withColumn("lossless", (F.col("rows_read") == F.col("rows_written")) &
                          (F.col("rows_matched") == F.col("rows_written")))


# ---------------------------------------------------------------- DuckDB statements of the annotation jobs

LATEST_LABELS_CTE = """
lab AS (SELECT * FROM annotations WHERE label IS NOT NULL
          AND doc_id IN (SELECT doc_id FROM source_docs)
        QUALIFY row_number() OVER (PARTITION BY doc_id, task, annotator
                                   ORDER BY labeled_at DESC, annotation_id DESC) = 1)
"""

LABEL_CONSENSUS_SQL = "WITH " + LATEST_LABELS_CTE + """,
c AS (SELECT doc_id, task, count(*)::INT AS n, sum(label)::INT AS v FROM lab GROUP BY doc_id, task)
SELECT doc_id, task, n AS n_annotators, v AS votes_1,
  CASE WHEN v * 2 > n THEN 1 WHEN v * 2 < n THEN 0 END AS label, greatest(v, n - v) / n AS agreement
FROM c
"""

ANNOTATOR_AGREEMENT_SQL = "WITH " + LATEST_LABELS_CTE + """,
t AS (SELECT doc_id, task, count(*) AS n, sum(label) AS v FROM lab GROUP BY doc_id, task),
x AS (SELECT lab.annotator, lab.task, lab.label,
        CASE WHEN t.n - 1 = 0 THEN NULL WHEN (t.v - lab.label) * 2 > t.n - 1 THEN 1
             WHEN (t.v - lab.label) * 2 < t.n - 1 THEN 0 END AS loo
      FROM lab JOIN t USING (doc_id, task))
SELECT annotator, task, count(*)::BIGINT AS labels, count(loo)::BIGINT AS compared,
  sum(CASE WHEN loo = label THEN 1 ELSE 0 END)::BIGINT AS agreed,
  CASE WHEN count(loo) > 0 THEN sum(CASE WHEN loo = label THEN 1 ELSE 0 END) / count(loo) END AS agreement
FROM x GROUP BY annotator, task
"""

ANNOTATION_ASOF_DOC_VERSION_SQL = """
WITH v AS (SELECT DISTINCT doc_id, ingested_at, is_deleted FROM source_docs)
SELECT a.annotation_id, a.doc_id, a.labeled_at, v.ingested_at AS version_ingested_at,
  v.is_deleted AS version_deleted
FROM annotations a ASOF LEFT JOIN v ON a.doc_id = v.doc_id AND a.labeled_at >= v.ingested_at
"""


DOCS_WITHOUT_ANNOTATIONS_SQL = "WITH " + CURRENT_DOCS_CTE + """
SELECT doc_id, source, ingested_at FROM cur
WHERE doc_id NOT IN (SELECT doc_id FROM annotations WHERE task = 'quality')
"""

DOCS_ANNOTATIONS_FULL_JOIN_SQL = "WITH " + CURRENT_DOCS_CTE + """,
a AS (SELECT doc_id, count(*) AS n, count(label) AS l FROM annotations GROUP BY doc_id)
SELECT coalesce(cur.doc_id, a.doc_id) AS doc_id, cur.source, cur.doc_id IS NOT NULL AS in_corpus,
  coalesce(a.n, 0)::BIGINT AS n_annotations, coalesce(a.l, 0)::BIGINT AS n_labelled
FROM cur FULL OUTER JOIN a ON cur.doc_id = a.doc_id
"""
