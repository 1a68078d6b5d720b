"""Text classifiers trained on consensus labels: document quality and toxicity.

Both are MLlib pipelines.  Toxicity is lexical: a regex tokenizer over
normalized, lower-cased text, binary hashed term presence with IDF weights
and a strongly regularized logistic regression.  Quality follows the shape of
a text more than its words: gradient-boosted trees (fixed seed) over the
per-document statistics the quality rules use.  Labelled documents whose hash h(doc_id) mod 5 is 0 are held out
for the ROC AUC; the rest train.  Training reads only labelled documents;
scoring is a map over every row, so it scales with the corpus.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_prefix_int
from tessera.functions.text import is_blank, normalize_text
from tessera.plans.corpus import current_documents, text_stats_columns
from tessera.plans.labels import consensus, latest_labels
from tessera.session import materialize, run_dir
from tessera.sources import load


STAT_COLUMNS = ["n_words", "n_lines", "mean_word_len", "alpha_word_ratio", "symbol_ratio", "upper_ratio"]


def lexical_pipeline(features: int = 1 << 16, reg: float = 1.0) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features, binary=True),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
    ])


def shape_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=STAT_COLUMNS, outputCol="features", handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=50, seed=7),
    ])


def with_stats(df: DataFrame) -> DataFrame:
    """Adds the text statistics (nulls as 0) used by the quality model."""
    return df.select("*", *text_stats_columns(F.col("text"))).fillna(0.0, STAT_COLUMNS)


PIPELINES = {"quality": shape_pipeline, "toxicity": lexical_pipeline}


def held_out(doc_id) -> object:
    return md5_prefix_int(doc_id.cast("string")) % 5 == 0


def train_and_score(spark: SparkSession, data_dir: str, task: str, job: str):
    """Fit on the task's consensus labels; return (fitted model, held-out AUC, output
    folder, stored current documents with normalized text and its statistics)."""
    docs = materialize(with_stats(current_documents(spark, data_dir, "doc_id", "text")
                                  .select("doc_id", normalize_text(F.col("text")).alias("text"))))
    labels = consensus(latest_labels(load(spark, data_dir, "annotations"), load(spark, data_dir, "source_docs"))) \
        .where((F.col("task") == task) & F.col("label").isNotNull()).select("doc_id", F.col("label").cast("double"))
    labelled = docs.join(labels, "doc_id")
    model = PIPELINES[task]().fit(labelled.where(~held_out(F.col("doc_id"))))
    test = model.transform(labelled.where(held_out(F.col("doc_id"))))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(test)
    out = run_dir(spark, job)
    model.write().save(f"{out}/model")
    spark.createDataFrame([(task, float(auc))], "task string, heldout_auc double") \
        .write.parquet(f"{out}/report")
    return model, auc, out, docs


def positive_probability(model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("score", vector_to_array("probability")[1])


def quality_classifier_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on quality consensus labels, report held-out AUC, score every current document."""
    model, _, out, docs = train_and_score(spark, data_dir, "quality", "quality_classifier_scoring")
    positive_probability(model, docs).select("doc_id", F.col("score").alias("quality_score")) \
        .write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def toxicity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on toxicity consensus labels; score current documents and chat turns."""
    model, _, out, current = train_and_score(spark, data_dir, "toxicity", "toxicity_scoring")
    docs = current.select(F.lit("doc").alias("kind"), F.col("doc_id").alias("id"), F.lit(None).cast("int").alias("turn_index"), "text")
    chats = (load(spark, data_dir, "chat_turns").where(~is_blank(F.col("content")))
             .select("session_id", "turn_index", "content").distinct()
             .select(F.lit("chat").alias("kind"), F.col("session_id").alias("id"), "turn_index",
                     normalize_text(F.col("content")).alias("text")))
    scored = positive_probability(model, docs.unionByName(chats))
    scored.select("kind", "id", "turn_index", F.col("score").alias("toxic_score")) \
        .write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def heldout_auc(spark: SparkSession, data_dir: str, task: str) -> float:
    """Held-out AUC of a freshly trained classifier for ``task``."""
    return train_and_score(spark, data_dir, task, f"{task}_auc")[1]
