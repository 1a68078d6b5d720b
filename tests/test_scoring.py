"""Scoring of documents by trained classifiers."""

from pyspark.sql import functions as F

from tessera.plans import scoring


def test_scores_come_from_the_stored_documents(spark, tmp_path, monkeypatch):
    """The corpus is normalized once, for training, and not again to be scored."""
    stored = spark.createDataFrame([(1, 0.25), (2, 0.5)], "doc_id long, n_words double")
    monkeypatch.setattr(scoring, "train_and_score", lambda *_: (None, 1.0, str(tmp_path), stored))
    monkeypatch.setattr(scoring, "positive_probability", lambda _, docs: docs.withColumn("score", F.col("n_words")))
    found = scoring.quality_classifier_scoring(spark, f"{tmp_path}/no-tables")
    assert sorted(map(tuple, found.collect())) == [(1, 0.25), (2, 0.5)]
