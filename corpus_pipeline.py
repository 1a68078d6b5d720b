"""From raw documents to token ids in five stages.

Every stage takes the documents that the one before it kept and reads its models and
reference tables from the data folder.  Each result is written as Parquet in the shared
folder before the next stage starts, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontaminate, line_templates, near_duplicates, toxicity
from tessera.llm.storage import stored
from tessera.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that a classifier trained on the labelled ones calls toxic."""
    model = toxicity.fit(toxicity.labelled_texts(docs, load(spark, data_dir, "labels")))
    return docs.where(model.scorer()(F.col("text")) < toxicity.TOXIC)


def drop_template_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes lines whose template recurs across documents; every document stays."""
    return line_templates.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the least id of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    return decontaminate.decontaminate(docs, load(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_template_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
