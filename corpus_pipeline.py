"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode documents.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept and returns those it keeps, with the same columns; the last one
adds their token ids. :func:`run` applies them to the ``documents`` of a folder
and writes every step's result to shared storage, so that a step that fails is
repeated from there and lost executors cost no more than their own tasks.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import bpe, decontamination, jobs, language, near_duplicates, toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic sentence."""
    model = toxicity.fit_toxicity(docs, jobs.table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told."""
    return language.drop_undetermined(docs, language.fit_languages(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts, and count their characters anew."""
    clean = decontamination.remove_contamination(docs, jobs.table(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    definition = bpe.read_definition(jobs.tokenizer_file("byte_bpe_50k.json"))
    return bpe.encode_texts(docs, definition)


STAGES = [
    ("toxicity", remove_toxic),
    ("languages", keep_languages),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents and return the encoded corpus.

    Each stage is written as Parquet below the session's ``spark.checkpoint.dir``
    and read again as the next one's input. A run with the ``name`` of an earlier one
    goes on behind the last stage that finished there. The folders of the stages
    stay until their owner removes them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = f"{root.rstrip('/')}/corpus-{name or uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        finished = f"{folder}/{number}-finished"  # holds the place of the whole output
        try:
            output = spark.read.text(finished).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            output = f"{folder}/{number}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output)
            spark.createDataFrame([(output,)], "value string").coalesce(1).write.text(finished)
        docs = spark.read.parquet(output)
    return docs
