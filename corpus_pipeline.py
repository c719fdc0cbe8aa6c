"""From raw documents to a training mix: language, near-duplicates, benchmark leaks, personal data, source weights.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go
on; its result is stored before the next stage reads it, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm.decontamination import drop_contaminated
from feedlens.llm.language import keep_known_languages
from feedlens.llm.mixing import mixed_corpus
from feedlens.llm.pii import mask_personal_data
from feedlens.llm.simhash import keep_one_per_group
from feedlens.llm.tables import read_table
from feedlens.session import checkpoint_dir, fresh_run_folder


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_per_group(docs, shingle_words=3, max_bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mask_personal_data(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_corpus(docs)


STAGES = [("language", language), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("personal_data", personal_data), ("mixing", mixing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; results lie in a new folder under ``spark.checkpoint.dir``."""
    root, docs = fresh_run_folder(checkpoint_dir(spark), "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
