"""Prepares a document corpus for training, from quality rules to the final mix.

Each stage reads what the stage before it kept and its result is written before the next
one starts, so a failed run loses at most one stage. All but the last return documents;
the last says how many words of each document the training mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.llm.decontamination import remove_contaminated
from loanbook.llm.mixing import mix_sources
from loanbook.llm.near_duplicates import keep_one_of_each_group
from loanbook.llm.personal_data import redact_personal_data
from loanbook.llm.quality_rules import keep_sound_documents
from loanbook.llm.store import Scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or are outliers among their like."""
    return keep_sound_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Share out the training mix among the sources: the documents, with the number of words
    that the mix takes of each in `taken`."""
    taken = mix_sources(docs).select("doc_id", "taken").hint("merge")
    return docs.drop("taken").join(taken, "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("personal data", redact),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder of tables."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
