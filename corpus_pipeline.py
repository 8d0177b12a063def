"""From raw documents to a training mix, in five stages.

Each stage takes what the one before it kept. The first four return the columns
of ``documents``; the last returns the mix, one row for each copy of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.llm.decontaminate import find_passages
from pairfold.llm.line_dedup import drop_repeated_lines
from pairfold.llm.mixing import mixed_corpus
from pairfold.llm.ngram_join import near_duplicates
from pairfold.llm.quality import score_quality, train_quality
from pairfold.session import run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, weights).where("predicted = 1").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty repeats a benchmark passage."""
    return find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("not contaminated").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix, by shard and in random order within each."""
    return mixed_corpus(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("contamination", remove_contaminated),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = run_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
