"""One function per job over a folder of text tables, ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.llm.decontaminate import find_passages
from pairfold.llm.inner_product import largest_inner_products
from pairfold.llm.language import identify_language, train_languages
from pairfold.llm.line_dedup import drop_repeated_lines
from pairfold.llm.mixing import mix_sources
from pairfold.llm.ngram_join import near_duplicates
from pairfold.llm.pseudonyms import pseudonymize
from pairfold.llm.quality import held_out, score_quality, train_quality
from pairfold.llm.token_counts import count_tokens
from pairfold.llm.toxicity import held_out as kept_from_toxicity
from pairfold.llm.toxicity import score_toxicity, train_toxicity
from pairfold.llm.vector_codes import quantize
from pairfold.llm.warc import read_archives, write_archives
from pairfold.session import run_dir

log = logging.getLogger(__name__)

SMALL = 50_000
"""Rows of a few numbers that are sent to every task at most."""


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, so that one of each can be kept."""
    return near_duplicates(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and report every record as it reads back; damaged bytes are logged."""
    folder = run_dir(spark, "archives")
    write_archives(_table(spark, root, "pages"), f"{folder}/warc")
    read_archives(spark, f"{folder}/warc", payloads=False).drop("payload").write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    for gap in records.where("problem is not null").toLocalIterator():
        log.warning("%s: bytes %d to %d can't be read: %s", gap["archive"], gap["first"], gap["after"], gap["problem"])
    page = lambda column: F.regexp_extract(column, r"^urn:page:(\d+)$", 1)
    number = lambda column: F.when(page(column) != "", page(column).cast("long"))
    return (records.where("problem is null")
            .select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones."""
    docs = _table(spark, root, "documents")
    found = identify_language(docs.select("doc_id", "text"), train_languages(docs), carry=["doc_id"])
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    found = find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"), carry=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, to plan batches and find those over the context limit."""
    return count_tokens(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones."""
    docs = _table(spark, root, "documents")
    scored = score_quality(docs.select("doc_id", "text"), train_quality(docs, _table(spark, root, "labels")), carry=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources by weight takes of each document."""
    mixed = mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The best matches of every twentieth embedding among all others."""
    vectors = _table(spark, root, "embeddings")
    return largest_inner_products(vectors, vectors.where("vec_id % 20 = 0"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document after removal of lines that an earlier one holds."""
    cleaned = drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonymize(_table(spark, root, "documents"), carry=["doc_id", "text"])


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """A short code for every embedding, with what it loses for the vector and for all of its label."""
    coded, codebooks = quantize(_table(spark, root, "embeddings"), carry=["vec_id", "label"])
    folder = run_dir(spark, "coded_vectors")
    coded.write.parquet(folder)
    coded = spark.read.parquet(folder)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of").checkpoint()
    by_label = F.broadcast(by_label) if by_label.count() <= SMALL else by_label
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, and how many of its sentences are to blame."""
    docs = _table(spark, root, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, _table(spark, root, "labels")), carry=["doc_id"])
    return scored.select("doc_id", kept_from_toxicity("doc_id").alias("held_out"), "score", "predicted", F.size("sentences").cast("long").alias("n_toxic_sentences"))
