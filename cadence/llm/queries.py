"""Named results over the text, page and vector tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import (bpe, licenses, main_text, near_duplicates, nearest_vectors, quality_classifier,
                         quality_rules, repeated_passages, source_mixing)
from cadence.session import table_path

#: Documents are kept if they are good text with at least this probability.
KEEP_PROBABILITY = 0.5


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: word count, places of the fixed phrases, and all licence labels."""
    found = licenses.scan_licenses(_table(spark, base_dir, "documents"))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        labels("phrases.label").alias("base_labels"), labels("phrases.label", "licenses.label").alias("labels"),
        F.coalesce(F.array_max("licenses.confidence"), F.lit(0.0)).alias("score"))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: counts, fixed base rules, and the verdict under adaptive limits."""
    return quality_rules.apply_quality_rules(_table(spark, base_dir, "documents"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the words that a mix of all sources by weight takes from it."""
    return (source_mixing.mix_sources(_table(spark, base_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: size of its set of four-word shingles and its group of near duplicates."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"), words=4)


def repeated_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds as well."""
    return repeated_passages.repeated_passages(_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: its main text."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", "html")
    return (main_text.extract_main_text(pages).withColumnRenamed("main_text", "text")
            .withColumn("n_chars", F.length("text").cast("long")))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: number and digest of its tokens, and the digest of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(_table(spark, base_dir, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: expected grade, probability of good text, and whether it is kept."""
    documents = _table(spark, base_dir, "documents")
    ratings = quality_classifier.text_grades(_table(spark, base_dir, "labels"))
    model = quality_classifier.train(documents, ratings)
    return (quality_classifier.classify(documents.select("doc_id", "text"), model)
            .select("doc_id", quality_classifier.expected_grade().alias("expected_grade"),
                    F.coalesce(F.get("_tails", F.lit(1)), F.lit(1.0)).alias("p_good"))
            .withColumn("kept", F.col("p_good") >= KEEP_PROBABILITY))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_vectors.nearest_vectors(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
