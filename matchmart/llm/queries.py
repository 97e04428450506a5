"""The text operators applied to the tables of one folder.

Each function takes a session and the folder that holds the tables
(``documents.parquet`` and so on).  Vocabularies come from the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import (fingerprints, languages, main_text, near_duplicates, nearest_vectors, packing, pieces, pseudonyms,
                           source_divergence, token_alignment, web_archives)
from matchmart.session import new_work_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder of tokenizer vocabularies")
    return folder


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of pseudonyms; without the setting, a key that anybody can read here."""
    return spark.conf.get("spark.matchmart.pseudonym.key", "matchmart")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text they decode to."""
    return pieces.encoding_digests(_table(spark, base_dir, "documents"), f"{tokenizer_dir()}/piece_bpe_32k.model")


def fingerprinted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it reacts to an edit of half the text."""
    return fingerprints.edit_sensitivity(_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extracted(_table(spark, base_dir, "pages"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, base_dir, "documents").withColumn("held_out", languages.held_out(F.col("doc_id")))
    net = languages.fit(docs.where(~F.col("held_out")))
    return languages.with_language(docs.select("doc_id", "held_out", "text"), net).drop("text")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors.nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with personal data replaced by keyed pseudonyms."""
    return pseudonyms.pseudonymised(_table(spark, base_dir, "documents"), pseudonym_key(spark))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    return (packing.packed(_table(spark, base_dir, "documents"), tokenizer_dir())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=4)


def diverging_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence.source_divergence(_table(spark, base_dir, "documents"))


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of the two vocabularies line up in every document."""
    return token_alignment.alignment_digests(_table(spark, base_dir, "documents"), tokenizer_dir(),
                                             f"{tokenizer_dir()}/piece_bpe_32k.model")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as web archives and read back from them."""
    folder = new_work_dir(spark, "archives")
    web_archives.write_archives(_table(spark, base_dir, "pages"), folder)
    return web_archives.read_archives(spark, folder).drop("url", "payload")
