"""The corpus jobs over the stored tables, each a function of ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livecast.llm.exact_search import top_k
from livecast.llm.licences import find_licences
from livecast.llm.main_text import extract_main_text
from livecast.llm.mixture import mix_sources
from livecast.llm.near_duplicates import near_duplicate_groups
from livecast.llm.packing import pack
from livecast.llm.personal_data import find_personal_data, written
from livecast.llm.phrases import collocations
from livecast.llm.quality_classifier import classify_quality
from livecast.llm.quality_rules import filter_by_rules
from livecast.sources.tables import read_table


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether a training corpus keeps it."""
    return classify_quality(read_table(spark, root, "documents"))


def documents_passing_rules(spark: SparkSession, root: str) -> DataFrame:
    """Writing metrics of every document and the verdict of the weighed rules."""
    return filter_by_rules(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "p_good",
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes of every document, to bring its sources to their targets."""
    taken, _ = mix_sources(read_table(spark, root, "documents"))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences, with a checksum of its token ids.

    ``tokenizer_dir`` holds the vocabulary file and defaults to TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_table(spark, root, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-copies that each document belongs to."""
    return near_duplicate_groups(read_table(spark, root, "documents"), words=4, percent=85)


def nearest_vectors(spark: SparkSession, root: str, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Values are scaled and rounded down to integers. Vectors whose id is
    divisible by ``every`` are the queries. Vectors that are null, or hold a
    null, infinite or undefined value, take no part.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    vectors = (
        read_table(spark, root, "embeddings").where(F.forall("embedding", finite))
        .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("values"))
    )
    found = top_k(vectors, vectors.where(F.col("id") % every == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by fixed form, their digest, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(("email", "ip", "card", "phone"))),
        F.sha2(written("fixed"), 256).alias("base_sha256"), written("spans").alias("spans"),
    )


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with the family of licences it names."""
    return find_licences(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page, without menus, adverts, comments and the like."""
    return extract_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language of the documents."""
    return collocations(read_table(spark, root, "documents"))
