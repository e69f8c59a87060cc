"""Turn raw documents into packed training sequences.

Five stages follow each other; each reads what the one before has written:

1. drop documents of poor quality,
2. keep one document of each group of near-copies,
3. replace personal data by its kind,
4. take each source as often as the training mix wants it,
5. tokenise and pack the result into sequences.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livecast.llm.mixture import mix_sources, take
from livecast.llm.near_duplicates import near_duplicate_groups
from livecast.llm.packing import pack
from livecast.llm.personal_data import find_personal_data, redact
from livecast.llm.quality_classifier import classify_quality
from livecast.llm.stored import broadcast_up_to, checkpointed, stored
from livecast.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
BROADCAST_IDS = 1_000_000
# Near-copies share at least this percentage of their runs of so many words.
COPY_WORDS, COPY_PERCENT = 5, 80


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids; documents without an id are dropped."""
    return docs.join(broadcast_up_to(checkpointed(ids), BROADCAST_IDS), "doc_id", "left_semi").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return _only(docs, classify_quality(docs).where("kept").select("doc_id"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies; rows that repeat its id stay too."""
    groups = near_duplicate_groups(docs, words=COPY_WORDS, percent=COPY_PERCENT)
    return _only(docs, groups.where("doc_id = component_id").select("doc_id"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their new lengths."""
    return redact(docs, find_personal_data(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as the mix takes it."""
    _, plan = mix_sources(docs)
    return take(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every piece and its place in the training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", replace_personal_data),
    ("source mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the stored ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
