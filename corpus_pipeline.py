"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, source_dir), where docs is what the stage before
it kept, and returns a DataFrame that is written before the next one reads it.
All columns of the documents, whatever their names, pass unchanged through every
stage but the last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlens.llm.columns import set_aside
from spinlens.llm.curriculum import mixed_documents
from spinlens.llm.packing import pack_documents
from spinlens.llm.pseudonyms import pseudonymise
from spinlens.llm.severity import grade_toxicity
from spinlens.llm.shingle_join import surplus_documents
from spinlens.llm.store import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that are graded as toxic."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    packed, unpacked = set_aside(docs, "doc_id", "text")
    return unpacked(grade_toxicity(packed, labels).where("not toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document, the one with the least doc_id, of each group linked by similar texts.

    Texts that share a doc_id are judged each on its own. Repeated rows are kept once. Documents without a doc_id are only compared for equal texts.
    """
    packed, unpacked = set_aside(docs, "doc_id", "text")
    hashed = packed.withColumn("text_hash", F.xxhash64(F.col("text").cast("string")))
    return unpacked(hashed.join(surplus_documents(packed), ["doc_id", "text_hash"], "left_anti").dropDuplicates(["doc_id", "text"]))


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms, keyed by the environment variable PSEUDONYM_KEY."""
    packed, unpacked = set_aside(docs, "doc_id", "text")
    return unpacked(pseudonymise(packed, os.environ.get("PSEUDONYM_KEY", "")))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for, in order of training position."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored in the shared folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
