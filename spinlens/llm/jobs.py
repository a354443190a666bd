"""Corpus queries: each takes (spark, source_dir), reads whole tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlens.llm.curriculum import schedule, word_count
from spinlens.llm.fill_middle import fill_in_middle, original_text
from spinlens.llm.imatch import compare_with_edits
from spinlens.llm.interpolated_lm import score_texts
from spinlens.llm.labelled_urls import labelled_urls
from spinlens.llm.packing import pack_documents
from spinlens.llm.pseudonyms import pseudonymise
from spinlens.llm.quality_classifier import score_quality
from spinlens.llm.ranked_search import best_documents
from spinlens.llm.severity import grade_toxicity
from spinlens.llm.shingle_join import similar_documents
from spinlens.llm.store import stored
from spinlens.llm.target_ratio import judge_quality
from spinlens.llm.token_files import tokenized_documents
from spinlens.llm.url_filter import judge_urls

#: Verdict, host and start of the path; the longest rule that fits decides.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(_table(spark, source_dir, "pages"), labelled_urls(spark), URL_RULES)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, of their edited versions, and how alike those and neighbours are."""
    return compare_with_edits(_table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of all documents under an interpolated bigram model and a unigram model."""
    return score_texts(_table(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base counts and quality verdict of all documents."""
    return judge_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return similar_documents(_table(spark, source_dir, "documents"), threshold=0.9, shingle=3)


def toxicity_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity, grade and verdict of all documents."""
    graded = grade_toxicity(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return graded.select("doc_id", "expected_severity", "severity_grade", "toxic")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a weighted mix takes from each document, in order of first training position."""
    docs = _table(spark, source_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return schedule(sized).orderBy(F.get("positions", F.lit(0)), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "positions")


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with personal data replaced, keyed by the environment variable PSEUDONYM_KEY."""
    return pseudonymise(_table(spark, source_dir, "documents"), os.environ.get("PSEUDONYM_KEY", ""))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start, length and checksum of each document in the token files, read back from them."""
    return tokenized_documents(_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def middles_filled_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document is cut for fill-in-the-middle training, with checksums of the new text and of the old one rebuilt from it."""
    cut = fill_in_middle(_table(spark, source_dir, "documents").select("doc_id", "text"))
    rebuilt = original_text(F.col("fim_text"), F.col("form"))
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("fim_text", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all documents, learned from a part of the labels; the others are held out for evaluation."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "n_chars")
    scored = score_quality(docs, _table(spark, source_dir, "labels"), usable=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def ranked_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
