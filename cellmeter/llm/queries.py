"""Entry points that run each corpus operator with its production parameters, given a session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<table>.parquet``. Every query returns
one row per input row. If an operator's output is as large as the corpus, the query returns digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.folders import new_work_folder
from cellmeter.llm import (
    byte_bpe,
    decontamination,
    kneser_ney,
    quality,
    simhash,
    site_templates,
    substrings,
    token_files,
    toxicity,
)
from cellmeter.llm.tokenizing import TextEncoder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
WINDOW_WORDS = 35
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
END_OF_DOCUMENT_ID = 1
BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from 0 to 1. One fifth of the ids are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir, "quality")
    return quality.classify(docs, labels, cut=QUALITY_THRESHOLD).select(
        *_prediction_columns(QUALITY_THRESHOLD), "strength"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity from 0 to 1, and set ``rejected`` using per-language thresholds."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir, "toxic")
    scored = toxicity.materialize_scores(docs, toxicity.train(docs, labels))
    classified = toxicity.apply_thresholds(
        scored, toxicity.calibrate_thresholds(scored, labels)
    )
    return classified.select(
        *_prediction_columns(TOXICITY_THRESHOLD), "threshold", "rejected"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows; return each document's word counts and a digest of the remaining text."""
    deduped = substrings.annotate_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), WINDOW_WORDS
    )
    digest = F.sha2(substrings.normalize_whitespace(F.col("kept_text")), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near duplicates."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase benchmark items, and identify the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with a byte-level BPE vocabulary; return digests of both results."""
    vocabulary = byte_bpe.ByteBpe.load(
        spark, tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    encoded = byte_bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def packed_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read back each document's offset, length and checksum."""
    encoder = TextEncoder.load(
        spark,
        tokenizer_path(WORD_BPE_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    folder = new_work_folder(spark, "token-files")
    token_files.write_corpus(read_table(spark, data_dir, "documents"), encoder, folder)
    stored = token_files.read(spark, folder)
    return stored.select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template and other boilerplate."""
    extracted = site_templates.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "template_blocks",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on six of seven folds, and return the log10 probability of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold_id(7) == 2
    model = kneser_ney.train(
        docs.where(~held_out), new_work_folder(spark, "language-model")
    )
    return kneser_ney.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "perplexity",
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the labels table as ``label``, excluding the held-out fold."""
    return (
        read_table(spark, data_dir, "labels")
        .where(_fold_id(5) != 0)
        .select("doc_id", F.col(column).alias("label"))
    )


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path under ``tokenizer_dir`` (any file system), by default the local $TOKENIZER_DIR."""
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        (_fold_id(5) == 0).alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
