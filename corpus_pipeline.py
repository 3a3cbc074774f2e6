"""Convert raw documents to token IDs: toxicity filter, near-duplicate and substring removal, decontamination, BPE.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the session, the previous stage's output, and the data directory containing the labels and the
benchmark. All stages except the last preserve their input columns. Null text is treated as empty, IDs may be
null or duplicated, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from cellmeter.folders import Workspace
from cellmeter.llm import (
    byte_bpe,
    decontamination,
    queries,
    simhash,
    substrings,
    toxicity,
)
from cellmeter.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, using a classifier trained on ``sf_dir``."""
    train_docs = queries.read_table(spark, sf_dir, "documents")
    labels = queries.read_training_labels(spark, sf_dir, "toxic")
    model = toxicity.train(train_docs, labels)
    return toxicity.drop_toxic(
        docs,
        model,
        toxicity.calibrate_thresholds(toxicity.score(train_docs, model), labels),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash group. Texts without words form a single group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate word windows from the texts, and drop documents left with no words as a result."""
    return substrings.deduplicate_substrings(docs, queries.WINDOW_WORDS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids``, ``n_tokens``, and whether the IDs decode back to its text."""
    vocabulary = byte_bpe.ByteBpe.load(
        spark, queries.tokenizer_path(queries.BYTE_BPE_FILE)
    )
    return byte_bpe.round_trip(docs, vocabulary).select(
        "doc_id", "ids", "n_tokens", "round_trips"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    workspace = Workspace.fresh(spark, "corpus-pipeline")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.save(stage(spark, docs, sf_dir), name)
        workspace.discard_all_but(1)
    return docs


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session("corpus-pipeline"), data_dir).write.parquet(output)
