"""Toxicity filtering with a convolutional classifier and per-language thresholds.

Scores depend only on the text. They are not necessarily comparable across languages, since some languages have far
fewer labelled examples, so the rejection threshold is calibrated per ``lang``.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.llm.corpus import (
    clean_labels,
    sample_labels,
    join_sample_texts,
    unpack_rows,
    whole_text,
)
from cellmeter.llm.tasks import map_slices
from cellmeter.llm.text_cnn import TextCnn, TrainingConfig, word_buckets
from cellmeter.operators.joins import lookup

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 6000,
    config: TrainingConfig | None = None,
) -> TextCnn:
    """Train the classifier on the full texts of at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``label``).

    Null and conflicting labels are ignored. If there are no toxic examples, every text scores below 0.5.
    """
    buckets = map_slices(word_buckets, "array<int>", F.col("text")).alias("buckets")
    examples = (
        join_sample_texts(docs, sample_labels(labels, max_labelled))
        .select("label", buckets)
        .toArrow()
    )
    model = TextCnn.fit(
        examples["buckets"].chunks,
        examples["label"].to_numpy(),
        config or TrainingConfig(),
    )
    # Release the sample's memory, which Arrow would otherwise hold for the rest of the job.
    del examples
    pa.default_memory_pool().release_unused()
    return model


def score(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 without a shuffle. All texts with no words get the same score."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(
        "score",
        map_slices(
            lambda texts: broadcast_model.value.scores(texts), "double", whole_text()
        ),
    )


def materialize_scores(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Materialize each row's ``doc_id``, ``lang`` and ``score`` so the scores can be reused."""
    return Workspace.fresh(docs.sparkSession, "toxicity").save(
        score(docs, model).select("doc_id", "lang", "score")
    )


def calibrate_thresholds(
    scored_df: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Find the ``threshold`` for each ``lang`` that minimizes misclassifications over all its labelled rows.

    Ties are broken by distance to the default, then by the lower threshold. Null languages and languages with
    fewer than ``min_examples`` rows in either class are omitted.
    """
    score_bin = F.least(
        F.floor(F.col("score") * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1)
    ).alias("step")
    histogram = (
        scored_df.select("doc_id", F.col("lang").cast("string"), score_bin)
        .dropna()
        .join(clean_labels(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    eligible_languages = (
        histogram.groupBy("lang")
        .agg(
            F.collect_list(F.struct("step", "toxic", "clean")).alias("bins"),
            F.least(F.sum("toxic"), F.sum("clean")),
        )
        .toDF("lang", "bins", "rarer_class")
        .where(F.col("rarer_class") >= min_examples)
    )
    error_count = F.aggregate(
        "bins",
        F.lit(0).cast("long"),
        lambda acc, x: acc
        + F.when(x["step"] < F.col("cut"), x["toxic"]).otherwise(x["clean"]),
    )
    threshold = (F.col("cut") / THRESHOLD_STEPS).alias("threshold")
    best = F.min(
        F.struct(
            error_count.alias("errors"),
            F.abs(threshold - DEFAULT_THRESHOLD).alias("distance"),
            threshold,
        )
    )
    candidates = eligible_languages.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    )
    thresholds = candidates.groupBy("lang").agg(best["threshold"].alias("threshold"))
    return Workspace.fresh(scored_df.sparkSession, "thresholds").save(thresholds)


def apply_thresholds(scored_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each row's language ``threshold`` (or the default) and a ``rejected`` flag for scores at or above it."""
    joined_df = lookup(
        scored_df.select(F.col("lang").cast("string"), F.struct("*").alias("row")),
        thresholds,
        ["lang"],
        "left",
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return unpack_rows(
        joined_df, threshold=threshold, rejected=F.col("row.score") >= threshold
    )


def drop_toxic(docs: DataFrame, model: TextCnn, thresholds: DataFrame) -> DataFrame:
    """Filter out rows rejected as toxic and return the rest unchanged."""
    nested_df = docs.select("text", "lang", F.struct("*").alias("row"))
    return unpack_rows(
        apply_thresholds(score(nested_df, model).drop("text"), thresholds).where(
            ~F.col("rejected")
        )
    )
