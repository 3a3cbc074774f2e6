"""Document quality scores learned from pairwise preferences with a Bradley-Terry model.

A document's *strength* is a weighted sum of its text features, and the probability that one document is preferred to
another is the logistic function of their difference in strength. Pairwise preferences only define a ranking, so the
rejection threshold is set at a quantile of the strengths across the whole corpus.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.llm.arrays import (
    from_lists,
    parent_indices,
    rolling_hashes,
    run_starts,
    sigmoid,
    to_lists,
)
from cellmeter.llm.corpus import (
    clean_labels,
    sample_labels,
    join_sample_texts,
    whole_text,
)
from cellmeter.llm.tasks import map_slices
from cellmeter.llm.words import Words

# Strengths are bucketed in steps of 1/100 and clipped to this magnitude, which bounds the histogram for any corpus.
STEPS_PER_UNIT = 100
MAX_STRENGTH = 100

_BYTE_CLASSES = [
    *map(
        str.encode,
        (string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n\r\t"),
    ),
    *map(str.encode, (".", ",;:", "!?", "\"'()-", "|/\\<>[]{}", "#$%&*+=@^_`~")),
    bytes(range(128, 256)),
]


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model, defined by the training mean and the weight of each feature."""

    means: np.ndarray
    weights: np.ndarray

    def strength(self, text: Column) -> Column:
        """Compute the strength of a non-null text. The result depends only on that text."""
        return map_slices(self._strengths, "double", text)

    def _strengths(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            ((extract_text_features(texts) - self.means) * self.weights).sum(axis=1)
        )


def classify(
    docs: DataFrame,
    labels: DataFrame,
    *,
    cut: float = 0.5,
    reject_share: float | None = None,
    max_labelled: int = 20_000,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and return each row's ``doc_id``, ``strength`` and ``score``.

    The ranker is fitted on at most ``max_labelled`` documents; see ``score`` for thresholding. Null and conflicting
    labels are ignored. If either class is missing, all texts get the same score and pass unless every label is 0.
    """
    ranker = fit(
        docs, preferences_from_labels(labels, max_labelled), max_pairs=4 * max_labelled
    )
    return score(docs, ranker, labels if reject_share is None else reject_share, cut)


def preferences_from_labels(
    labels: DataFrame, max_labelled: int, pairs_per_doc: int = 4
) -> DataFrame:
    """Generate ``winner`` (label 1) and ``loser`` (label 0) pairs for each document in a bounded sample."""
    by_label = Window.partitionBy("label")
    indexed = sample_labels(labels, max_labelled).withColumn(
        "seat", F.row_number().over(by_label.orderBy("doc_id"))
    )
    indexed = Workspace.fresh(labels.sparkSession, "preferences").save(indexed)
    class_counts = dict(indexed.groupBy("label").count().collect())
    n_opposite = F.when(F.col("label") == 1, class_counts.get(0, 1)).otherwise(
        class_counts.get(1, 1)
    )
    row_numbers = F.array(
        *(
            F.pmod(F.xxhash64("doc_id", F.lit(salt)), n_opposite) + 1
            for salt in range(pairs_per_doc)
        )
    )
    pair_keys = indexed.withColumn("seat", F.explode(row_numbers)).withColumn(
        "label", 1 - F.col("label")
    )
    pairs = pair_keys.withColumnRenamed("doc_id", "rival").join(
        indexed, ["label", "seat"]
    )
    is_positive = F.col("label") == 1
    return pairs.select(
        F.when(is_positive, F.col("doc_id")).otherwise(F.col("rival")).alias("winner"),
        F.when(is_positive, F.col("rival")).otherwise(F.col("doc_id")).alias("loser"),
    )


def fit(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 80_000,
    penalty: float = 1e-4,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``winner`` and ``loser`` ids.

    Features are computed on the executors. Pairs with a null or unknown id are skipped, and pairs are not
    deduplicated. If there are no valid pairs, all weights are 0.
    """
    id_columns = [F.col(name).cast("long") for name in ("winner", "loser")]
    sampled_pairs = (
        preferences.select(id_columns)
        .dropna()
        .orderBy(F.xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    pairs = Workspace.fresh(docs.sparkSession, "pairs").save(sampled_pairs)
    ids = pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id")).distinct()
    doc_features = join_sample_texts(docs, ids).select(
        "doc_id", map_slices(_feature_lists, "array<double>", F.col("text"))
    )
    table = doc_features.toArrow().sort_by("doc_id")
    doc_ids = table["doc_id"].to_numpy()
    pair_ids = np.column_stack(pairs.toArrow().columns)
    winners, losers = np.searchsorted(
        doc_ids, pair_ids[np.isin(pair_ids, doc_ids).all(axis=1)]
    ).T
    if not len(winners):
        return Ranker(np.zeros(1), np.zeros(1))
    features = from_lists(table[1].combine_chunks())[0].reshape(len(doc_ids), -1)
    # Floor the standard deviation so that a feature that is nearly constant in training cannot dominate at inference.
    stds = np.maximum(features.std(axis=0), 0.05)
    weights = bradley_terry_weights(
        (features[winners] - features[losers]) / stds, penalty
    )
    return Ranker(features.mean(axis=0), weights / stds)


def bradley_terry_weights(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the mean logistic loss of winner-minus-loser features plus a ridge penalty, by Newton's method."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(100):
        error_probs = sigmoid(-(differences @ weights))
        gradient = penalty * weights - error_probs @ differences / n_pairs
        hessian = (
            penalty * np.eye(n_features)
            + (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / n_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return weights


def score(
    docs: DataFrame,
    ranker: Ranker,
    share_or_labels: float | DataFrame,
    cut: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength`` and a ``score`` from 0 to 1 that equals ``cut`` at the threshold.

    If ``share_or_labels`` is a fraction, the threshold is that quantile of all strengths. If it is a labels DataFrame,
    the threshold is the quantile that misclassifies the fewest labelled rows. Rows tied at the quantile all pass.
    """
    strengths = docs.select("doc_id", ranker.strength(whole_text()).alias("strength"))
    scored = Workspace.fresh(docs.sparkSession, "strengths").save(strengths)
    share = (
        fitted_reject_share(scored, share_or_labels)
        if isinstance(share_or_labels, DataFrame)
        else share_or_labels
    )
    log_odds = (
        F.col("strength") - strength_quantile(scored, share) + math.log(cut / (1 - cut))
    )
    return scored.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def strength_quantile(scored: DataFrame, quantile: float) -> float:
    """Return a threshold with at most a ``quantile`` fraction of rows below it, midway between the adjacent buckets."""
    histogram = scored.groupBy(_strength_bucket()).count().toArrow().sort_by("step")
    buckets = histogram["step"].to_numpy()
    cumulative_counts = np.cumsum(histogram["count"])
    if not len(buckets):
        return 0.0
    split_index = np.searchsorted(
        cumulative_counts / cumulative_counts[-1], quantile, side="right"
    )
    padded_buckets = np.concatenate(
        [[buckets[0] - STEPS_PER_UNIT], buckets, [buckets[-1] + STEPS_PER_UNIT]]
    )
    return float(padded_buckets[split_index : split_index + 2].mean() / STEPS_PER_UNIT)


def fitted_reject_share(scored: DataFrame, labels: DataFrame) -> float:
    """Return the rejection rate that misclassifies the fewest labelled rows; ties go to the widest strength margin."""
    aggs = [
        F.count("*"),
        F.count_if(F.col("label") == 1) - F.count_if(F.col("label") == 0),
    ]
    histogram = (
        scored.join(clean_labels(labels), "doc_id", "left")
        .groupBy(_strength_bucket())
        .agg(*aggs)
        .toArrow()
    )
    if not len(histogram):
        return 0.0
    buckets, row_counts, error_deltas = (
        column.to_numpy() for column in histogram.sort_by("step").columns
    )
    errors = np.append(0, np.cumsum(error_deltas))
    margins = np.concatenate([[0], np.diff(buckets), [0]])
    split_index = np.lexsort((-margins, errors))[0] if error_deltas.any() else 0
    return float(row_counts[:split_index].sum() / row_counts.sum())


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, covering length, character classes, word lengths and repetition."""
    words = Words.of(texts)
    counts = words.counts
    text_indices = words.texts
    hashes = words.hashes()
    sizes = words.ends - words.starts

    def word_fraction(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts)) / np.maximum(counts, 1)

    trigram_starts = words.window_starts(3)
    fractions = np.column_stack(
        [
            *_byte_shares(texts),
            *(
                word_fraction(text_indices[mask])
                for mask in (sizes == 1, (sizes > 1) & (sizes < 4), sizes > 20)
            ),
            word_fraction(
                text_indices[1:][
                    (hashes[1:] == hashes[:-1])
                    & (text_indices[1:] == text_indices[:-1])
                ]
            ),
            word_fraction(_repeat_text_indices(text_indices, hashes)),
            word_fraction(
                _repeat_text_indices(
                    text_indices[trigram_starts],
                    rolling_hashes(hashes, 3)[trigram_starts],
                )
            ),
        ]
    )
    short_text_features = [
        sigmoid(6 * (math.log(length) - np.log1p(counts)))
        for length in (4, 8, 16, 32, 64)
    ]
    return np.column_stack(
        [fractions, np.sqrt(fractions), np.log1p(counts), *short_text_features]
    )


def _byte_shares(texts: pa.Array) -> list[np.ndarray]:
    sizes = pc.binary_length(texts).to_numpy()
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    byte_counts = np.bincount(
        256 * parent_indices(sizes) + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    return [
        byte_counts[:, list(byte_class)].sum(axis=1) / np.maximum(sizes, 1)
        for byte_class in _BYTE_CLASSES
    ]


def _repeat_text_indices(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the text index of each hash that duplicates an earlier hash in the same text."""
    keys = np.sort((text_indices << 40) | (hashes >> 24).view(np.int64))
    return np.delete(keys, run_starts(keys)) >> 40


def _feature_lists(texts: pa.Array) -> pa.ListArray:
    features = extract_text_features(texts)
    return to_lists(features.ravel(), np.arange(len(texts) + 1) * features.shape[1])


def _strength_bucket() -> Column:
    clipped = F.least(F.greatest("strength", F.lit(-MAX_STRENGTH)), F.lit(MAX_STRENGTH))
    return F.rint(clipped * STEPS_PER_UNIT).alias("step")
