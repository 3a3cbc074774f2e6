"""A convolutional text classifier in NumPy with hashed word embeddings, multiple filter widths and max pooling.

A word's embedding is the sum of two hash bucket embeddings, one for the word and one for its stem, so
out-of-vocabulary forms stay close to other words with the same stem.

Max pooling lets a few predictive words determine the score for a text of any length. A single hash collision could
do the same, so there are 2**31 buckets, and embeddings are stored only for buckets seen in training.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellmeter.llm.arrays import (
    from_lists,
    offsets_of,
    concat_ranges,
    rolling_hashes,
    run_starts,
    sigmoid,
    to_lists,
)
from cellmeter.llm.words import Words

STEM_BYTES = 6
# Rare-word embeddings are initialised near zero and updated slowly to avoid overfitting to label noise.
TEXTS_FOR_HALF_FREEDOM = 100
_PART_TEXTS = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters."""

    dimensions: int = 8
    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 4
    max_embeddings: int = 1 << 17
    epochs: int = 2
    min_steps: int = 4000
    learning_rate: float = 0.05
    seed: int = 0


def word_buckets(texts: pa.Array) -> pa.ListArray:
    """Hash each text into two buckets per word, one for the word and one for its stem, ignoring case and punctuation."""
    terms = Words.terms_of(texts)
    stems = replace(terms, ends=np.minimum(terms.ends, terms.starts + STEM_BYTES))
    buckets = np.column_stack([terms.hashes() >> 33, stems.hashes() << 31 >> 33])
    return to_lists(buckets.astype(np.int32).ravel(), 2 * terms.offsets)


@dataclass
class TextCnn:
    """A convolutional neural network for binary text classification.

    Row ``i + 1`` of ``embeddings`` corresponds to ``buckets[i]``; row 0 is a zero vector for unknown words and padding.
    ``filters[k]`` holds the weights for the k-th word of a window, and is zero for filters too narrow to reach it.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the predicted probability of label 1 for each text."""
        token_ids, offsets = self._padded_rows(word_buckets(texts))
        feature_maps = np.zeros((len(token_ids), len(self.output)), np.float32)
        for pos, table in enumerate(self._responses):
            for ids in token_ids[pos:].T:
                feature_maps[: len(ids)] += table.take(ids, axis=0)
        # Mask windows that start in a text's padding and would extend into the next text.
        ends = offsets[1:] - len(self.filters) + 1
        feature_maps[concat_ranges(ends, offsets[1:] - ends)] = 0
        pooled = np.maximum(
            np.maximum.reduceat(feature_maps, offsets[:-1]) + self.filter_biases, 0
        )
        return pa.array(
            sigmoid(
                (pooled * self.output).sum(axis=1, dtype=np.float64) + self.output_bias
            )
        )

    @classmethod
    def fit(
        cls, batches: Sequence[pa.ListArray], labels: np.ndarray, config: TrainingConfig
    ) -> "TextCnn":
        """Train on batches of ``word_buckets``, minimising logistic loss with stochastic gradient descent."""
        examples = [
            buckets
            for batch in batches
            for buckets in np.split(*from_lists(batch))[1:-1]
        ]
        unique_indices = _deduplicate_examples(examples, labels)
        rng = np.random.default_rng(config.seed)
        widths = np.repeat(config.widths, config.filters_per_width)
        filter_mask = (np.arange(widths.max())[:, None] < widths)[:, None, :]
        examples_by_class = (
            [examples[i] for i in unique_indices if labels[i] == label]
            for label in (0, 1)
        )
        buckets, doc_freqs, association_scores = _word_evidence(
            *examples_by_class, config.max_embeddings
        )
        embedding_scales = np.append(
            0, doc_freqs / (doc_freqs + TEXTS_FOR_HALF_FREEDOM)
        )[:, None]
        # Max pooling backpropagates to one window only, so with random initialisation predictive words would rarely
        # be updated. Initialise the first dimension to each word's label association and align the filters with it.
        embeddings = (
            rng.normal(0, 0.3, (len(buckets) + 1, config.dimensions)) * embedding_scales
        )
        embeddings[1:, 0] = association_scores
        filters = rng.normal(0, 0.1, (widths.max(), config.dimensions, len(widths)))
        filters[:, 0] += 1 / widths
        prior_odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
        model = cls(
            buckets,
            embeddings,
            filters * filter_mask,
            np.zeros(len(widths)),
            np.full(len(widths), 0.3),
            np.log(prior_odds),
        )
        chunks = (
            batch.slice(start, _PART_TEXTS)
            for batch in batches
            for start in range(0, len(batch), _PART_TEXTS)
        )
        padded_examples = [
            token_ids
            for chunk in chunks
            for token_ids in np.split(*model._padded_rows(chunk))[1:-1]
        ]
        epochs = max(config.epochs, config.min_steps // max(len(unique_indices), 1))
        order = np.concatenate([rng.permutation(unique_indices) for _ in range(epochs)])
        for i, learning_rate in zip(
            order, np.linspace(config.learning_rate, 0, len(order)), strict=True
        ):
            model._descend(
                padded_examples[i],
                labels[i],
                learning_rate,
                filter_mask,
                embedding_scales,
            )
        return model

    def _descend(
        self,
        token_ids: np.ndarray,
        label: int,
        learning_rate: float,
        filter_mask: np.ndarray,
        embedding_scales: np.ndarray,
    ) -> None:
        """Run one SGD step on a single padded example."""
        max_width = len(self.filters)
        vectors = sum(self.embeddings.take(ids, axis=0) for ids in token_ids.T)
        num_windows = len(token_ids) - max_width + 1
        feature_maps = sum(
            self.filters[pos].T @ vectors[pos : pos + num_windows].T
            for pos in range(max_width)
        )
        pooled = np.maximum(feature_maps.max(axis=1) + self.filter_biases, 0)
        step = learning_rate * (
            sigmoid(pooled @ self.output + self.output_bias) - label
        )

        filter_steps = step * self.output * (pooled > 0)
        argmax_positions = feature_maps.argmax(axis=1) + np.arange(max_width)[:, None]
        embedding_steps = (self.filters * filter_steps).mT[
            :, :, None
        ] * embedding_scales[token_ids[argmax_positions]]
        np.subtract.at(self.embeddings, token_ids[argmax_positions], embedding_steps)
        self.filters -= vectors[argmax_positions].mT * filter_steps * filter_mask
        self.filter_biases -= filter_steps
        self.output -= step * pooled
        self.output_bias -= step

    def _padded_rows(self, sequences: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's two embedding indices and the text offsets, with one window of padding after each text."""
        lengths = sequences.value_lengths().to_numpy() // 2
        offsets = offsets_of(lengths + len(self.filters))
        token_ids = np.zeros((offsets[-1], 2), np.int32)
        bucket_indices = pc.index_in(sequences.flatten(), pa.array(self.buckets))
        token_ids[concat_ranges(offsets[:-1], lengths)] = (
            bucket_indices.fill_null(-1).to_numpy().reshape(-1, 2) + 1
        )
        return token_ids, offsets

    @cached_property
    def _responses(self) -> np.ndarray:
        """Precomputed filter responses by window position and bucket, which reduce convolution to table lookups."""
        return (self.embeddings @ self.filters).astype(np.float32)


def _deduplicate_examples(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the index of one example per group with the same label and the same minimum and maximum trigram hashes.

    Duplicates of a single toxic text would otherwise inflate the evidence for each of its rare words.
    """
    trigram_hashes = (
        rolling_hashes(buckets[::2].astype(np.uint64), 3) for buckets in examples
    )
    signatures = np.array(
        [
            hashes.min() ^ (hashes.max() >> 1) if len(hashes) else 0
            for hashes in trigram_hashes
        ],
        np.uint64,
    )
    # Select by content, since the input order may vary between runs.
    order = np.argsort([buckets.sum() for buckets in examples])
    return order[
        np.unique(
            (signatures << 1 | labels.astype(np.uint64))[order], return_index=True
        )[1]
    ]


def _word_evidence(
    negatives: list[np.ndarray], positives: list[np.ndarray], max_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the most frequent buckets, their document frequencies (at least 2) and their association with label 1."""
    all_buckets = _distinct_buckets_per_text(negatives + positives)
    positive_buckets = _distinct_buckets_per_text(positives)
    starts = run_starts(all_buckets)
    doc_freqs = np.diff(starts, append=len(all_buckets))
    top_indices = np.argsort(-doc_freqs, kind="stable")[
        : min(max_buckets, np.count_nonzero(doc_freqs > 1))
    ]
    buckets = all_buckets[starts[top_indices]]
    doc_freqs = doc_freqs[top_indices]
    positive_counts = np.searchsorted(
        positive_buckets, buckets, side="right"
    ) - np.searchsorted(positive_buckets, buckets)
    # Lower bound of the Wilson score interval with z = 2.
    lower_bounds = (
        positive_counts
        + 2
        - 2 * np.sqrt(positive_counts * (1 - positive_counts / doc_freqs) + 1)
    ) / (doc_freqs + 4)
    base_rate = len(positive_buckets) / (len(all_buckets) + 1)
    return buckets, doc_freqs, np.maximum(lower_bounds - base_rate, 0) / (1 - base_rate)


def _distinct_buckets_per_text(examples: list[np.ndarray]) -> np.ndarray:
    """Return all buckets in sorted order, with one entry for each text that contains the bucket."""
    distinct_buckets = (
        buckets[run_starts(buckets)] for buckets in map(np.sort, examples)
    )
    return np.sort(np.concatenate([np.empty(0, np.int32), *distinct_buckets]))
