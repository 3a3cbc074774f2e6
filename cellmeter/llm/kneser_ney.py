"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), for scoring texts by perplexity.

Texts are tokenized into ASCII-lowercased words, followed by a reserved end token that no word can produce. Start
tokens pad the context of the first words.

Training counts the vocabulary and then the n-grams, from the highest order down, with one shuffle per order. Each
n-gram adds one to its suffix's continuation count and adds its own count to its prefix's context statistics. Every
entry therefore holds both its own count and its statistics as a context, so no join is needed.

The reduce tasks write each shard as sorted hash arrays. Scoring memory-maps these arrays and needs no shuffle.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cellmeter.folders import Folder
from cellmeter.llm.arrays import column_hashes, offsets_of, concat_ranges, to_struct
from cellmeter.llm.corpus import total_text_bytes, whole_text, with_struct_fields
from cellmeter.llm.hash_arrays import HashArrays
from cellmeter.llm.packed_counts import PACKET_SCHEMA, reduce_shards, pack_by_shard
from cellmeter.llm.tasks import (
    chunk_by_size,
    map_slices,
    map_partitions,
    eager_shuffle_cleanup,
)
from cellmeter.llm.words import Words

# This much text contains about half a million tokens, which also bounds the number of n-grams.
SHARD_BYTES = 3 << 20
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_UNKNOWN, _START, _FIRST_WORD = 0, 1, 2
_END_HASH = 0
_SCORES_SCHEMA = "n_tokens long, n_known long, unigram_log10 double, log10_probability double, perplexity double"


@dataclass(frozen=True)
class LanguageModel:
    """The storage location and global metadata of a model.

    Each n-gram entry stores a count: the raw count at the highest order, otherwise the continuation count (distinct
    predecessors). Lower-order entries also store four context statistics: the total count of their successors, and
    the number of successors with a count above 0, 1 and 2. ``root`` holds these statistics for the empty context.
    ``words`` is the vocabulary size and ``tokens`` is the total number of training tokens.
    """

    folder: str
    order: int
    shards: int
    word_shards: int
    shard_bytes: int
    keep_singletons: bool
    words: int = 0
    tokens: int = 0
    root: tuple[int, ...] = ()
    discounts: tuple[tuple[float, ...], ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        model_dir = Folder(spark, folder)
        return cls(
            **{
                **json.loads((model_dir / "model.json").read_text()),
                "folder": model_dir.uri,
            }
        )

    @cached_property
    def vocabulary(self) -> HashArrays:
        """The lookup table of token ids and counts."""
        return HashArrays(
            f"{self.folder}/vocabulary", self.word_shards, width=2, remainder_bits=64
        )

    @cached_property
    def grams(self) -> dict[int, HashArrays]:
        """The n-gram lookup tables, keyed by n-gram length."""
        return {
            length: HashArrays(
                f"{self.folder}/{length}-grams",
                self.word_shards if length == 1 else self.shards,
                width=1 if length == self.order else 5,
            )
            for length in range(1, self.order + 1)
        }

    def probabilities(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the probability of the token at each of ``positions``, conditioned on the preceding tokens.

        Unigrams are interpolated with a uniform distribution over the vocabulary plus a single unknown token.
        """
        probs = np.full(len(positions), 1 / (self.words + 1))
        context = np.array(self.root)[:, None]
        for length, (d1, d2, d3_plus) in enumerate(self.discounts, start=1):
            entries = self.grams[length].lookup(
                column_hashes(_ngrams_ending_at(ids, np.arange(len(ids)), length))
            )
            counts, (total, *n_above) = entries[0, positions], context
            discounted = counts - np.array([0, d1, d2, d3_plus])[np.minimum(counts, 3)]
            backoff_mass = (
                d1 * n_above[0] + (d2 - d1) * n_above[1] + (d3_plus - d2) * n_above[2]
            )
            np.divide(
                discounted + backoff_mass * probs, total, out=probs, where=total > 0
            )
            context = entries[1:].take(positions - 1, axis=1)
        return probs


def train(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    *,
    keep_singletons: bool = True,
    shard_bytes: int = SHARD_BYTES,
) -> LanguageModel:
    """Train a model on all rows, including duplicates, and write it to a new folder shared by the executors.

    The model grows with the corpus, and every scoring node memory-maps all of it. If ``keep_singletons`` is false,
    n-grams of two or more tokens with a count of 1 are fully discounted and pruned; they make up most of the model.
    An empty corpus produces a model that treats every token as unknown, with probability 1.

    One shard is created per ``shard_bytes`` of text, and a worker needs about 100 times that much memory for both
    training and scoring. Every task accesses all shards, so per-shard overhead dominates beyond a few thousand of
    them: set ``shard_bytes`` as high as memory allows. It does not affect the probabilities.
    """
    spark = docs.sparkSession
    model_dir = Folder(docs.sparkSession, folder)
    if order < 1 or model_dir.names():
        raise ValueError("a model needs an order of 1 or more and an empty folder")
    n_shards = total_text_bytes(docs) // shard_bytes + 1
    # Vocabulary size grows sublinearly with corpus size (Heaps' law), with an exponent below this one.
    model = LanguageModel(
        model_dir.uri,
        order,
        n_shards,
        math.ceil(n_shards**0.7 / 2),
        shard_bytes,
        keep_singletons,
    )
    texts = docs.select(whole_text())
    with eager_shuffle_cleanup(spark):
        packets = map_partitions(texts, partial(_count_words, model), PACKET_SCHEMA)
        reduce_shards(
            packets, model.word_shards, 1, 1, partial(_store_words, model)
        ).collect()
        packets = map_partitions(
            texts, partial(_count_highest_order_ngrams, model), PACKET_SCHEMA
        )
        for length, arrays in reversed(model.grams.items()):
            packets = reduce_shards(
                packets,
                arrays.shards,
                length,
                arrays.width,
                partial(_store_ngrams, model, length),
            )
        packets.collect()
    (n_tokens, n_words, *_), *stats = _counts_of_counts(
        spark, [model.vocabulary, *model.grams.values()]
    )
    discounts = [estimate_discounts(*n_above) for _, *n_above in stats]
    if not keep_singletons:
        discounts[1:] = [(1.0, d2, d3_plus) for _, d2, d3_plus in discounts[1:]]
    model = replace(
        model,
        words=n_words,
        tokens=n_tokens,
        root=tuple(stats[0][:4]),
        discounts=tuple(discounts),
    )
    (model_dir / "model.json").write_text(json.dumps(asdict(model)))
    return model


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``log10_probability`` and per-token ``perplexity`` columns to the documents.

    Also adds ``n_tokens`` (1 for a null or empty text), ``n_known`` (the number of in-vocabulary tokens) and
    ``unigram_log10`` (the add-one smoothed unigram log probability, a baseline that ignores word order).
    """
    scores = map_slices(
        partial(_score_texts, model),
        _SCORES_SCHEMA,
        whole_text(),
        size=model.shard_bytes * 2 // 3,
    )
    return with_struct_fields(docs, scores)


def estimate_discounts(*n_above: int) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with a count above 0, 1, 2, 3 and 4."""
    n_exact = -np.diff(n_above)
    if not n_exact.all():
        return FALLBACK_DISCOUNTS
    scale = n_exact[0] / (n_exact[0] + 2 * n_exact[1])
    discounts = tuple(
        float(count - (count + 1) * scale * n_exact[count] / n_exact[count - 1])
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes as a single-row table, and the number of tokens in each text."""
    words = Words.of(pc.ascii_lower(texts))
    return (
        np.insert(words.hashes(), words.offsets[1:], _END_HASH)[None],
        words.counts + 1,
    )


def _pad_with_start_tokens(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend start tokens to each text; return the padded sequence and the positions of the original tokens."""
    offsets = offsets_of(lengths + order - 1)
    sequence = np.full(offsets[-1], _START, np.uint64)
    positions = concat_ranges(offsets[:-1] + order - 1, lengths)
    sequence[positions] = ids
    return sequence, positions


def _ngrams_ending_at(
    sequence: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    return np.stack([sequence[positions - lag] for lag in reversed(range(length))])


def _count_occurrences(
    model: LanguageModel, tables: Iterator[np.ndarray], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for parts in chunk_by_size(
        tables, model.shard_bytes // 3, lambda part: part.shape[1]
    ):
        table = np.pad(np.hstack(parts), ((0, 1), (0, 0)), constant_values=1)
        parts.clear()
        yield pack_by_shard(table, len(table) - 1, n_shards)


def _count_words(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _count_occurrences(
        model, (_tokens(batch[0])[0] for batch in batches), model.word_shards
    )


def _store_words(
    model: LanguageModel, shard: int, hashes: np.ndarray, table: np.ndarray
) -> list[pa.RecordBatch]:
    """Write a vocabulary shard. Ids follow frequency rank, interleaved across shards, so common words get small ids."""
    ranks = np.argsort(np.argsort(~table[1], kind="stable")).astype(np.uint64)
    model.vocabulary.write(
        shard,
        hashes,
        np.stack([_FIRST_WORD + ranks * model.word_shards + shard, table[1]]),
    )
    return []


def _count_highest_order_ngrams(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        tokens, lengths = _tokens(batch[0])
        ids, _ = model.vocabulary.lookup(column_hashes(tokens))
        return _ngrams_ending_at(
            *_pad_with_start_tokens(ids, lengths, model.order), model.order
        )

    return _count_occurrences(
        model, map(extract_ngrams, batches), model.grams[model.order].shards
    )


def _store_ngrams(
    model: LanguageModel, length: int, shard: int, hashes: np.ndarray, table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Write an n-gram shard, then emit continuation counts for the suffixes and context statistics for the prefixes."""
    ngrams, entries = table[:length], table[length:]
    retained = (
        slice(None)
        if model.keep_singletons or length == 1
        else (entries[:2] > 1).any(axis=0)
    )
    model.grams[length].write(shard, hashes[retained], entries[:, retained])
    if length > 1:
        counts = entries[0]
        lower_order = np.zeros(
            (length + 4, 2, len(counts)), np.min_scalar_type(int(table.max(initial=0)))
        )
        suffixes = lower_order[:, 0]
        prefixes = lower_order[:, 1]
        suffixes[: length - 1], suffixes[length - 1] = ngrams[1:], counts > 0
        prefixes[: length - 1], prefixes[length] = ngrams[:-1], counts
        prefixes[length + 1 :] = counts > 0, counts > 1, counts > 2
        yield pack_by_shard(
            lower_order.reshape(length + 4, -1),
            length - 1,
            model.grams[length - 1].shards,
        )


def _counts_of_counts(spark: SparkSession, levels: list[HashArrays]) -> list[list[int]]:
    """For the vocabulary and each order, return the total count and the number of counts above 0, 1, 2, 3 and 4."""
    names = ["total", *(f"above_{count}" for count in range(5))]

    def summarise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for level, arrays in enumerate(levels):
                if shard < arrays.shards:
                    entries, frequencies = arrays.tallies(shard)
                    counts = entries[0 if level else 1]
                    sums = [
                        level,
                        counts @ frequencies,
                        *(frequencies[counts > count].sum() for count in range(5)),
                    ]
                    yield pa.record_batch(
                        [[int(value)] for value in sums], names=["level", *names]
                    )

    schema = ", ".join(f"{name} long" for name in ("level", *names))
    summaries = map_partitions(
        spark.range(max(arrays.shards for arrays in levels)), summarise_shards, schema
    )
    return [
        list(row[1:])
        for row in sorted(summaries.groupBy("level").sum(*names).collect())
    ]


def _score_texts(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    tokens, lengths = _tokens(texts)
    ids, counts = model.vocabulary.lookup(column_hashes(tokens))
    sum_per_text = partial(np.add.reduceat, indices=offsets_of(lengths)[:-1])
    log_probs = sum_per_text(
        np.log10(
            model.probabilities(*_pad_with_start_tokens(ids, lengths, model.order))
        )
    )
    return to_struct(
        n_tokens=lengths,
        n_known=sum_per_text(np.sign(counts)),
        unigram_log10=sum_per_text(
            np.log10((counts + 1) / (model.tokens + model.words + 1))
        ),
        log10_probability=log_probs,
        perplexity=10 ** (-log_probs / lengths),
    )
