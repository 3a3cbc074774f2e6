"""Test the sharded Kneser-Ney model's probabilities against a reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs
from pyspark import SparkFiles

from cellmeter.llm import kneser_ney, shared_files
from cellmeter.llm.hash_arrays import HashArrays
from cellmeter.llm.kneser_ney import FALLBACK_DISCOUNTS, LanguageModel
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    lower_ascii,
    prose,
    collect_tuples,
    split_words,
)

START, END = "start of text", "end of text"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        for length in range(order - 1, 0, -1):
            counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
        self.uniform = 1 / (len(counts[1]) + 1)
        self.kept = {}
        self.total = Counter()
        self.freed = defaultdict(float)
        for ngram_counts in counts.values():
            discounts = self.discounts(Counter(ngram_counts.values()))
            for ngram, count in ngram_counts.items():
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += discounts[min(count, 3) - 1]

    @staticmethod
    def discounts(n):
        if not (n[1] and n[2] and n[3] and n[4]):
            return FALLBACK_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        estimated = (
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        )
        return estimated if min(estimated) > 0 else FALLBACK_DISCOUNTS

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(lower_ascii(text)) + [END]
        return zip(*(tokens[i:] for i in range(self.order)), strict=False)

    def probability(self, ngram):
        if not ngram:
            return self.uniform
        backoff_prob = self.probability(ngram[1:])
        total = self.total[ngram[:-1]]
        return (
            (self.kept.get(ngram, 0) + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize(
    ("order", "shard_bytes", "odd"),
    [(1, 4000, 7), (2, 4000, 7), (3, 400_000, None), (5, 4000, 7)],
)
def test_scores_match_reference_model(spark, tmp_path, order, shard_bytes, odd):
    train_rows = [
        *((doc_id, prose(doc_id % 37, 30 + doc_id % 5)) for doc_id in range(120)),
        *EDGE_CASE_ROWS[:odd],
    ]
    rows = [
        *train_rows[110:],
        (1, prose("unseen")),
        (2, "never seen words"),
        (3, prose(3, 40).title()),
    ]
    kneser_ney.train(
        make_corpus(spark, train_rows), str(tmp_path), order, shard_bytes=shard_bytes
    )
    scored_df = kneser_ney.score(
        make_corpus(spark, rows), LanguageModel.load(spark, str(tmp_path))
    )

    reference = ReferenceKneserNey([text for _, text in train_rows], order)
    lengths, scores, perplexities = zip(
        *collect_tuples(scored_df, "n_tokens", "log10_probability", "perplexity"),
        strict=True,
    )
    assert list(lengths) == [len(split_words(text)) + 1 for _, text in rows]
    assert scores == pytest.approx(
        [reference.score(text) for _, text in rows], rel=1e-9
    )
    assert perplexities == pytest.approx(10 ** (-np.array(scores) / lengths))
    assert_extra_columns_preserved(scored_df)


def test_probabilities_sum_to_one_with_and_without_singletons(spark, tmp_path):
    docs = make_corpus(spark, [(doc_id, prose(doc_id)) for doc_id in range(80)])
    entry_counts = []
    for keep_singletons in (True, False):
        model = kneser_ney.train(
            docs, str(tmp_path / str(keep_singletons)), keep_singletons=keep_singletons
        )
        next_ids = [0, *range(2, model.words + 2)]
        for context in [(1, 1), (2, 2), (2, 3), (700, 2), (0, 0)]:
            ids = np.array(
                [(*context, next_id) for next_id in next_ids], np.uint64
            ).ravel()
            assert model.probabilities(
                ids, np.arange(2, len(ids), 3)
            ).sum() == pytest.approx(1)
        entry_counts.append(model.grams[3].tallies(0)[1].sum())
    assert entry_counts[1] < entry_counts[0] / 10


def test_handles_empty_corpus_and_rejects_non_empty_model_directory(spark, tmp_path):
    model = kneser_ney.train(make_corpus(spark, []), str(tmp_path))
    scored_df = kneser_ney.score(make_corpus(spark, [(1, "a b")]), model)
    assert collect_tuples(
        scored_df, "n_tokens", "n_known", "unigram_log10", "log10_probability"
    ) == [(3, 0, 0, 0)]
    assert kneser_ney.score(make_corpus(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="empty folder"):
        kneser_ney.train(make_corpus(spark, []), str(tmp_path))


def test_lookup_searches_full_buckets_in_local_copy_of_remote_shard(
    tmp_path, monkeypatch
):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    resolve = shared_files._resolve
    monkeypatch.setattr(
        shared_files,
        "_resolve",
        lambda path: (remote_fs, path[7:]) if "://" in path else resolve(path),
    )
    monkeypatch.setattr(
        SparkFiles, "getRootDirectory", lambda: str(tmp_path / "copies")
    )
    hashes = np.sort(np.random.default_rng(0).integers(0, 2**64, 400_000, np.uint64))
    counts = np.stack([np.arange(400_000) % 1000, np.full(400_000, 2**40)]) * (
        np.arange(400_000) % 2
    )
    arrays = HashArrays("away://model", shards=1, width=2)
    arrays.write(0, hashes[1::2], counts[:, 1::2])
    assert np.array_equal(arrays.lookup(hashes[::-1]), counts[:, ::-1])
    assert len(list((tmp_path / "copies").iterdir())) == 1
