"""Test that quoted and paraphrased benchmark items are detected with recall close to a brute-force search."""

import random
from functools import cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellmeter.llm import decontamination, latent_space
from cellmeter.llm.decontamination import (
    Ceilings,
    SearchConfig,
    WeightedTerms,
    verify_leak,
)
from cellmeter.llm.svd import right_singular_vectors
from cellmeter.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    prose,
    collect_tuples,
)

SMALL_MODEL_PARAMS = {"term_columns": 1 << 13, "rank": 64}


def make_benchmark(spark, items):
    return spark.createDataFrame(
        items, "item_id long, text string, answer string"
    ).coalesce(1)


def replace_every_nth_word(text, n):
    return " ".join(
        f"other{i}" if i % n == 1 else word for i, word in enumerate(text.split())
    )


def test_randomized_svd_finds_top_singular_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(300, 5)) @ rng.normal(size=(5, 60))
        + rng.normal(size=(300, 60)) / 10
    )
    matrix[abs(matrix) < 0.5] = 0
    rows = [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in matrix]
    sparse_df = spark.createDataFrame(
        rows, "columns array<int>, values array<float>"
    ).coalesce(3)
    actual = right_singular_vectors(sparse_df, 60, 5)
    assert abs(np.linalg.svd(matrix).Vh[:5] @ actual) == pytest.approx(
        np.eye(5), abs=1e-3
    )


def test_weighted_lcs_matches_recursive_reference():
    rng = np.random.default_rng(0)
    for _ in range(30):
        item = WeightedTerms(rng.integers(0, 6, 9), rng.dirichlet(np.ones(9)), 1)
        doc_hashes = rng.integers(0, 8, 12)
        assert item.share_in_order(doc_hashes) == pytest.approx(
            recursive_reference(item, doc_hashes)
        )
        assert (
            item.share_in_order(doc_hashes)
            <= item.share_among(set(doc_hashes.tolist())) + 1e-9
        )


def recursive_reference(item, doc_hashes):
    @cache
    def lcs(i, j):
        if i == len(item.hashes) or j == len(doc_hashes):
            return 0
        return max(
            lcs(i + 1, j),
            lcs(i, j + 1),
            lcs(i + 1, j + 1) + item.shares[i] * (item.hashes[i] == doc_hashes[j]),
        )

    return lcs(0, 0)


def test_flags_quotes_paraphrases_and_answers_with_edge_cases_and_multiple_blocks(
    spark,
):
    question = " ".join(f"clue{i}" for i in range(40))
    long_item = prose("long item", 300)
    partial_question = " ".join(question.split()[:21])
    items = [
        (1, question, "Forty-two"),
        (2, long_item, None),
        (2, long_item, None),
        (None, prose("unnamed", 20), ""),
    ]
    items += [(3, None, None), (4, "", "x"), (5, prose(0, 3), None)]
    injected = {
        1: question.upper().replace(" ", ",\n"),
        2: replace_every_nth_word(question, 4),
        3: f"{partial_question} so it is forty two",
        4: partial_question,
        5: " ".join(reversed(question.split())),
        6: " ".join(long_item.split()[100:200]) + " " + question,
        7: prose("unnamed", 20),
    }
    rows = [
        (doc_id, f"{prose(doc_id)} {injected.get(doc_id, '')} {prose(doc_id + 100)}")
        for doc_id in range(60)
    ]
    rows += [*EDGE_CASE_ROWS, (60, prose(60, 100_000) + " " + question)]
    config = SearchConfig(**SMALL_MODEL_PARAMS, block_bytes=3000)
    flagged_df = decontamination.flag_contaminated(
        make_corpus(spark, rows), make_benchmark(spark, items), config
    )
    actual = collect_tuples(flagged_df, "doc_id", "contaminated", "item_ids")
    assert len(actual) == len(rows)
    assert {doc_id: ids for doc_id, contaminated, ids in actual if contaminated} == {
        1: [1],
        2: [1],
        3: [1],
        6: [1, 2],
        7: [],
        60: [1],
    }


def test_recall_against_brute_force_with_more_items_than_dimensions(spark):
    rng = random.Random(0)
    config = SearchConfig(fit_passages=1000)
    items = [
        (item_id, prose(f"item {item_id}", rng.randrange(12, 60)), "")
        for item_id in range(400)
    ]
    quotes = [
        replace_every_nth_word(text, rng.choice([4, 6, 99]))
        for _, text, _ in items[:150]
    ]
    rows = [
        (i, f"{prose(i, rng.randrange(50))} {quote} {prose(i + 500, 30)}")
        for i, quote in enumerate(quotes)
    ]
    clean_rows = [(i, prose(i, 300)) for i in range(1000, 1300)]
    docs = make_corpus(spark, rows + clean_rows)
    benchmark = make_benchmark(spark, items)
    actual = set(
        collect_tuples(
            decontamination.find_leaks(docs, benchmark, config), "row_id", "item_id"
        )
    )

    space = latent_space.fit(docs, benchmark, config.term_columns, 1, 0)
    probes = list(decontamination.build_probes(benchmark.toArrow(), space, config))
    terms = {doc_id: Words.terms_of(pa.array([text])).hashes() for doc_id, text in rows}
    expected = {
        (doc_id, probe.item_id)
        for doc_id in terms
        for probe in probes
        if verify_leak(probe, terms[doc_id], config)
    }
    assert (
        len(expected) >= 145
        and actual <= expected
        and len(actual) >= 0.95 * len(expected)
    )


def test_drop_contaminated_distinguishes_rows_with_duplicate_ids(spark):
    item = prose("item", 30)
    docs = make_corpus(
        spark,
        [(1, item), (1, item), (1, prose(1)), (None, item), (None, None), (None, None)],
    )
    benchmark = make_benchmark(spark, [(1, item, None)]).drop("answer")
    clean_df = decontamination.drop_contaminated(
        docs, benchmark, SearchConfig(**SMALL_MODEL_PARAMS)
    )
    assert sorted(collect_tuples(clean_df, "doc_id", "text"), key=repr) == [
        (1, prose(1)),
        (None, None),
        (None, None),
    ]
    assert_extra_columns_preserved(clean_df)


@pytest.mark.parametrize("rows", [[], [(1, prose(1))]])
def test_handles_empty_benchmark_and_empty_corpus(spark, rows):
    clean_df = decontamination.drop_contaminated(
        make_corpus(spark, rows),
        make_benchmark(spark, []),
        SearchConfig(**SMALL_MODEL_PARAMS),
    )
    assert collect_tuples(clean_df, "doc_id", "text") == rows


def test_latent_space_captures_rare_passages_in_large_corpus(spark):
    config = SearchConfig(term_columns=1 << 10, rank=12)
    item = prose("item", 20)
    text_counts = {prose("common", 40): 40_000} | {
        prose(f"rare {i}", 25): 1 + i % 2 for i in range(8)
    }
    texts = pa.array(
        [text for text, count in text_counts.items() for _ in range(count)]
    )
    docs = spark.createDataFrame(pa.table({"text": texts}))
    benchmark = make_benchmark(spark, [(1, item, None)])
    space = latent_space.fit(
        docs, benchmark, config.term_columns, config.rank, config.fit_passages
    )

    components = space.term_vectors[1:] / space.idf[1:, None]
    assert (
        np.linalg.norm(
            normalized_vectors([*list(text_counts)[1:], item], space)[:, 1:]
            @ components,
            axis=1,
        ).min()
        > 0.95
    )


def test_latent_space_matches_dense_svd(spark):
    texts = [
        prose(0, 3000),
        "echo " * 3000,
        "",
        "one",
        *(prose(i, 10 + i) for i in range(60)),
    ]
    docs = make_corpus(spark, list(enumerate(texts)))
    item = prose("item", 50)
    space = latent_space.fit(
        docs, make_benchmark(spark, [(1, item, None)]), 20, 4, None
    )
    doc_vectors = normalized_vectors(texts, space)
    item_vectors = normalized_vectors([item], space)
    expected = np.linalg.svd(
        np.vstack(
            [doc_vectors, item_vectors * np.sqrt(len(doc_vectors) / len(item_vectors))]
        )
    ).Vh[:4, 1:]
    assert abs(
        expected @ (space.term_vectors[1:] / space.idf[1:, None])
    ) == pytest.approx(np.eye(4), abs=1e-3)


def normalized_vectors(texts, space):
    terms = Words.terms_of(pa.array(texts))
    passages = latent_space.Passages.of(terms.hashes(), terms.counts, len(space.idf))
    counts = [
        np.bincount(passages.strips[i : i + 2].ravel(), minlength=len(space.idf))
        for i in passages.firsts
    ]
    tfidf = np.array(counts) * space.idf
    return tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)


def test_drop_contaminated_fits_on_all_passages_of_large_corpus(spark, monkeypatch):
    item, passage_counts = prose("item", 30), []

    def svd_spy(df, *args, **kwargs):
        passage_counts.append(df.groupBy().sum("passages").first()[0])
        return right_singular_vectors(df, *args, **kwargs)

    monkeypatch.setattr(latent_space, "right_singular_vectors", svd_spy)
    texts = [item, *(f"note {i}" for i in range(60_000))]
    docs = spark.createDataFrame(pa.table({"doc_id": range(len(texts)), "text": texts}))
    clean_df = decontamination.drop_contaminated(
        docs,
        make_benchmark(spark, [(1, item, None)]),
        SearchConfig(**SMALL_MODEL_PARAMS),
    )
    assert passage_counts == [len(texts) + 1]
    assert collect_tuples(clean_df.selectExpr("min(doc_id)", "count(*)")) == [
        (1, 60_000)
    ]


def test_fit_reads_each_text_once_and_computes_idf_over_all_strips(spark):
    texts = [*(prose(i, 20 * i) for i in range(30)), "echo " * 99]
    read_count = spark.sparkContext.accumulator(0)

    def count_read(text):
        read_count.add(1)
        return text

    docs = make_corpus(spark, list(enumerate(texts))).select(
        F.udf(count_read, "string")("text").alias("text")
    )
    space = latent_space.fit(
        docs, make_benchmark(spark, [(1, prose("item"), None)]), 500, 4
    )
    assert read_count.value == len(texts)
    strips = make_passages(texts, 500).strips
    doc_freq = np.array(
        [(strips == column).any(axis=1).sum() for column in range(1, 500)]
    )
    assert space.idf[1:] == pytest.approx(np.log((len(strips) + 2) / (doc_freq + 1)))


def make_passages(texts, num_features):
    terms = Words.terms_of(pa.array(texts))
    return latent_space.Passages.of(terms.hashes(), terms.counts, num_features)


def test_frequent_single_word_passage_does_not_dominate_latent_space(spark):
    rare_texts = [prose(f"rare {i}", 25) for i in range(6)]
    docs = spark.createDataFrame(
        pa.table({"text": ["note"] * 9000 + rare_texts})
    ).coalesce(1)
    space = latent_space.fit(
        docs, make_benchmark(spark, [(1, prose("item", 20), None)]), 1 << 10, 12
    )
    components = space.term_vectors[1:] / space.idf[1:, None]
    assert (
        np.linalg.norm(
            normalized_vectors(rare_texts, space)[:, 1:] @ components, axis=1
        ).min()
        > 0.95
    )


@pytest.mark.parametrize("items", [1, 17, 300])
def test_upper_bounds_hold_for_every_projection(items):
    rng = np.random.default_rng(0)
    space = SimpleNamespace(term_vectors=rng.standard_normal((500, 24), np.float32))
    probes = rng.standard_normal((items, 24), np.float32) * 9
    passages = make_passages([prose(0, 9000), "", "one", "echo " * 99], 500)
    strip_vectors = space.term_vectors[passages.strips].sum(axis=1)
    projections = (
        (strip_vectors[passages.firsts] + strip_vectors[passages.firsts + 1])
        @ probes.T
        / (probes**2).sum(axis=1)
    )
    slack = Ceilings.of(space, probes).above(passages) - projections.max(axis=1)
    assert slack.min() >= 0 and (items > 128 or slack.max() < 0.01)
