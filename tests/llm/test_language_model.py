"""Test the HMM forward-backward algorithm against path enumeration, and document scores against unigram counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from paddock.llm import language_model, queries
from paddock.llm.markov import HiddenMarkov
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    ascii_lowercase,
    split_words,
)

SCORE_COLUMNS = "n_tokens", "n_known", "train_tokens", "base_score"


def compute_unigram_scores(texts, is_training_doc):
    tokens = {
        doc_id: [*split_words(ascii_lowercase(text)), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc_id in filter(is_training_doc, texts) for token in tokens[doc_id]
    )
    total = counts.total()

    def score_tokens(doc_tokens):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        return (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            pytest.approx(score, rel=1e-9),
        )

    return {doc_id: score_tokens(doc_tokens) for doc_id, doc_tokens in tokens.items()}


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(0)
    model = HiddenMarkov(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[1, 3], [2, 0, 0, 3, 1], [0], [3, 3, 2, 1, 0]]
    likelihoods = []
    counts = np.zeros(model.counts_shape)
    for symbols in sequences:
        joint_probs = {
            path: model.initial[path[0]]
            * model.transitions[path[:-1], path[1:]].prod()
            * model.emissions[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(joint_probs.values()))
        for path, prob in joint_probs.items():
            transition_cells = [
                (1 + state, next_state) for state, next_state in pairwise(path)
            ]
            for cell in [
                (0, path[0]),
                *transition_cells,
                *((4 + symbol, state) for symbol, state in zip(symbols, path)),
            ]:
                counts[cell] += prob / likelihoods[-1]
    packed = np.concatenate(sequences), np.array(list(map(len, sequences)))
    assert model.log10_likelihoods(*packed) == pytest.approx(np.log10(likelihoods))
    assert model.expected_counts(*packed) == pytest.approx(counts)


def test_edge_case_documents_with_small_head_vocabulary(
    odd_docs, odd_texts, monkeypatch
):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 64)
    scores_df = language_model.score_documents(
        odd_docs, train=col("doc_id") % 2 == 0, n_states=1, n_passes=1
    )
    assert collect_by_id(scores_df, *SCORE_COLUMNS) == compute_unigram_scores(
        odd_texts, lambda doc_id: doc_id % 2 == 0
    )
    assert collect_by_id(scores_df, "score") == pytest.approx(
        collect_by_id(scores_df, "base_score")
    )


def test_training_with_joined_vocabulary_matches_in_memory_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 0)
    rng = np.random.default_rng(1)
    texts = [
        [f"t{doc_id % 2}w{rank}" for rank in rng.zipf(1.5, 40)] for doc_id in range(60)
    ]
    counts = Counter(word for text in texts[:50] for word in text)
    frequent_words = [word for word, count in counts.items() if count >= 3]
    frequencies = np.array([counts[word] + 1 for word in frequent_words])
    rare_total = counts.total() + len(counts) + 1 - frequencies.sum()
    symbol_by_word = {word: index for index, word in enumerate(frequent_words, 2)}
    symbols = np.array(
        [[*(symbol_by_word.get(word, 1) for word in text), 0] for text in texts]
    )

    initial_model = HiddenMarkov.start(
        np.array([51, rare_total, frequencies.sum()]), 3, 0
    )
    emissions = np.vstack(
        [
            initial_model.emissions[:2],
            np.outer(frequencies / frequencies.sum(), initial_model.emissions[2]),
        ]
    )
    model = HiddenMarkov(initial_model.initial, initial_model.transitions, emissions)
    types_per_symbol = np.array(
        [1, len(counts) - len(frequent_words) + 1, *[1] * len(frequent_words)]
    )
    for _ in range(2):
        model = HiddenMarkov.from_counts(
            model.expected_counts(symbols[:50].ravel(), np.full(50, 41)),
            types_per_symbol,
        )
    expected = model.log10_likelihoods(symbols.ravel(), np.full(60, 41))
    expected += [
        sum(
            np.log10((counts[word] + 1) / rare_total)
            for word in text
            if counts[word] < 3
        )
        for text in texts
    ]

    docs = spark.createDataFrame(
        [(doc_id, " ".join(text), None) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    scores_df = language_model.score_documents(
        docs, train=col("doc_id") < 50, n_states=3, n_passes=2
    )
    assert collect_by_id(scores_df, "score") == pytest.approx(dict(enumerate(expected)))


def test_empty_training_set(odd_docs, odd_texts, no_docs):
    scores_df = language_model.score_documents(odd_docs, train=lit(None), n_passes=1)
    assert collect_by_id(scores_df, *SCORE_COLUMNS) == compute_unigram_scores(
        odd_texts, lambda doc_id: False
    )
    assert all(
        -math.inf < score <= 0 for score in collect_by_id(scores_df, "score").values()
    )
    assert language_model.score_documents(no_docs, n_passes=1).count() == 0


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    scores_df = queries.language_model_scores(spark, sample_dir)
    texts = collect_by_id(queries.load(spark, sample_dir), "text")
    assert collect_by_id(scores_df, *SCORE_COLUMNS) == compute_unigram_scores(
        texts, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2
    )
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.2
    )


def test_passes_shuffle_counts_but_not_texts(spark, odd_docs, monkeypatch):
    plans = []
    tables_before = spark.catalog.listTables()

    def capture_plan(*args, by_block=language_model._by_block):
        result_df = by_block(*args)
        plans.append(result_df._jdf.queryExecution().executedPlan().toString())
        return result_df

    monkeypatch.setattr(language_model, "_by_block", capture_plan)
    language_model.score_documents(odd_docs, n_passes=1)
    assert [plan.count(" Exchange ") for plan in plans] == [1, 1]
    assert spark.catalog.listTables() == tables_before
