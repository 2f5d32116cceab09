"""Test substring deduplication against a brute-force sliding-window reference implementation."""

import hashlib
import random

import pytest

from paddock.llm import queries, substrings
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    generate_random_text,
    split_words,
)


def compute_retained_words(texts, window):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words, removed = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = (
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
    return results


def run_substring_deduplication(docs_df, window):
    actual = collect_by_id(
        substrings.remove_repeats(docs_df, window=window),
        "n_words",
        "n_removed",
        "text",
    )
    return {
        doc_id: (n_words, n_removed, split_words(text))
        for doc_id, (n_words, n_removed, text) in actual.items()
    }


def test_edge_case_documents_match_reference(odd_docs, odd_texts):
    assert run_substring_deduplication(odd_docs, 20) == compute_retained_words(
        odd_texts, 20
    )


@pytest.mark.parametrize("window", [1, 13, 19])
def test_small_blocks_and_buckets_with_two_word_vocabulary(spark, monkeypatch, window):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 900)
    monkeypatch.setattr(substrings, "BUCKET_WINDOWS", 100)
    rng = random.Random(window)
    texts = {
        doc_id: generate_random_text(rng, rng.randrange(90), 2)
        for doc_id in rng.sample(range(500), 120)
    }
    docs_df = spark.createDataFrame(
        [(*row, None) for row in texts.items()], DOCUMENT_SCHEMA
    )
    assert run_substring_deduplication(docs_df, window) == compute_retained_words(
        texts, window
    )


def test_preserves_whitespace_and_merges_removed_spans(spark):
    docs_df = spark.createDataFrame(
        [(1, "a b c d", None), (2, "x\ty\n\na b c d  z a b", None)], DOCUMENT_SCHEMA
    )
    text, removed = collect_by_id(
        substrings.remove_repeats(docs_df, window=2), "text", "removed"
    )[2]
    assert (text, [tuple(span) for span in removed]) == ("x\ty\n\nz ", [(2, 6), (7, 9)])


def test_longest_repeats_doubles_window_until_no_duplicates_remain(spark):
    rng = random.Random(2)
    long = generate_random_text(rng, 40)
    short = generate_random_text(rng, 9)
    texts = [long, f"x {long}", short, f"{short} y", generate_random_text(rng, 50)]
    docs_df = spark.createDataFrame(
        [(*row, None) for row in enumerate(texts)], DOCUMENT_SCHEMA
    )
    assert collect_by_id(substrings.longest_repeats(docs_df), "length") == {
        0: 32,
        1: 32,
        2: 8,
        3: 8,
    }


def test_empty_table(no_docs):
    assert run_substring_deduplication(no_docs, 20) == {}


def test_substring_dedup_query_matches_reference(spark, sample_dir):
    texts = collect_by_id(queries.load(spark, sample_dir), "text")
    expected = {
        doc_id: (
            n_words,
            n_removed,
            hashlib.sha256(" ".join(words).encode()).hexdigest(),
        )
        for doc_id, (n_words, n_removed, words) in compute_retained_words(
            texts, 20
        ).items()
    }
    assert (
        collect_by_id(
            queries.substring_dedup(spark, sample_dir),
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected
    )
