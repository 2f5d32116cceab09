"""Test source mixing against iterative budget reallocation in exact fractions, and its knapsack against brute force."""

from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.llm import queries
from paddock.llm.mixing import fit_budget, mix_sources
from tests.llm.corpora import DOCUMENT_SCHEMA, collect_by_id, split_words


def compute_expected_targets(sizes, weights, budget_ratio=1):
    capped_sources = set()
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - 3 * sum(
            sizes[source] for source in capped_sources
        )
        remaining_weight = sum(
            weights[source] for source in sizes.keys() - capped_sources
        )
        targets = {
            source: Fraction(remaining_budget * weights[source], remaining_weight)
            for source in sizes
        }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        if not (
            over_cap := {
                source for source, size in sizes.items() if targets[source] > 3 * size
            }
        ):
            return targets
        capped_sources |= over_cap


def check_mix(rows, documents, weights=None):
    """Validate sizes, targets and epochs, and return each source's absolute deviation from its target."""
    sizes = Counter()
    for _, text, source in documents:
        sizes[source] += len(split_words(text))
    weights = weights or dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    expected = compute_expected_targets(sizes, weights)
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(documents)
    residuals = dict(expected)
    for doc_id, text, source in documents:
        row = rows_by_id[doc_id]
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert row.target == pytest.approx(float(expected[source]), rel=1e-12)
        assert (
            0 <= row.copies <= 3
            and abs(row.copies - row.target / max(sizes[source], 1)) < 1
        )
        residuals[source] -= row.size * row.copies
    return {source: abs(residual) for source, residual in residuals.items()}


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=4), st.data())
def test_knapsack_matches_brute_force_optimum(counts_by_length, data):
    lengths = np.array(list(counts_by_length), np.int64)
    counts = np.array(list(counts_by_length.values()), np.int64)
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    selected_counts = fit_budget(lengths, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    candidates = product(*(range(count + 1) for count in counts))
    assert abs(lengths @ selected_counts - budget) == min(
        abs(lengths @ candidate - budget) for candidate in candidates
    )


@settings(deadline=None, max_examples=20)
@given(st.integers(10**12, 10**13))
def test_large_budget_is_filled_exactly_and_evenly_across_lengths(budget):
    lengths = np.arange(3, 2000)
    counts = np.full(1997, 10**7)
    selected_counts = fit_budget(lengths, counts, budget)
    assert (
        lengths @ selected_counts == budget
        and selected_counts.max() < 1.02 * selected_counts.min()
    )


def test_edge_case_documents_mix_deterministically(odd_docs, odd_rows):
    rows = mix_sources(odd_docs, [5, 2, 1]).collect()
    check_mix(rows, odd_rows)
    assert sorted(mix_sources(odd_docs.repartition(5), [5, 2, 1]).collect()) == sorted(
        rows
    )


def test_mix_is_independent_of_shuffle_partitioning(spark, sample_dir):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    first, second = (
        collect_by_id(queries.source_mix(session, sample_dir), "copies")
        for session in (spark, other_session)
    )
    assert first == second


def test_named_weights_and_seeded_tie_breaking(spark):
    documents = [
        (doc_id, "a b", ["x", "y", None][doc_id % 3]) for doc_id in range(30_000)
    ] + [(-1, None, "blank")]
    docs = spark.createDataFrame(documents, DOCUMENT_SCHEMA)
    first_df, second_df = (
        mix_sources(docs, {"x": 1, None: 3}, seed=seed) for seed in (0, 1)
    )
    assert not any(
        check_mix(
            first_df.collect(), documents, {"x": 1, None: 3, "y": 0, "blank": 0}
        ).values()
    )
    assert collect_by_id(first_df, "copies") != collect_by_id(second_df, "copies")


def test_empty_table(no_docs):
    assert mix_sources(no_docs, [1]).count() == 0


def test_query_minimises_deviation_from_each_target(spark, sample_dir):
    documents = (
        queries.load(spark, sample_dir).select("doc_id", "text", "source").collect()
    )
    rows = queries.source_mix(spark, sample_dir).collect()
    for source, deviation in check_mix(rows, documents).items():
        source_rows, subset_sums = [row for row in rows if row.source == source], {0}
        for row in source_rows:
            subset_sums |= {total + row.size for total in subset_sums}
        budget = round(source_rows[0].target) % source_rows[0].source_size
        assert deviation <= min(abs(total - budget) for total in subset_sums) + 0.5
