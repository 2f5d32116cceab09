"""Test tokenization, sequence packing and the token store against tokenizing each full document directly."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paddock.llm import packing, queries, token_store
from paddock.llm.grammar import Grammar
from tests.llm.corpora import DOCUMENT_SCHEMA, collect_by_id


def encode_documents(texts, end_id, path=None):
    tokenizer = Tokenizer.from_file(path or queries.get_word_tokenizer_path())
    return {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        for doc_id, text in sorted(texts.items())
    }


def stream(ids):
    starts = accumulate(map(len, ids.values()), initial=0)
    return {
        doc_id: (start, len(tokens), tokens.tobytes())
        for (doc_id, tokens), start in zip(ids.items(), starts)
    }


def split_into_chunks(ids, capacity):
    return [
        (
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            ids[start : start + capacity].tobytes(),
        )
        for start in range(0, len(ids), capacity)
    ]


def group_chunks_by_sequence(rows, capacity):
    """Group chunks by sequence ID, asserting that they are contiguous from offset 0 and fit within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(chunk.length for chunk in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_on_special_characters(spark, name):
    # Randomly generated synthetic text.
    rng = random.Random(5)
    parts = [
        *"aAsSéÉßÿ÷×İΣ中1²'.,!<|> \n\t\xa0\u0301\u2003\x1c\x85",
        "'ll",
        "the",
        "<|endoftext|>",
        " ",
        " ",
    ]
    texts = {
        doc_id: "".join(rng.choices(parts, k=rng.randrange(60)))
        for doc_id in range(2000)
    }
    docs_df = spark.createDataFrame(
        [(*row, None) for row in texts.items()], DOCUMENT_SCHEMA
    ).coalesce(2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    expected = {
        doc_id: ids.tobytes()
        for doc_id, ids in encode_documents(texts, 7, path).items()
    }
    assert (
        collect_by_id(packing.tokenize_and_split(docs_df, path, end_id=7), "ids")
        == expected
    )


@given(st.lists(st.integers(1, 16), max_size=60))
def test_places_each_item_in_best_fit_bin(lengths):
    bins, loads = packing.OpenBins(16), Counter()
    for length in lengths:
        bin_id, offset = bins.place(length)
        assert (
            offset
            == loads[bin_id]
            == max((load for load in loads.values() if load + length <= 16), default=0)
        )
        loads[bin_id] += length


def test_packing_edge_case_documents_preserves_tokens_and_duplicates(
    odd_docs, odd_rows, repeated_rows, odd_texts, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_PIECES", 100)
    packed_df = packing.pack_documents(
        odd_docs, queries.get_word_tokenizer_path(), capacity=512
    )
    rows = packed_df.collect()
    ids = encode_documents(odd_texts, 0)
    expected = [
        (row[0], *chunk)
        for row in odd_rows + repeated_rows
        for chunk in split_into_chunks(ids[row[0]], 512)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    joined = {
        i: b"".join(row.ids for row in chunks)
        for i, chunks in group_chunks_by_sequence(rows, 512).items()
    }
    assert collect_by_id(packing.assemble_sequences(packed_df), "ids") == joined


def test_packing_query_padding_overhead_is_within_one_percent(spark, sample_dir):
    rows = queries.sequence_packing(spark, sample_dir).collect()
    ids = encode_documents(collect_by_id(queries.load(spark, sample_dir), "text"), 0)
    expected = [
        (doc_id, *chunk[:3], zlib.crc32(chunk[3]))
        for doc_id in ids
        for chunk in split_into_chunks(ids[doc_id], 2048)
    ]
    assert sorted(row[:5] for row in rows) == expected
    assert (
        len(group_chunks_by_sequence(rows, 2048))
        <= 1.01 * sum(row.length for row in rows) / 2048
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 3, 70_000]), min_size=1, max_size=80),
    st.integers(1, 12),
    st.data(),
)
def test_deserialized_grammar_decodes_any_range(pattern, n_repeats, data):
    ids = np.array(pattern * n_repeats, "<u4")
    payload = token_store.serialize_shard(
        np.array([1]), np.array([len(ids)]), Grammar.compress(ids)
    )
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start, len(ids)))
    grammar = token_store.deserialize_shard(payload)[2]
    assert grammar.decode(start, end).tolist() == ids[start:end].tolist()
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("n_terminals", [500, 70_000])
def test_nested_rules_compress_repeated_sequences(n_terminals):
    ids = np.tile(np.random.default_rng(6).permutation(n_terminals).astype("<u4"), 12)
    grammar = Grammar.compress(ids)
    assert len(grammar.symbols) < len(ids) / 10
    assert np.array_equal(grammar.decode(0, len(ids)), ids)


@pytest.mark.parametrize(
    ("n_terminals", "n_passage", "n_between"),
    [(20_000, 1000, 40_000), (45_000, 40_000, 20_000)],
    ids=["a small share of the shard", "more symbols than two bytes hold"],
)
@pytest.mark.parametrize("arrange", [np.asarray, np.sort])
def test_compresses_repeated_passage_until_no_frequent_pairs_remain(
    n_terminals, n_passage, n_between, arrange
):
    rng = np.random.default_rng(7)
    passage = arrange(rng.permutation(n_terminals)[:n_passage])
    ids = np.concatenate(
        [
            part
            for _ in range(5)
            for part in (passage, rng.integers(n_terminals, size=n_between))
        ]
    )
    payload = token_store.serialize_shard(
        np.array([1]), np.array([len(ids)]), Grammar.compress(ids)
    )
    grammar = token_store.deserialize_shard(payload)[2]
    assert max(Counter(pairwise(grammar.symbols.tolist())).values()) < 5
    assert np.array_equal(grammar.decode(0, len(ids)), ids)


def test_rejects_truncated_payload():
    payload = token_store.serialize_shard(
        np.array([1]), np.array([3]), Grammar.compress(np.array([1, 2, 3]))
    )
    with pytest.raises(ValueError, match="whole shard"):
        token_store.deserialize_shard(payload[:-1])


def test_edge_case_documents_round_trip_with_random_access(
    spark, odd_docs, odd_texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 2000)
    path = str(tmp_path / "store")
    expected = stream(encode_documents(odd_texts, 2))
    token_store.write_tokens(
        odd_docs, path, queries.get_word_tokenizer_path(), end_id=2
    )
    assert (
        collect_by_id(token_store.read_tokens(spark, path), "start", "n_tokens", "ids")
        == expected
    )
    subset = {doc_id: expected[doc_id] for doc_id in list(expected)[5::20]}
    assert (
        collect_by_id(
            token_store.read_tokens(spark, path, [*subset, 5000]),
            "start",
            "n_tokens",
            "ids",
        )
        == subset
    )
    assert token_store.read_tokens(spark, path, []).count() == 0


def test_token_store_query(spark, sample_dir):
    expected = stream(
        encode_documents(collect_by_id(queries.load(spark, sample_dir), "text"), 2)
    )
    actual = collect_by_id(
        queries.token_store_round_trip(spark, sample_dir),
        "start",
        "n_tokens",
        "ids_crc32",
    )
    assert actual == {
        doc_id: (start, n, zlib.crc32(ids))
        for doc_id, (start, n, ids) in expected.items()
    }


def test_empty_table(spark, no_docs, tmp_path):
    assert (
        packing.pack_documents(no_docs, queries.get_word_tokenizer_path()).count() == 0
    )
    token_store.write_tokens(
        no_docs, str(tmp_path / "store"), queries.get_word_tokenizer_path(), end_id=2
    )
    assert token_store.read_tokens(spark, str(tmp_path / "store")).count() == 0
