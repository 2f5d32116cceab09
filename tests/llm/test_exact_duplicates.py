"""Test exact deduplication and its underlying minimal perfect hash."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import left, lit, sha2, unhex

from paddock.llm.exact_duplicates import build_index, exact_duplicates
from paddock.llm.perfect_hash import PerfectHash
from tests.llm.corpora import DOCUMENT_SCHEMA, collect_by_id


def frame(spark, texts):
    return spark.createDataFrame(
        [(*row, None) for row in texts.items()], DOCUMENT_SCHEMA
    ).coalesce(2)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 20_000])
def test_hash_is_minimal_perfect_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(
        2**64, size=(n_keys + 100, 4), dtype=np.uint64
    )
    perfect_hash = PerfectHash.build(keys[100:])
    assert sorted(perfect_hash.slots(keys[100:])) == list(range(n_keys))
    assert perfect_hash.slots(keys[:100]).max() < n_keys
    assert sum(perfect_hash.level_bits) <= 3.5 * n_keys + 256


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_edge_case_documents(odd_docs, odd_texts, no_broadcasts):
    ids_by_digest = defaultdict(list)
    for doc_id, text in odd_texts.items():
        ids_by_digest[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).digest()
        ].append(doc_id)
    expected = {
        doc_id: (ids[0], len(ids), doc_id == ids[0], digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    }
    assert (
        collect_by_id(
            exact_duplicates(odd_docs), "keep_id", "group_size", "kept", "digest"
        )
        == expected
    )


def test_saved_index_takes_precedence_and_slot_collisions_are_not_merged(
    spark, tmp_path, monkeypatch
):
    initial_index = build_index(
        frame(spark, {1000 + n: f"old {n}" for n in range(200)})
    )
    build_index(
        frame(spark, {900: "old 0", 901: "newer"}), earlier=initial_index
    ).write.parquet(str(tmp_path / "index"))
    monkeypatch.setattr("paddock.llm.exact_duplicates.SHARD_DIGESTS", 20)
    batch_texts = {1: "old\t0", 2: "old  199", 3: "newer"} | {
        10 + n: f"fresh {n // 2}" for n in range(400)
    }
    result_df = exact_duplicates(
        frame(spark, batch_texts), spark.read.parquet(str(tmp_path / "index"))
    )
    assert collect_by_id(result_df, "keep_id") == {1: 1000, 2: 1199, 3: 901} | {
        10 + n: 10 + n - n % 2 for n in range(400)
    }


def test_digest_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    def hash_first_char(text):
        return unhex(sha2(left(text, lit(1)), 256))

    monkeypatch.setattr("paddock.llm.exact_duplicates._digest", hash_first_char)
    batch_df = frame(
        spark,
        {1: "a b", 2: "a c", 3: "a\tb", 4: "a  c", 5: "a"}
        | dict.fromkeys(range(10, 300), "z"),
    )
    expected_unaffected = {2: (2, 2), 4: (2, 2), 5: (5, 1)} | dict.fromkeys(
        range(10, 300), (10, 290)
    )
    assert (
        collect_by_id(exact_duplicates(batch_df), "keep_id", "group_size")
        == {1: (1, 2), 3: (1, 2)} | expected_unaffected
    )

    history_df = frame(spark, {900: "a b", 901: "zz"})
    result_df = exact_duplicates(batch_df, build_index(history_df), history_df)
    assert (
        collect_by_id(result_df, "keep_id", "group_size")
        == {1: (900, 2), 3: (900, 2)} | expected_unaffected
    )


def test_duplicates_of_old_text_are_still_dropped_after_indexed_document_changes(spark):
    result_df = exact_duplicates(
        frame(spark, {1: "revised", 2: "first"}),
        build_index(frame(spark, {1: "first"})),
    )
    assert collect_by_id(result_df, "kept", "group_size") == {
        1: (True, 1),
        2: (False, 1),
    }


def test_empty_table_and_empty_history(spark, no_docs):
    assert exact_duplicates(no_docs).count() == 0
    assert collect_by_id(
        exact_duplicates(frame(spark, {1: "a", 2: "a"}), build_index(no_docs)),
        "keep_id",
    ) == {1: 1, 2: 1}
