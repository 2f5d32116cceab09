"""Exact deduplication against a historical corpus indexed by a minimal perfect hash.

Texts are compared after collapsing whitespace and are identified by their SHA-256 digests. The history *index* is a
regular table with one row per shard: a perfect hash over the shard's distinct digests, plus the full digest and the
canonical document id for each slot. That id is used to fetch the canonical text, against which every duplicate is
verified byte by byte. An index can be saved and reused for later batches, with or without the historical texts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    percentile_approx,
    pmod,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from paddock.llm.arrays import from_binary_column
from paddock.llm.frames import (
    documents,
    is_broadcastable,
    lookup,
    hint_shuffle_hash,
    stored_result,
)
from paddock.llm.perfect_hash import PerfectHash
from paddock.llm.words import collapse_whitespace
from paddock.session import get_concurrency, get_parallelism
from paddock.sources.scratch import materialize

SHARD_DIGESTS = 250_000

_DIGEST_WORDS = 4
_REPEATS_PER_SALT = 64
_INDEX_SCHEMA = "shard bigint, level_bits array<bigint>, bits binary, digests binary, winners binary"
_GROUP_SCHEMA = "digest binary, keep_id bigint, group_size bigint, first_id bigint"


@stored_result
def build_index(history: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Index each distinct text in ``history`` under its smallest id. Ids from an ``earlier`` index take precedence."""
    groups = _group_by_digest(_compute_digests(documents(history))).selectExpr(
        "digest", "first_id", "1 AS age"
    )
    if earlier is not None:
        existing = earlier.mapInArrow(
            _unpack_index_entries, "digest binary, first_id bigint"
        ).withColumn("age", lit(0))
        groups = (
            groups.union(existing)
            .groupBy("digest")
            .agg(min_by("first_id", "age").alias("first_id"))
        )
    groups = materialize(groups)
    return _build_sharded_index(groups, _choose_shard_count(groups, groups.count()))


@stored_result
def exact_duplicates(
    docs: DataFrame, index: DataFrame | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Flag each document that duplicates a historical document or another document in ``docs``.

    Texts found in ``index`` keep their recorded canonical id. The rest are grouped separately, keeping the smallest id
    per group. Without an index, the older half of ``docs`` (by id) is indexed as the history and all documents are
    looked up in it, so the smallest id is kept for each text.

    A duplicate is dropped only if its bytes match the canonical text in ``docs`` or ``history``. If neither contains
    the canonical text, a match on the full digest is sufficient.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (within ``docs``), ``kept`` and ``digest``. Null and empty texts are
    equal, and leading or trailing whitespace counts as one space. Null ids are dropped, duplicate ids count once and
    other columns are ignored.
    """
    docs = documents(docs)
    assignments = _assign_groups_by_digest(materialize(_compute_digests(docs)), index)
    collisions = materialize(
        _find_digest_collisions(
            assignments, docs if history is None else docs.union(documents(history))
        )
    )
    if not collisions.isEmpty():
        assignments = _resolve_digest_collisions(assignments, collisions)
    return assignments.selectExpr(
        "doc_id", "keep_id", "group_size", "keep_id = doc_id AS kept", "digest"
    )


def _assign_groups_by_digest(digests: DataFrame, index: DataFrame | None) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to each document, based on digests only."""
    groups = _group_by_digest(digests)
    n_docs, median_id = digests.agg(
        count("*"), percentile_approx("doc_id", 0.5)
    ).first()
    if index is None:
        n_shards = _choose_shard_count(digests, n_docs)
        index = _build_sharded_index(
            groups.filter(col("first_id") <= lit(median_id)), n_shards
        )
    else:
        n_shards = index.agg(F.max("n_shards")).first()[0] or 1
    # Replicate each shard when the batch is much larger than the history, to limit the number of digests per task.
    n_partitions = n_shards * math.ceil(_choose_shard_count(digests, n_docs) / n_shards)
    replicas = index.withColumn(
        "part", explode(sequence("shard", lit(n_partitions - 1), lit(n_shards)))
    )
    cogrouped = (
        _with_shard(groups, n_partitions)
        .groupBy("shard")
        .cogroup(replicas.groupBy("part"))
    )
    assignments = cogrouped.applyInArrow(_probe_shard, _GROUP_SCHEMA)
    duplicates = assignments.filter("group_size > 1 OR keep_id != first_id").select(
        "digest", "keep_id", "group_size"
    )
    return lookup(
        digests, materialize(duplicates), "digest", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "digest",
    )


def _find_digest_collisions(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``doc_id`` and normalised ``text`` for documents that match the canonical digest but not its text.

    Large groups are salted to avoid skew, with the canonical text replicated to each salt.
    """
    n_salts = least(
        ceil(col("group_size") / _REPEATS_PER_SALT),
        lit(get_parallelism(texts.sparkSession)),
    )
    salt = pmod(xxhash64("doc_id"), n_salts).alias("salt")
    duplicates = assignments.filter("keep_id != doc_id")
    lookup_ids = duplicates.select(
        explode(array("doc_id", "keep_id")).alias("doc_id"), "keep_id", salt
    )
    lookup_ids = materialize(lookup_ids.distinct())
    fetched = texts.join(
        (
            broadcast(lookup_ids)
            if is_broadcastable(lookup_ids)
            else hint_shuffle_hash(lookup_ids)
        ),
        "doc_id",
    )
    # A historical id may have been reused for a different text, so the digest is part of the join key.
    fetched = materialize(
        fetched.withColumns(
            {"text": collapse_whitespace("text"), "digest": _digest("text")}
        )
    )
    canonical = fetched.filter("keep_id = doc_id").selectExpr(
        "keep_id", "digest", "salt", "text AS winner"
    )
    pairs = fetched.filter("keep_id != doc_id").join(
        canonical.hint("merge"), ["keep_id", "digest", "salt"]
    )
    return pairs.filter("text != winner").select("doc_id", "text")


def _resolve_digest_collisions(
    assignments: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Reassign colliding documents to new groups by text and recompute the group sizes."""
    first_ids = collisions.groupBy("text").agg(F.min("doc_id").alias("first_id"))
    reassigned = assignments.join(
        hint_shuffle_hash(collisions.distinct().join(first_ids, "text").drop("text")),
        "doc_id",
        "left",
    )
    reassigned = materialize(
        reassigned.selectExpr(
            "doc_id", "coalesce(first_id, keep_id) AS keep_id", "digest"
        )
    )
    group_sizes = materialize(
        reassigned.groupBy("keep_id").agg(count("*").alias("group_size"))
    )
    return lookup(reassigned, group_sizes, "keep_id", spread_by="doc_id")


def _digest(column: str) -> Column:
    return unhex(sha2(collapse_whitespace(column), 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _digest("text").alias("digest"))


def _group_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("group_size")
    )


def _choose_shard_count(df: DataFrame, n_digests: int) -> int:
    return max(get_concurrency(df.sparkSession), math.ceil(n_digests / SHARD_DIGESTS))


def _with_shard(groups: DataFrame, n_shards: int) -> DataFrame:
    return groups.withColumn("shard", pmod(xxhash64("digest"), lit(n_shards)))


def _build_sharded_index(groups: DataFrame, n_shards: int) -> DataFrame:
    shards = _with_shard(groups.select("digest", "first_id"), n_shards).groupBy("shard")
    return shards.applyInArrow(_build_shard, _INDEX_SCHEMA).withColumn(
        "n_shards", lit(n_shards)
    )


def _keys(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary_column(digests, "<u8")[0].reshape(-1, _DIGEST_WORDS)


def _build_shard(groups: pa.Table) -> pa.Table:
    keys = _keys(groups["digest"])
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "shard": groups["shard"][:1],
            "level_bits": [perfect_hash.level_bits],
            "bits": [perfect_hash.words.tobytes()],
            "digests": [keys[slot_order].tobytes()],
            "winners": [
                groups["first_id"].to_numpy().astype("<i8")[slot_order].tobytes()
            ],
        }
    )


def _unpack_index_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = pa.array(
            map(np.ndarray.tobytes, _keys(batch["digests"])), pa.binary()
        )
        yield pa.record_batch(
            {
                "digest": digests,
                "first_id": from_binary_column(batch["winners"], "<i8")[0],
            }
        )


def _probe_shard(groups: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up each group's ``keep_id``. A perfect hash also maps unknown keys to slots, so verify the full digest."""
    keep_ids = groups["first_id"].to_numpy()
    if len(shard):
        keys = _keys(groups["digest"])
        slots = PerfectHash(
            shard["level_bits"][0].as_py(), from_binary_column(shard["bits"], "<u8")[0]
        ).slots(keys)
        is_indexed = (slots >= 0) & (_keys(shard["digests"])[slots] == keys).all(axis=1)
        keep_ids = np.where(
            is_indexed, from_binary_column(shard["winners"], "<i8")[0][slots], keep_ids
        )
    return groups.drop_columns("shard").append_column(
        "keep_id", pa.array(keep_ids, pa.int64())
    )
