"""Store a corpus as a single stream of token ids in grammar-compressed shards that support random access.

A store is a directory with two Parquet tables:

- ``shards``: one row per shard, with its ``part`` of the stream, its ``offset`` in that part, ``n_tokens``,
  ``first_doc_id``, ``last_doc_id`` and the ``payload``. Documents are never split across shards.
- ``parts``: the ``start`` of each part in the stream. It is written last, so its presence marks the store as complete.

A payload is little-endian: the magic bytes ``RPG1``; five u32 for the symbol width in bytes and the document, terminal,
rule and symbol counts; then the document ids (i64) and lengths (u32), the terminals' token ids (u32), the rules
(two symbols each), the rules' expansion lengths (u32) and the symbols.
"""

import math
import struct
from collections.abc import Collection, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exists, lit, spark_partition_id

from paddock.llm.arrays import to_binary_column, lengths_to_offsets
from paddock.llm.frames import corpus_size, documents
from paddock.llm.grammar import Grammar
from paddock.llm.tokens import Encoder
from paddock.session import get_concurrency

SHARD_TOKENS = 1 << 20

_PART_BYTES = 44 << 20
# Cap the size of the parts table because it is broadcast. Beyond this limit, each part gets larger instead.
_MAX_PARTS = 200_000
_MAGIC = b"RPG1"
_HEADER_FORMAT = "<4s5I"
_SHARD_SCHEMA = "first_doc_id bigint, last_doc_id bigint, offset bigint, n_tokens bigint, payload binary"
# Payloads are large, so limit row groups to a few shards and check their size after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, *, end_id: int
) -> None:
    """Tokenize all documents, append ``end_id`` to each, and write them to a new store in ascending ``doc_id`` order.

    A null or empty text is stored as just ``end_id``, a very long text produces an oversized shard, and an empty table
    produces an empty store. Null ids are dropped, duplicate ids count once and other columns are ignored.
    """
    spark = docs.sparkSession
    docs = documents(docs)
    n_parts = min(
        _MAX_PARTS,
        max(get_concurrency(spark), math.ceil(corpus_size(docs)[1] / _PART_BYTES)),
    )
    compress = partial(
        _compress_part,
        encoder=Encoder(spark, tokenizer_path, end_id),
        shard_tokens=SHARD_TOKENS,
    )
    shards = (
        docs.repartitionByRange(n_parts, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(compress, _SHARD_SCHEMA)
    )
    shards.withColumn("part", spark_partition_id()).write.options(
        **_WRITE_OPTIONS
    ).parquet(f"{path}/shards")

    part_sizes = (
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    part_sizes.select("part", start.alias("start")).write.parquet(f"{path}/parts")


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read a store's documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` (little-endian u32).

    If ``doc_ids`` is given, shards are pruned by id range and only the requested documents are decompressed.
    """
    shards = _read_shards(spark, path)
    requested_ids = None if doc_ids is None else sorted(doc_ids)
    if requested_ids is not None:
        first_id = col("first_doc_id")
        last_id = col("last_doc_id")
        in_range = (last_id >= min(requested_ids, default=0)) & (
            first_id <= max(requested_ids, default=0)
        )
        shards = shards.filter(
            in_range
            & exists(
                lit(requested_ids), lambda doc_id: doc_id.between(first_id, last_id)
            )
        )
    shards_with_start = shards.join(
        broadcast(spark.read.parquet(f"{path}/parts")), "part"
    )
    return shards_with_start.selectExpr(
        "start + offset AS start", "payload"
    ).mapInArrow(
        partial(_decompress_shards, wanted=requested_ids),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def serialize_shard(
    doc_ids: np.ndarray, n_tokens: np.ndarray, grammar: Grammar
) -> bytes:
    counts = (
        len(doc_ids),
        len(grammar.alphabet),
        len(grammar.rules),
        len(grammar.symbols),
    )
    sections = [
        doc_ids.astype("<i8"),
        n_tokens.astype("<u4"),
        grammar.alphabet.astype("<u4"),
        grammar.rules,
        grammar.lengths[len(grammar.alphabet) :].astype("<u4"),
        grammar.symbols,
    ]
    return struct.pack(
        _HEADER_FORMAT, _MAGIC, grammar.symbols.itemsize, *counts
    ) + b"".join(map(np.ndarray.tobytes, sections))


def deserialize_shard(payload: bytes) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """Parse a shard payload into its document ids, per-document token counts and grammar."""
    magic, width, n_docs, n_terminals, n_rules, n_symbols = struct.unpack_from(
        _HEADER_FORMAT, payload
    )
    sizes = [
        8 * n_docs,
        4 * n_docs,
        4 * n_terminals,
        2 * width * n_rules,
        4 * n_rules,
        width * n_symbols,
    ]
    body = np.frombuffer(payload, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    if magic != _MAGIC or sum(sizes) != len(body):
        raise ValueError("this is not a whole shard of a token store")
    doc_ids, n_tokens, alphabet, rules, lengths, symbols = np.split(
        body, np.cumsum(sizes[:-1])
    )
    lengths = np.concatenate([np.ones(n_terminals, np.int64), lengths.view("<u4")])
    symbol_dtype = f"<u{width}"
    grammar = Grammar(
        alphabet.view("<u4"),
        rules.view(symbol_dtype).reshape(-1, 2),
        lengths,
        symbols.view(symbol_dtype),
    )
    return doc_ids.view("<i8"), n_tokens.view("<u4").astype(np.int64), grammar


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(f"{path}/shards")


def _compress_part(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for doc_ids, token_ids, n_tokens in _group_into_shards(
        encoder.encode(batches), shard_tokens
    ):
        payload = serialize_shard(doc_ids, n_tokens, Grammar.compress(token_ids))
        doc_id_bounds = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
        yield pa.record_batch(
            {
                **doc_id_bounds,
                "offset": [offset],
                "n_tokens": [len(token_ids)],
                "payload": [payload],
            }
        )
        offset += len(token_ids)


def _group_into_shards(
    encoded_chunks: Iterable[tuple[np.ndarray, ...]], shard_tokens: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Group whole documents into shards, flushing each shard once it has at least ``shard_tokens`` tokens."""
    buffer = None
    for chunk in encoded_chunks:
        doc_ids, token_ids, n_tokens = (
            chunk if buffer is None else map(np.concatenate, zip(buffer, chunk))
        )
        while len(token_ids) >= shard_tokens:
            offsets = lengths_to_offsets(n_tokens)
            split_index = np.searchsorted(offsets, shard_tokens)
            yield doc_ids[:split_index], token_ids[: offsets[split_index]], n_tokens[
                :split_index
            ]
            doc_ids = doc_ids[split_index:]
            token_ids = token_ids[offsets[split_index] :]
            n_tokens = n_tokens[split_index:]
        buffer = (doc_ids, token_ids, n_tokens) if len(doc_ids) else None
    if buffer:
        yield buffer


def _decompress_shards(
    batches: Iterator[pa.RecordBatch], wanted: list[int] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, payload in zip(batch["start"].to_pylist(), batch["payload"]):
            doc_ids, n_tokens, grammar = deserialize_shard(payload.as_py())
            offsets = lengths_to_offsets(n_tokens)
            if wanted is None:
                rows, token_ids = np.arange(len(doc_ids)), grammar.decode(
                    0, offsets[-1]
                )
            elif len(rows := np.flatnonzero(np.isin(doc_ids, wanted))):
                token_ids = np.concatenate(
                    [grammar.decode(offsets[row], offsets[row + 1]) for row in rows]
                )
            else:
                continue
            metadata = {
                "doc_id": doc_ids[rows],
                "start": start + offsets[rows],
                "n_tokens": n_tokens[rows],
            }
            yield pa.record_batch(
                {**metadata, "ids": to_binary_column(token_ids, n_tokens[rows])}
            )
