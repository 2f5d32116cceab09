"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from paddock.llm.arrays import lengths_to_offsets, concat_ranges, sum_runs
from paddock.llm.words import Words, iter_chunks

# With this preprocessing, a word's token ids do not depend on adjacent words, case or trailing punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Words of lowercase Latin-1 letters, which the preprocessing above neither changes nor splits.
_PLAIN_WORD_PATTERN = "^[a-zß-öø-ÿ]+$"

_CHUNKS_PER_BATCH = 24
_TEXTS_PER_BATCH = 64
_WORDS_PER_LINE = 256

RaggedArray = tuple[np.ndarray, np.ndarray]


class Encoder:
    """A tokenizer for use on executors. Its definition file (a few megabytes) is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        self._definition = spark.sparkContext.broadcast(definition)
        self._wordwise = _is_wordwise(json.loads(definition))
        self._end_id = end_id

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each chunk's doc ids, flattened token ids with ``end_id`` after each text, and token counts."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        encode = _encode_by_word if self._wordwise else _encode_by_text
        for doc_ids, (token_ids, lengths) in encode(tokenizer, iter_chunks(batches)):
            yield doc_ids, np.insert(
                token_ids, np.cumsum(lengths), self._end_id
            ), lengths + 1


def _is_wordwise(definition: dict) -> bool:
    model = definition["model"]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not (
            model.get("dropout") or definition["truncation"] or definition["padding"]
        )
        and all(
            "<|" in token["content"] and " " not in token["content"]
            for token in definition["added_tokens"]
        )
    )


def _encode_by_text(
    tokenizer: Tokenizer, parts: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    for chunk in parts:
        yield chunk["doc_id"].to_numpy(), _encode_each(
            tokenizer, chunk["text"].to_pylist()
        )


def _encode_by_word(
    tokenizer: Tokenizer, parts: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Encode each distinct word once per batch (tens of MB). Equivalent to ``_encode_by_text`` but over 10x faster."""
    word_chunks = (
        (chunk["doc_id"].to_numpy().copy(), Words.of(chunk["text"])) for chunk in parts
    )
    for batch in batched(word_chunks, _CHUNKS_PER_BATCH):
        batch_vocab = pa.concat_arrays(
            [words.distinct for _, words in batch]
        ).dictionary_encode()
        word_token_ids, word_lengths = _encode_words(tokenizer, batch_vocab.dictionary)
        word_starts = lengths_to_offsets(word_lengths)
        indices_by_chunk = np.split(
            batch_vocab.indices.to_numpy(),
            np.cumsum([len(words.distinct) for _, words in batch]),
        )
        for (doc_ids, words), vocab_indices in zip(batch, indices_by_chunk):
            lengths = word_lengths[vocab_indices][words.codes]
            yield doc_ids, (
                word_token_ids[
                    concat_ranges(word_starts[vocab_indices][words.codes], lengths)
                ],
                sum_runs(lengths, words.counts),
            )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> RaggedArray:
    """Encode each word as a plain stem plus a remainder. Either may be empty, and each distinct one is encoded once."""
    lowered = pc.ascii_lower(words)
    stems = pc.ascii_rtrim(lowered, string.punctuation)
    is_plain = pc.match_substring_regex(stems, _PLAIN_WORD_PATTERN)
    letters = string.ascii_lowercase + "".join(map(chr, range(ord("ß"), ord("ÿ") + 1)))
    remainders = pc.if_else(
        is_plain, pc.utf8_ltrim(lowered, letters), words
    ).dictionary_encode()
    stems = stems.filter(is_plain).dictionary_encode()

    stem_ids, stem_lengths = _encode_plain(tokenizer, stems.dictionary)
    remainder_ids, remainder_lengths = _encode_each(
        tokenizer, remainders.dictionary.to_pylist()
    )
    starts, lengths = np.zeros((2, len(words), 2), np.int64)
    has_stem = is_plain.to_numpy(zero_copy_only=False)
    stem_codes = stems.indices.to_numpy()
    remainder_codes = remainders.indices.to_numpy()
    starts[has_stem, 0], lengths[has_stem, 0] = (
        lengths_to_offsets(stem_lengths)[stem_codes],
        stem_lengths[stem_codes],
    )
    starts[:, 1], lengths[:, 1] = (
        len(stem_ids) + lengths_to_offsets(remainder_lengths)[remainder_codes],
        remainder_lengths[remainder_codes],
    )
    return np.concatenate([stem_ids, remainder_ids])[
        concat_ranges(starts.ravel(), lengths.ravel())
    ], lengths.sum(axis=1)


def _encode_plain(tokenizer: Tokenizer, words: pa.Array) -> RaggedArray:
    """Batch-encode words that need no preprocessing, using end-of-word tokens to recover the word boundaries."""
    plain_tokenizer = Tokenizer(tokenizer.model)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    plain_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), byte_level]
    )
    token_ids, _ = _encode_each(
        plain_tokenizer,
        map(" ".join, batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_LINE)),
    )
    suffix = tokenizer.model.end_of_word_suffix
    end_of_word_ids = [
        token_id
        for token_id in np.flatnonzero(np.bincount(token_ids))
        if tokenizer.id_to_token(token_id).endswith(suffix)
    ]
    return token_ids, np.diff(
        np.flatnonzero(np.isin(token_ids, end_of_word_ids)), prepend=-1
    )


def _encode_each(tokenizer: Tokenizer, texts: Iterable[str]) -> RaggedArray:
    id_arrays, lengths = [np.empty(0, "<u4")], []
    for batch in batched(texts, _TEXTS_PER_BATCH):
        token_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
        id_arrays.append(np.fromiter(chain.from_iterable(token_ids), "<u4"))
        lengths.extend(map(len, token_ids))
    return np.concatenate(id_arrays), np.array(lengths, np.int64)
