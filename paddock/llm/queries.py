"""Queries that run each corpus operator on a full table of a data directory and return columns for validation."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    length,
    log2,
    lower,
    octet_length,
    sha2,
    trim,
)

from paddock.llm import packing, token_store
from paddock.llm.embedding_duplicates import embedding_duplicates
from paddock.llm.exact_duplicates import exact_duplicates
from paddock.llm.extraction import extract_main_texts
from paddock.llm.frames import text_or_empty
from paddock.llm.language_model import score_documents
from paddock.llm.mixing import mix_sources
from paddock.llm.near_duplicates import near_duplicates
from paddock.llm.quality import QualityModel
from paddock.llm.substrings import remove_repeats
from paddock.llm.words import collapse_whitespace
from paddock.sources.scratch import scratch_path

MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_word_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the word-level BPE vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def size_bucket() -> Column:
    """Return the log2 bucket of the text's size in bytes, a metadata feature that does not leak its source."""
    return floor(log2(octet_length(text_or_empty("text")) + 1))


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and a hash of its remaining text."""
    deduped = remove_repeats(load(spark, data_dir), window=20)
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(collapse_whitespace("text")), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with one fifth of the labels held out, then score every document."""
    docs = load(spark, data_dir)
    held_out = _fold_id(5) == 0
    model = QualityModel.fit(
        docs,
        load(spark, data_dir, "labels").filter(~held_out),
        metadata=[size_bucket()],
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using two-word shingles and a similarity threshold of 0.8."""
    return near_duplicates(load(spark, data_dir), shingle_words=2, threshold=0.8)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under unigram and hidden Markov models trained with a 1/7 holdout."""
    scores = score_documents(load(spark, data_dir), train=_fold_id(7) != 2)
    count_columns = "n_tokens", "n_known", "train_tokens"
    return scores.selectExpr(
        "doc_id", "NOT trained AS held_out", *count_columns, "base_score", "score"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment's position and token id checksum."""
    docs = load(spark, data_dir)
    segments = packing.tokenize_and_split(
        docs, get_word_tokenizer_path(), capacity=SEQUENCE_TOKENS, end_id=0
    )
    segments = segments.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_best_fit(
        segments,
        capacity=SEQUENCE_TOKENS,
        n_pools=packing.estimate_pool_count(docs, SEQUENCE_TOKENS),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return each one's stream offset and checksum."""
    path = f"{scratch_path(spark)}/tokens"
    token_store.write_tokens(
        load(spark, data_dir), path, get_word_tokenizer_path(), end_id=2
    )
    return (
        token_store.read_tokens(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id with the same text after whitespace normalization."""
    dedup_result = exact_duplicates(load(spark, data_dir))
    return dedup_result.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mix, with source weights cycling over 5, 2 and 1."""
    mix = mix_sources(load(spark, data_dir), SOURCE_WEIGHTS, share=1.0, max_epochs=3)
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_texts(load(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and duplicate group within its label, at a cosine similarity threshold of 0.93."""
    return embedding_duplicates(
        load(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )
