"""Build packed training sequences from raw documents: quality filter, exact and near dedup, source mix and packing.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` with their columns unchanged,
including extra columns. Null text is treated as empty, rows with a null ``doc_id`` are dropped, and empty input yields
empty output. Both deduplication stages collapse duplicate ids to one row; after mixing, a document appears once for
each time it should be seen in training.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import queries
from paddock.llm.exact_duplicates import exact_duplicates
from paddock.llm.frames import replicate_documents
from paddock.llm.mixing import mix_sources
from paddock.llm.near_duplicates import near_duplicates
from paddock.llm.packing import pack_documents
from paddock.llm.quality import QualityModel
from paddock.session import get_session
from paddock.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels`` in ``sf_dir``. Keep all if there are no labels."""
    model = QualityModel.fit(
        docs, queries.load(spark, sf_dir, "labels"), metadata=[queries.size_bucket()]
    )
    return model.keep(docs.filter("doc_id IS NOT NULL"), queries.MIN_QUALITY_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id."""
    return replicate_documents(docs, exact_duplicates(docs), "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return replicate_documents(
        docs, near_duplicates(docs, shingle_words=5, threshold=0.8), "kept"
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, so word counts per source follow the repeating ratio 5:2:1."""
    return replicate_documents(
        docs, mix_sources(docs, queries.SOURCE_WEIGHTS), "copies"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each row's chunks with their token ids and positions."""
    return pack_documents(
        docs, queries.get_word_tokenizer_path(), capacity=queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_dedup", drop_near_copies),
    ("source_mix", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = queries.load(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
