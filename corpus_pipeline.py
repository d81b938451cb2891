"""Pipeline from raw documents to packed training sequences, built on `soilbreath.llm` operators.

Each stage takes the output of the previous stage and the directory containing the `labels` and
`benchmark` tables. Its output is materialized to the cluster's shared storage, so losing an
executor never triggers recomputation of an earlier stage.

Null and empty texts go through the same filters as any other text and count as duplicates of each
other. Deduplication keeps one copy of identical rows, and the smallest id among duplicate
documents. Extra columns pass through to the packing stage regardless of their names, and an empty
input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soilbreath.llm import decontamination, near_duplicates, packing, quality, repeats
from soilbreath.llm.queries import quality_model, read_table, vocabulary_path
from soilbreath.scale.scratch import materialize

# About the length of fifty short words.
MIN_REPEAT_BYTES = 256


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, quality_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose SimHash fingerprints are within a Hamming distance of 4."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long duplicated substrings and recompute `n_chars`."""
    deduplicated = repeats.remove_repeats(docs.drop("n_chars"), MIN_REPEAT_BYTES)
    return deduplicated.withColumn("n_chars", F.length("text")).to(docs.schema)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain text from a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences of power-of-two length, with CRC32 checksums."""
    return packing.pack(docs, vocabulary_path()).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training sequences."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
