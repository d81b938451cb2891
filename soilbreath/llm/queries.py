"""Predefined queries that run the text operators on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `pages` (page_id, url, html).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soilbreath.llm import (
    decontamination,
    extraction,
    languages,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    urls,
)
from soilbreath.llm.frames import in_fold, utf8
from soilbreath.scale.scratch import materialize, scratch_path

N_SHARDS = 40
VOCABULARY_FILE = "byte_bpe_50k.json"
URL_RULES = (
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """Return the URI of the packing vocabulary under `TOKENIZER_DIR` (a local path or a URI)."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    base_uri = (
        tokenizer_dir
        if "://" in tokenizer_dir
        else f"file://{os.path.abspath(tokenizer_dir)}"
    )
    return f"{base_uri}/{VOCABULARY_FILE}"


def quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels in `data_dir`, holding out one of four folds."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.train_quality_model(docs, labels.filter(~in_fold(4, 2)))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates.find_near_duplicates(
        read_table(spark, sf_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def slot_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 40 byte-balanced shards and a position (`slot`) within it."""
    records = materialize(
        sharding.with_virtual_slots(read_table(spark, sf_dir, "documents")).select(
            "doc_id", "size", "virtual_slot", F.crc32(utf8("text")).alias("text_crc32")
        )
    )
    slot_loads = sharding.measure_slots(records)
    slot_map = sharding.SlotMap.balanced(slot_loads, N_SHARDS)
    sharding.SlotMapStore(spark, scratch_path(spark)).save(slot_map)
    numbered = sharding.number_within_shards(records, slot_map, slot_loads)
    return sharding.assign_shards(numbered, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    scored = quality.score_quality(docs, quality_model(docs, sf_dir))
    return scored.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a token checksum."""
    pieces = packing.decompose(
        read_table(spark, sf_dir, "documents"), vocabulary_path()
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packing.bucket_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and the matching benchmark items."""
    leaks = decontamination.find_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return leaks.select("doc_id", "contaminated", "similarity", "item_ids")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", in_fold(5, 0))
    profiles = languages.train_language_profiles(docs.filter("NOT held_out"))
    predictions = languages.identify_languages(docs, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    n_bytes = F.length(utf8("text")).cast("long")
    return repeats.with_kept_bytes(repeats.find_repeats(docs)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by `URL_RULES`, falling back to a model of unwanted hosts."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    model = urls.train_url_model(urls.label_by_host_words(pages))
    return urls.classify_urls(pages, model, URL_RULES).drop("url")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = extraction.extract_main_text(
        pages, extraction.train_block_labeller(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
