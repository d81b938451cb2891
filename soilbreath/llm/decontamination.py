"""Detect benchmark contamination in documents using only built-in Spark functions.

Sliding windows of the same length as a benchmark item are fingerprinted with SimHash. Multi-index
hashing on blocks of the item fingerprints (Norouzi et al., 2012) retrieves every item within a
Hamming radius. Candidates are then verified by exact weighted Jaccard similarity of their shingles.

Items vary in length, so there are far more windows than words. However, a window can only reach
the threshold if enough of its shingles occur in the benchmark. A single scan prefilters on that
condition, and only the remaining windows are fingerprinted. The prefilter has no false negatives.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    indices,
    long_array,
    or_empty,
    shift_left,
    restore_input_columns,
    with_columns_evaluated_once,
    prefix_input_columns,
)
from soilbreath.scale.scratch import materialize

_MAX_BROADCAST_ENTRIES = 1_000_000
_BLOOM_WORD_INDEX_BITS = 20


@dataclass(frozen=True)
class MatchConfig:
    """Parameters for matching documents against benchmark items.

    At similarity 0.8, the Hamming distance between fingerprints is about 10, and at most 17 in over
    99% of cases. An exact match has distance 0. `n_blocks` only affects performance.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_distance: int = 17
    n_blocks: int = 6


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated`, the sorted `item_ids` found in the text, and their highest `similarity`.

    `benchmark` has columns `item_id` and `text`. Words are case-insensitive alphanumeric sequences,
    and shingles are weighted by frequency. A text shorter than an item is compared in full.
    Documents and items that are null, empty or shorter than one shingle never match; the similarity
    is then 0. Duplicate items count once, and duplicate documents get the same result. If the
    benchmark is empty, no document is flagged.
    """
    flagged = prefix_input_columns(docs, *document_key()).join(
        _leaks_by_document(docs, benchmark, config), DOCUMENT_KEY, "left"
    )
    return restore_input_columns(
        flagged,
        contaminated=F.col("similarity").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        similarity=F.coalesce("similarity", F.lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag and return the rest unchanged."""
    leaks = _leaks_by_document(docs, benchmark, config)
    return restore_input_columns(
        prefix_input_columns(docs, *document_key()).join(
            leaks, DOCUMENT_KEY, "left_anti"
        )
    )


def join_within_radius(
    windows: DataFrame, items: DataFrame, radius: int, n_blocks: int
) -> DataFrame:
    """Join each `fingerprint` to every `item_fingerprint` of equal `size` within a Hamming radius.

    A matching pair differs by at most `radius // n_blocks` bits in at least one block. Each item is
    indexed under all such variants of each block, so an equi-join finds the pair. Each pair is
    returned once.
    """
    block_radius = radius // n_blocks
    blocks = [
        range(64 * i // n_blocks, 64 * (i + 1) // n_blocks) for i in range(n_blocks)
    ]
    masks = long_array(map(_signed_bitmask, blocks))
    flip_masks = F.array(*(_flip_masks(bits, block_radius) for bits in blocks))

    def extract_block_bits(column: str) -> Column:
        return masks[F.col("block")].bitwiseAND(F.col(column))

    index = (
        items.select("*", F.posexplode(flip_masks).alias("block", "flips"))
        .withColumn("flip", F.explode("flips"))
        .withColumn(
            "bits", extract_block_bits("item_fingerprint").bitwiseXOR(F.col("flip"))
        )
        .drop("flips", "flip")
    )
    probes = windows.withColumn("block", F.explode(indices(F.lit(n_blocks))))
    diff = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    is_close = F.transform(
        masks, lambda mask: F.bit_count(diff.bitwiseAND(mask)) <= block_radius
    )
    return (
        probes.withColumn("bits", extract_block_bits("fingerprint"))
        .join(index, ["size", "block", "bits"])
        .filter(F.bit_count(diff) <= radius)
        .filter(F.array_position(is_close, True) == F.col("block") + 1)
        .drop("block", "bits")
    )


def _leaks_by_document(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    texts = docs.select(*document_key(), "text")
    items = with_columns_evaluated_once(
        benchmark.select("item_id", "text").distinct(), words=_words()
    )
    items = _with_sketch(items, config.shingle_words).withColumn(
        "size", F.size("hashes")
    )
    items = materialize(items.filter("size > 0").drop("text", "words"))
    windows = _candidate_windows(texts, items, config)
    # Thousands of documents may share a passage. Deduplicate to fingerprint and verify it once.
    passages = windows.select("size", "passage").distinct()
    passages = with_columns_evaluated_once(passages, words=F.split("passage", " "))
    passages = materialize(
        _with_sketch(passages, config.shingle_words).drop("words", "hashes")
    )
    matches = materialize(_verified_matches(passages, items, config))
    leaks = materialize(
        windows.join(matches, "passage")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    return _broadcast_if_small(leaks, F.size("item_ids") + 1)


def _candidate_windows(
    texts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return a `passage` for each item-sized window with enough shingles in items of that size."""
    width = config.shingle_words
    threshold = config.min_similarity
    item_hashes = materialize(
        items.select("size", F.explode("hashes").alias("hash")).distinct()
    )
    words = F.col("words")
    position = F.col("position")
    shingles = (
        with_columns_evaluated_once(texts, words=_words())
        .withColumn("n_shingles", F.size(words) - (width - 1))
        .withColumn("position", F.explode(indices(F.col("n_shingles"))))
        .withColumn("hash", F.xxhash64(*(words[position + i] for i in range(width))))
    )
    hits = (
        _apply_bloom_filter(shingles, item_hashes)
        .join(item_hashes, "hash")
        .groupBy(*DOCUMENT_KEY, "n_shingles", "size")
        .agg(F.sort_array(F.collect_set("position")).alias("hits"))
    )
    size = F.col("size")
    n_shingles = F.col("n_shingles")
    min_hits = (size + F.least(size, n_shingles)) * threshold / (1 + threshold)
    # Each window is emitted only for its first hit, and must span at least `min_hits` hits.
    last_needed = F.get("hits", F.col("hit") + F.ceil(min_hits - 1e-9).cast("int") - 1)
    min_start = F.greatest(
        last_needed - size + 1, F.get("hits", F.col("hit") - 1) + 1, F.lit(0)
    )
    max_start = F.least(position, F.greatest(n_shingles - size, F.lit(0)))
    candidates = materialize(
        hits.select("*", F.posexplode("hits").alias("hit", "position"))
        .filter(last_needed.isNotNull() & (min_start <= max_start))
        .select(
            *DOCUMENT_KEY,
            "size",
            F.explode(F.sequence(min_start, max_start)).alias("start"),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(F.struct("start", "size")).alias("windows"))
    )
    candidate_docs = texts.join(
        _broadcast_if_small(candidates, F.size("windows")), DOCUMENT_KEY
    )
    passage = F.array_join(F.slice(words, F.col("start") + 1, size + (width - 1)), " ")
    return materialize(
        with_columns_evaluated_once(candidate_docs, words=_words())
        .select("*", F.inline("windows"))
        .select(*DOCUMENT_KEY, "size", passage.alias("passage"))
    )


def _apply_bloom_filter(shingles: DataFrame, item_hashes: DataFrame) -> DataFrame:
    """Drop nearly all shingles whose `hash` is not in `item_hashes`, ahead of the shuffle.

    The Bloom filter is stored as a table of 64-bit words. It has at most 2**20 rows to broadcast
    regardless of benchmark size, and produces no false negatives.
    """
    word_index = F.shiftrightunsigned("hash", 64 - _BLOOM_WORD_INDEX_BITS).alias("cell")
    probe_mask = F.expr(
        " | ".join(f"shiftleft(1L, int(hash >> {6 * i} & 63))" for i in range(4))
    )
    bloom_filter = item_hashes.groupBy(word_index).agg(
        F.bit_or(probe_mask).alias("cell_bits")
    )
    joined = shingles.withColumn("cell", word_index).join(
        F.broadcast(bloom_filter), "cell"
    )
    return joined.filter(F.col("cell_bits").bitwiseAND(probe_mask) == probe_mask)


def _verified_matches(
    passages: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    items = items.withColumnsRenamed(
        {"fingerprint": "item_fingerprint", "bag": "item_bag"}
    )
    candidates = join_within_radius(
        passages.select("size", "fingerprint").distinct(),
        items.select("size", "item_fingerprint").distinct(),
        config.max_distance,
        config.n_blocks,
    )
    intersection_size = F.size(F.array_intersect("bag", "item_bag"))
    similarity = intersection_size / (
        F.size("bag") + F.size("item_bag") - intersection_size
    )
    return (
        passages.join(candidates, ["size", "fingerprint"])
        .join(items, ["size", "item_fingerprint"])
        .select("passage", "item_id", similarity.alias("similarity"))
        .filter(F.col("similarity") >= config.min_similarity)
    )


def _words() -> Column:
    return F.array_remove(
        F.split(F.lower(or_empty("text")), r"[^\p{L}\p{M}\p{N}]+"), ""
    )


def _with_sketch(df: DataFrame, width: int) -> DataFrame:
    """Add shingle `hashes`, a SimHash `fingerprint` and a shingle multiset (`bag`) from `words`.

    Duplicate shingles in the bag are suffixed with an occurrence number, so the plain Jaccard
    similarity of two bags equals the weighted Jaccard similarity of their shingles.
    """

    def map_shingles(func: Callable[[Column], Column]) -> Column:
        starts = indices(F.size("words") - (width - 1))
        return F.transform(starts, lambda i: func(F.slice("words", i + 1, width)))

    def set_majority_bit(fingerprint: Column, bit: Column) -> Column:
        n_ones = F.size(F.filter("hashes", lambda value: F.getbit(value, bit) == 1))
        return fingerprint.bitwiseOR(
            shift_left((2 * n_ones > F.size("hashes")).cast("long"), bit)
        )

    def add_occurrence_suffix(shingle: Column, i: Column) -> Column:
        suffixed = F.concat_ws("#", shingle, i - F.array_position("shingles", shingle))
        return F.when(F.get("shingles", i - 1) == shingle, suffixed).otherwise(shingle)

    return with_columns_evaluated_once(
        df,
        hashes=map_shingles(F.xxhash64),
        shingles=F.sort_array(map_shingles(lambda words: F.array_join(words, " "))),
        fingerprint=F.aggregate(
            indices(F.lit(64)), F.lit(0).cast("long"), set_majority_bit
        ),
        bag=F.transform("shingles", add_occurrence_suffix),
    ).drop("shingles")


def _signed_bitmask(bits: range | tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return sum(-(2**63) if bit == 63 else 2**bit for bit in bits)


def _flip_masks(bits: range, max_flips: int) -> Column:
    return long_array(
        _signed_bitmask(subset)
        for n in range(max_flips + 1)
        for subset in combinations(bits, n)
    )


def _broadcast_if_small(df: DataFrame, entries_per_row: Column) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it has few enough fixed-width entries."""
    [n_entries] = df.agg(F.sum(entries_per_row)).first()
    return F.broadcast(df) if (n_entries or 0) <= _MAX_BROADCAST_ENTRIES else df
