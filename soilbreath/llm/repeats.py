"""Exact substring deduplication with sharded suffix arrays (based on Lee et al., 2022).

A *window* is a substring of `min_bytes` bytes. Its *anchor* is its minimizer (the shorter substring
with the lowest hash), so equal windows have equal anchors. A *segment* is a run of consecutive
windows with the same anchor. Segments are partitioned by anchor, so the per-shard suffix arrays
find every duplicate.

Segments are counted before any text is shuffled. Those with a unique anchor can't contain a
duplicate and are pruned, and identical segments are deduplicated before suffix sorting. A skewed
anchor that still has too many segments for one shard is split using longer anchors.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.llm.arrays import (
    SubstringHasher,
    run_start_mask,
    iter_values,
    lengths_to_offsets,
)
from soilbreath.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    restore_input_columns,
    utf8,
    with_columns_evaluated_once,
    prefix_input_columns,
    prefixed_name,
)
from soilbreath.llm.induced_sorting import Suffixes, select, sort_suffixes
from soilbreath.llm.spilling import PagedArray, SpillStore, sort_by_position
from soilbreath.scale.scratch import materialize, scratch_path
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_BYTES = 400
SHARD_BYTES = 3 << 20
_WINDOW_BITS = 15
_MAX_COLOCATED_CANDIDATES = 32
_TEXT = prefixed_name("text")
_SPAN = [*DOCUMENT_KEY, "start", "end"]
_SPAN_COLUMNS = "key_id long, key_text long, start long, end long"


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add `spans`: the maximal UTF-8 byte ranges (`start`, `end`) covered by duplicate windows.

    A window is a duplicate if it also occurs at another position in any document, including
    overlapping positions in the same one. Every occurrence is reported, and windows never cross
    document boundaries. Null, empty and short texts have no spans. Each row is a separate document,
    so duplicate rows match each other regardless of their ids. `shard_bytes` controls the size of
    the suffix arrays and does not affect the result.
    """
    return restore_input_columns(
        _with_spans(docs, min_bytes, shard_bytes), spans=F.col("spans")
    )


def with_kept_bytes(docs_with_spans: DataFrame) -> DataFrame:
    """Add `kept` to the output of `find_repeats`: exactly the bytes outside the spans."""
    df = with_columns_evaluated_once(
        prefix_input_columns(docs_with_spans, "spans"), data=utf8(_TEXT)
    )
    return restore_input_columns(
        df, kept=_bytes_outside_spans(whole_characters=False).cast("binary")
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, and drop rows that become blank.

    Partially covered characters are removed entirely, so the result is valid UTF-8. Rows without
    duplicate spans are unchanged, even if their text is null or empty.
    """
    has_no_spans = F.size("spans") == 0
    df = with_columns_evaluated_once(
        _with_spans(docs, min_bytes, SHARD_BYTES),
        data=utf8(_TEXT),
        kept=F.when(has_no_spans, F.col(_TEXT)).otherwise(
            _bytes_outside_spans(whole_characters=True)
        ),
    )
    return restore_input_columns(
        df.filter(has_no_spans | F.col("kept").rlike(r"\S")), text=F.col("kept")
    )


def split_into_segments(
    text: bytes, min_bytes: int, anchor_bytes: int, hasher: SubstringHasher
) -> Iterator[np.ndarray]:
    """Yield arrays of segments: start, end, anchor, digest and whether the anchor recurs in it."""
    anchors_per_window = min_bytes - anchor_bytes + 1
    for chunk_start in range(0, len(text) - min_bytes + 1, 1 << _WINDOW_BITS):
        chunk = text[chunk_start : chunk_start + (1 << _WINDOW_BITS) + min_bytes - 1]
        data = np.frombuffer(chunk, np.uint8)
        hashes = hasher(
            data, slice(len(data) - anchor_bytes + 1), slice(anchor_bytes, None)
        )
        hashes = hashes.view(np.int64)
        # Pack the index into the low bits to recover each minimum's position (leftmost on ties).
        index_mask = 2 ** ((1 << _WINDOW_BITS) + anchors_per_window).bit_length() - 1
        minima = _sliding_minima(
            hashes & ~index_mask | np.arange(len(hashes)), anchors_per_window
        )
        change_points = np.flatnonzero(run_start_mask(minima))
        anchors = hashes[minima[change_points] & index_mask]
        is_segment_start = run_start_mask(anchors)
        starts = change_points[is_segment_start]
        ends = np.concatenate([starts[1:], [len(minima)]]) + (min_bytes - 1)
        digests = [
            xxhash.xxh3_64_intdigest(chunk[start:end]) >> 1
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        recurs = np.concatenate([~is_segment_start[1:], [False]])[is_segment_start]
        yield np.array(
            [
                chunk_start + starts,
                chunk_start + ends,
                anchors[is_segment_start],
                digests,
                recurs,
            ]
        ).T


def repeated_windows(
    text: PagedArray, boundaries: np.ndarray, min_bytes: int, store: SpillStore
) -> Iterator[np.ndarray]:
    """Yield sorted start offsets of duplicate windows, ignoring windows that cross a boundary."""
    ends = PagedArray(store, map(np.full, np.diff(boundaries), boundaries[1:]))

    def has_full_window(suffixes: Suffixes) -> np.ndarray:
        return suffixes.positions + min_bytes <= ends.take(suffixes.positions)

    def iter_duplicate_positions() -> Iterator[np.ndarray]:
        last_position, last_matched = 0, False
        for suffixes in select(sort_suffixes(text, min_bytes, store), has_full_window):
            positions = np.append(last_position, suffixes.positions)
            matched = np.append(last_matched, suffixes.common >= min_bytes)
            group_heads = positions[:-1][matched[1:] & ~matched[:-1]]
            yield np.append(group_heads, positions[1:][matched[1:]])[:, None]
            last_position = positions[-1]
            last_matched = matched[-1]

    return (
        starts[:, 0]
        for starts in sort_by_position(store, iter_duplicate_positions(), len(text))
    )


def _with_spans(docs: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    keyed_docs = prefix_input_columns(docs, *document_key())
    duplicate_spans, candidate_spans = _group_segments(
        keyed_docs, min_bytes, shard_bytes
    )
    spans = duplicate_spans.union(
        _search_shards(keyed_docs, candidate_spans, min_bytes, shard_bytes)
    )
    return keyed_docs.join(_merge_spans(spans), DOCUMENT_KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _group_segments(
    keyed_docs: DataFrame, min_bytes: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact duplicate segments and the candidates for suffix array search."""
    passages = keyed_docs.select(
        *DOCUMENT_KEY, F.lit(0).alias("start"), utf8(_TEXT).alias("data")
    )
    duplicate_dfs, candidate_dfs = [], []
    for anchor_bytes in sorted(
        {min_bytes // 3 + 1, min_bytes - min_bytes // 16, min_bytes}
    ):
        segments = _with_shared_anchor(
            materialize(_segments(passages, min_bytes, anchor_bytes))
        )
        distinct_segments = materialize(
            segments.groupBy("anchor", "digest").agg(
                F.count("*").alias("copies"),
                F.max("recurs").alias("recurs"),
                F.min(F.struct(*_SPAN)).alias("span"),
            )
        )
        duplicates = segments.join(
            distinct_segments.filter("copies > 1"), ["anchor", "digest"], "left_semi"
        )
        duplicate_dfs.append(duplicates.select(*_SPAN))

        candidates = _find_candidate_spans(distinct_segments)
        is_skewed = (F.col("rival_bytes") > shard_bytes) & F.lit(
            anchor_bytes < min_bytes
        )
        candidate_dfs.append(candidates.filter(~is_skewed))
        if candidates.filter(is_skewed).isEmpty():
            break
        # Extract each skewed segment separately, so that no window is processed twice.
        passages = _extract_span_bytes(
            keyed_docs, candidates.filter(is_skewed).withColumn("shard", F.col("start"))
        )
    return _union_all(duplicate_dfs), _union_all(candidate_dfs)


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def _segments(passages: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SubstringHasher()
        for batch in batches:
            for chunk in pa.table(batch).to_batches(max_chunksize=256):
                row_segments = [
                    (row_index, segments)
                    for row_index, text in enumerate(iter_values(chunk["data"]))
                    for segments in split_into_segments(
                        text, min_bytes, anchor_bytes, hasher
                    )
                ]
                if row_segments:
                    row_indices, parts = zip(*row_segments)
                    row_indices = np.repeat(row_indices, [len(part) for part in parts])
                    starts, ends, anchor, digest, recurs = np.concatenate(parts).T
                    spans = _to_document_spans(chunk, row_indices, starts, ends)
                    yield pa.record_batch(
                        dict(spans, anchor=anchor, digest=digest, recurs=recurs)
                    )

    return passages.mapInArrow(
        segment_batches, f"{_SPAN_COLUMNS}, anchor long, digest long, recurs long"
    )


def _with_shared_anchor(segments: DataFrame) -> DataFrame:
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("recurs") + 1).alias("occurrences")
    )
    # Both join sides are materialized so that adaptive query execution can split a skewed anchor.
    shared_anchors = materialize(
        anchor_counts.filter("occurrences > 1").select("anchor")
    )
    return materialize(segments.join(shared_anchors, "anchor", "left_semi"))


def _find_candidate_spans(distinct_segments: DataFrame) -> DataFrame:
    """Return the spans of distinct segments that may share windows, with a shard key (`home`).

    Segments with the same anchor get the same key. Small groups are keyed by their first document,
    which colocates adjacent segments of near-duplicates so their overlaps are sorted only once.
    """
    first_span = F.min("span")
    document_shard_key = F.xxhash64(
        first_span["key_text"], F.shiftright(first_span["start"], _WINDOW_BITS)
    )
    anchor_groups = distinct_segments.groupBy("anchor").agg(
        ((F.min("copies") == 1) & (F.sum(F.col("recurs") + 1) > 1)).alias("undecided"),
        F.sum(F.col("span.end") - F.col("span.start")).alias("rival_bytes"),
        F.when(F.count("*") <= _MAX_COLOCATED_CANDIDATES, document_shard_key)
        .otherwise(F.xxhash64("anchor"))
        .alias("home"),
    )
    candidates = distinct_segments.join(
        materialize(anchor_groups.filter("undecided")), "anchor"
    )
    return materialize(candidates.select("span.*", "rival_bytes", "home"))


def _extract_span_bytes(keyed_docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Extract span bytes into `data`, merging overlapping spans per document and `shard`."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(max_chunksize=256):
                texts = (
                    chunk["document"].field(_TEXT).cast(pa.large_binary()).to_pylist()
                )
                passages = [
                    (row_index, shard, start, texts[row_index][start:end])
                    for row_index, doc_spans in enumerate(chunk["wanted"].to_pylist())
                    for shard, start, end in _merge_overlaps(doc_spans)
                ]
                row_indices, shards, starts, data = map(list, zip(*passages))
                keys = {name: chunk[name].take(row_indices) for name in DOCUMENT_KEY}
                yield pa.record_batch(dict(keys, shard=shards, start=starts, data=data))

    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.array("shard", "start", "end")).alias("wanted")
    )
    # Select every column so Spark can reuse the document shuffle for this join and the final one.
    return (
        keyed_docs.alias("docs")
        .join(spans_by_doc, DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, "wanted", F.struct("docs.*").alias("document"))
        .mapInArrow(
            extract_passages,
            "key_id long, key_text long, shard long, start long, data binary",
        )
    )


def _merge_overlaps(spans: list[list[int]]) -> list[list[int]]:
    merged = []
    for shard, start, end in sorted(spans):
        if merged and merged[-1][0] == shard and merged[-1][2] >= start:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([shard, start, end])
    return merged


def _search_shards(
    keyed_docs: DataFrame, candidate_spans: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    [total_bytes] = candidate_spans.agg(F.sum(F.col("end") - F.col("start"))).first()
    n_shards = (total_bytes or 0) // shard_bytes + 1
    spill_dir = scratch_path(keyed_docs.sparkSession)

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metadata_batches, lengths = [], []

        def consume_batch(batch: pa.RecordBatch) -> np.ndarray:
            data = batch["data"].to_pylist()
            metadata_batches.append(
                batch.drop_columns("data").take(np.arange(len(batch)))
            )
            lengths.extend(map(len, data))
            return np.frombuffer(b"".join(data), np.uint8)

        with SpillStore(spill_dir) as store:
            text = PagedArray(store, map(consume_batch, batches))
            passages = pa.concat_batches(metadata_batches)
            boundaries = lengths_to_offsets(lengths)
            for positions in repeated_windows(text, boundaries, min_bytes, store):
                row_indices = np.searchsorted(boundaries, positions, "right") - 1
                run_starts = np.flatnonzero(
                    run_start_mask(positions - np.arange(len(positions)) + row_indices)
                )
                starts = positions[run_starts] - boundaries[row_indices[run_starts]]
                ends = (
                    starts + np.diff(run_starts, append=len(positions)) + min_bytes - 1
                )
                yield pa.record_batch(
                    _to_document_spans(passages, row_indices[run_starts], starts, ends)
                )

    sharded_spans = candidate_spans.withColumn("shard", F.pmod("home", F.lit(n_shards)))
    return (
        _extract_span_bytes(keyed_docs, sharded_spans)
        .groupBy("shard")
        .applyInArrow(search_shard, _SPAN_COLUMNS)
    )


def _to_document_spans(
    passages: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    """Convert passage-relative offsets for the given rows to document-relative span columns."""
    offsets = passages["start"].to_numpy()[row_indices]
    keys = {name: passages[name].take(row_indices) for name in DOCUMENT_KEY}
    return dict(keys, start=offsets + starts, end=offsets + ends)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    Starts and ends are sorted independently. A gap occurs wherever a start exceeds the previous end.
    """
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("all")
    )
    endpoints = with_columns_evaluated_once(
        spans_by_doc, starts=F.sort_array("all.start"), ends=F.sort_array("all.end")
    )
    merged = F.expr("""zip_with(
            filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true)),
            filter(ends, (stop, i) -> coalesce(stop < get(starts, i + 1), true)),
            (start, stop) -> named_struct('start', start, 'end', stop)
        )""")
    return endpoints.select(*DOCUMENT_KEY, merged.alias("spans"))


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _bytes_outside_spans(whole_characters: bool) -> Column:
    """Concatenate the bytes of `data` that are not covered by `spans`."""
    data = F.col("data")

    def slice_bytes(start: Column, end: Column) -> Column:
        if whole_characters:
            start = _utf8_boundary(data, start, 1)
            end = _utf8_boundary(data, end, -1)
        return data.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    slices = F.zip_with(
        F.array_prepend("spans.end", F.lit(0).cast("long")),
        F.array_append("spans.start", F.length(data).cast("long")),
        slice_bytes,
    )
    return F.array_join(slices, "")


def _utf8_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in `direction`, skipping continuation bytes."""

    def boundary_or_null(position: Column) -> Column:
        byte = data.substr((position + 1).cast("int"), F.lit(1))
        return F.when(~byte.between(F.lit(b"\x80"), F.lit(b"\xbf")), position)

    return F.coalesce(
        *(boundary_or_null(offset + direction * step) for step in range(4)), offset
    )
