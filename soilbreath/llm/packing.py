"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into as many full-length pieces as possible, and the remainder is split by
the binary representation of its length. Each piece becomes one sequence, bucketed by length. No
sequence crosses a document boundary or needs padding.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.llm.arrays import CHUNK_ROWS, iter_values
from soilbreath.llm.frames import (
    or_empty,
    restore_input_columns,
    prefix_input_columns,
    prefixed_name,
)
from soilbreath.llm.tokenizing import BatchEncoder
from soilbreath.scale.scratch import materialize
from soilbreath.scale.shipping import register_pickle_by_value
from soilbreath.sources.filesystem import read_small_text

register_pickle_by_value(__name__)

MAX_LENGTH = 1024
_GROUPS_PER_BUCKET = 4096
_PIECE_COLUMNS = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_PIECE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("token_ids", pa.binary())]
)


def pack(
    docs: DataFrame, tokenizer_path: str, max_length: int = MAX_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Split documents with `decompose` and assign sequence ids with `bucket_sequences`."""
    return bucket_sequences(decompose(docs, tokenizer_path, max_length, eos_id))


def decompose(
    docs: DataFrame, tokenizer_path: str, max_length: int = MAX_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_id` and split it into pieces, without a shuffle.

    The output has only `doc_id`, `start` and `length` in tokens, `doc_tokens`, and `token_ids` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing
    `eos_id`. Rows are processed independently, even with null or duplicate ids. An empty input
    returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    tokenizer_json = read_small_text(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer_json)
        for batch in batches:
            encoded = zip(
                iter_values(batch["doc_id"]), encoder.encode(batch["text"]), strict=True
            )
            while chunk := list(islice(encoded, CHUNK_ROWS)):
                columns = zip(*_pieces(chunk, max_length, eos_id))
                yield pa.record_batch(
                    [list(column) for column in columns], schema=_PIECE_SCHEMA
                )

    text = F.make_valid_utf8(or_empty("text")).cast("binary").alias("text")
    return docs.select("doc_id", text).mapInArrow(tokenize_and_split, _PIECE_COLUMNS)


def bucket_sequences(pieces: DataFrame) -> DataFrame:
    """Add `bucket` (log2 of the length), `sequence_id` and `offset` (always 0) to each piece.

    Ids are contiguous from 0 and ordered by bucket, longest first, so any id range within a bucket
    is a batch of equal-length sequences. The order within a bucket is pseudorandom but
    deterministic. Each bucket is salted into thousands of groups that are numbered in parallel to
    avoid skew, since one length may account for most of the tokens.
    """
    salted = prefix_input_columns(
        materialize(pieces),
        F.bit_count(F.col("length") - 1).alias("bucket"),
        F.pmod(
            F.xxhash64("doc_id", "start", "doc_tokens"), F.lit(_GROUPS_PER_BUCKET)
        ).alias("lot"),
    )
    # This global window sees at most `_GROUPS_PER_BUCKET` rows per bucket, for any corpus size.
    cumulative_window = Window.orderBy(F.desc("bucket"), "lot")
    group_offsets = (
        salted.groupBy("bucket", "lot")
        .count()
        .select(
            "bucket",
            "lot",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("first_id"),
        )
    )
    key_cols = [prefixed_name(name) for name in ("start", "doc_id", "doc_tokens")]
    group_window = Window.partitionBy("bucket", "lot").orderBy(
        F.xxhash64(*key_cols), *key_cols
    )
    numbered = salted.withColumn("place", F.row_number().over(group_window) - 1)
    return restore_input_columns(
        numbered.join(F.broadcast(group_offsets), ["bucket", "lot"]),
        sequence_id=F.col("first_id") + F.col("place"),
        offset=F.lit(0).cast("long"),
        bucket=F.col("bucket"),
    )


def piece_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Decompose `n_tokens` into powers of two no larger than `max_length`, in descending order."""
    n_full, remainder = divmod(n_tokens, max_length)
    powers = (1 << bit for bit in reversed(range(remainder.bit_length())))
    return [max_length] * n_full + [power for power in powers if remainder & power]


def _pieces(
    documents: Iterable[tuple[int | None, np.ndarray]], max_length: int, eos_id: int
) -> Iterator[tuple]:
    for doc_id, token_ids in documents:
        token_ids = np.append(token_ids, token_ids.dtype.type(eos_id))
        start = 0
        for length in piece_lengths(len(token_ids), max_length):
            yield doc_id, start, length, len(token_ids), token_ids[
                start : start + length
            ].tobytes()
            start += length
