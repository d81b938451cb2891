"""Streaming deduplication of readings, regardless of how late or how often duplicates arrive."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from soilbreath.operators.feed import READING_KEY
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each reading once, in the batch where it first arrives.

    On a stream, Spark drops duplicates only after the shuffle, so an analyser that keeps resending
    one reading would create a hot key. Deduplicating each Arrow batch first limits this skew.
    """
    return stream.mapInArrow(_deduplicate_within_batches, stream.schema).dropDuplicates(
        READING_KEY
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_duplicate = batch.select(READING_KEY).to_pandas().duplicated()
        yield batch.filter(pa.array(~is_duplicate))
