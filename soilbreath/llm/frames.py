"""DataFrame and column helpers shared by the text operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies documents even if ids are null or reused. Only duplicates share it.
DOCUMENT_KEY = ["key_id", "key_text"]
_INPUT_PREFIX = "input_"


def document_key() -> list[Column]:
    """Build the `DOCUMENT_KEY` columns from `doc_id` and `text`."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("key_id"),
        F.xxhash64("text").alias("key_text"),
    ]


def or_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def utf8(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return or_empty(column).cast("binary")


def prefix_input_columns(df: DataFrame, *temp_cols: Column | str) -> DataFrame:
    """Prefix the input column names to avoid collisions, and append `temp_cols`."""
    return df.select(
        *(_quoted_col(name).alias(prefixed_name(name)) for name in df.columns),
        *temp_cols
    )


def prefixed_name(name: str) -> str:
    """Return the name of an input column after `prefix_input_columns`."""
    return _INPUT_PREFIX + name


def restore_input_columns(df: DataFrame, **outputs: Column) -> DataFrame:
    """Undo `prefix_input_columns` and add `outputs`, replacing input columns of the same name."""
    inputs = {
        name.removeprefix(_INPUT_PREFIX): _quoted_col(name)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    }
    columns = {
        name.lower(): value.alias(name) for name, value in (inputs | outputs).items()
    }
    return df.select(*columns.values())


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns in order, evaluating each exactly once per row.

    Catalyst inlines an ordinary column into the lambda that uses it, which would rebuild a whole
    array for every element. It never inlines across a generator, so a single-row explode acts as
    an optimization barrier.
    """
    for name, value in columns.items():
        df = (
            df.withColumn(name, value)
            .withColumn("once", F.explode(F.lit([0])))
            .drop("once")
        )
    return df


def long_array(values: Iterable[int]) -> Column:
    """Build a literal `array<long>` without a JVM call per element. `values` must be non-empty."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def indices(count: Column) -> Column:
    """Return the array `[0, ..., count - 1]`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def search_steps(size: Column) -> Column:
    """Return the descending powers of two `count_below` needs to search an array of this size."""
    bits = F.sequence(F.floor(F.log2(size + 1)).cast("int"), F.lit(0), F.lit(-1))
    return F.transform(bits, lambda bit: shift_left(F.lit(1), bit))


def count_below(sorted_array: Column, bound: Column, steps: Column) -> Column:
    """Count the elements of a sorted array that are less than `bound`, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        candidate = count.bitwiseOR(step)
        return F.when(
            F.try_element_at(sorted_array, candidate) < bound, candidate
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def shift_left(value: Column, bits: Column) -> Column:
    """Apply `shiftleft` with the shift amount given as a column."""
    return F.call_function("shiftleft", value, bits)


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string maps to `fold`. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def stable_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of at most `limit` distinct rows, selected by key hash.

    A plain top-k would fetch `limit` rows from every partition. Counting the rows first gives a
    hash threshold that filters out unlikely candidates before the sort.
    """
    key_hash, n_rows = F.xxhash64(*keys), df.count()
    fraction = min(1.0, (2 * limit + 100) / max(n_rows, 1))
    candidates = df.filter(key_hash <= int(fraction * 2**64) - 2**63 - 1).distinct()
    return candidates.orderBy(key_hash, *keys).limit(limit)
