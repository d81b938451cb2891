"""Salted joins and aggregations that spread skewed groups across many tasks.

Rows are salted by the block that their *position* (a sequence, line or cycle number) falls in.
A typical run fits in one block and adds no overhead; a very large one is split by block. A group's
lookup row is replicated only to the salts that occur in that group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from soilbreath.functions.numbers import quotient
from soilbreath.scale.scratch import materialize
from soilbreath.sources.filesystem import UNCOMPRESSED_SUFFIX

BLOCK_SIZE = 16_384
# A larger block is mostly duplicates, which get a separate shuffle that combines them map-side.
MAX_BLOCK_ROWS = BLOCK_SIZE * 9 // 8
SALT = "_salt"
_N_SALTS = 65_521
_MAX_PUSHDOWN_IDS = 200
_MAX_CATALOGUE_BYTES = 1 << 20
_MAX_CATALOGUE_ROWS = 10_000
_STORED_BYTES_PER_TASK = 4 << 20
_MAX_TASKS = 100_000
_UNKNOWN_BYTES = 2**63 - 1
_VARIABLE_WIDTH_TYPES = (ArrayType, BinaryType, MapType, StringType, StructType)

# An aggregate function that can merge its partial results (sum, min, max, bit_or), and its input.
AggregateSpec = tuple[Callable[[Column], Column], Column]


def block_index(position: Column | str) -> Column:
    """Return the block index of a position. It never decreases as the position increases."""
    return quotient(
        F.col(position) if isinstance(position, str) else position, BLOCK_SIZE
    )


def with_salt(df: DataFrame, position: Column | str) -> DataFrame:
    """Add the `SALT` column, which is 0 for all rows in a group's first block."""
    return df.withColumn(SALT, block_index(position) % _N_SALTS)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    position: Column | str,
    how: str = "inner",
    places: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join a lookup with few rows per key to `df`, whose join keys may be skewed.

    The lookup is broadcast if its size is under the session's broadcast threshold. Otherwise the
    join is salted, which reads both sides twice, so expensive inputs should be materialized. To
    read `df` only once, pass `places`: a cheaper table of keys and positions covering its blocks.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    salted_lookup = _replicate_by_salt(lookup, keys, with_salt(places or df, position))
    return with_salt(df, position).join(salted_lookup, [*keys, SALT], how).drop(SALT)


def join_catalogue(df: DataFrame, catalogue: DataFrame, key: str) -> DataFrame:
    """Inner-join a small reference table, such as the gas catalogue.

    A shuffle on so few keys would have almost no parallelism, so a catalogue confirmed to be small
    is broadcast even if the session has disabled automatic broadcast joins.
    """
    is_small = (
        _estimated_bytes(catalogue) <= _MAX_CATALOGUE_BYTES
        or catalogue.offset(_MAX_CATALOGUE_ROWS).isEmpty()
    )
    return df.join(F.broadcast(catalogue) if is_small else catalogue, key)


def filter_by_ids(df: DataFrame, ids: DataFrame, position: Column | str) -> DataFrame:
    """Return the rows that match `ids`, a single column of distinct integers.

    A small set of IDs is pushed down as an IN filter, so the scan skips non-matching row groups.
    """
    [id_col] = ids.columns
    id_rows = ids.take(_MAX_PUSHDOWN_IDS + 1)
    if len(id_rows) > _MAX_PUSHDOWN_IDS:
        return join_lookup(df, ids, [id_col], position, "left_semi")
    return df.filter(F.col(id_col).isin([row[0] for row in id_rows]))


def partition_and_join(
    salted_df: DataFrame, lookup: DataFrame, keys: Sequence[str], salts: DataFrame
) -> DataFrame:
    """Inner-join a lookup to salted rows, leaving the result partitioned by `keys` and `SALT`.

    This takes one shuffle regardless of the lookup's size. Later windows and aggregations whose
    keys include these columns need no further shuffle. `salts` must contain every combination of
    keys and salt in `salted_df`.
    """
    if fits_broadcast(lookup):
        return salted_df.repartition(*keys, SALT).join(F.broadcast(lookup), list(keys))
    # Use a shuffled hash join so that tasks don't have to sort all their rows.
    return salted_df.join(
        _replicate_by_salt(lookup, keys, salts).hint("shuffle_hash"), [*keys, SALT]
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column | str,
    source: DataFrame | None = None,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add each group's aggregates to its rows, like an unordered window over non-null `keys`.

    `source` is an optional cheaper table with the same keys, positions and aggregates as `df`.
    """
    partial_aggs = (
        with_salt(df if source is None else source, position)
        .groupBy(*keys, SALT)
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            ]
        )
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_func(F.col(name)).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return with_salt(df, position).join(group_aggs, [*keys, SALT]).drop(SALT)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], position: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `max_rows` rows and larger groups (None if there are none).

    The first DataFrame can safely be collected into one array per group.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    large_groups = materialize(group_sizes.filter(F.col("_size") > max_rows))
    if large_groups.isEmpty():
        return df, None
    joined_df = join_lookup(df, large_groups, keys, position, "left")
    return (
        joined_df.filter("_size IS NULL").drop("_size"),
        materialize(joined_df.filter("_size IS NOT NULL").drop("_size")),
    )


def repartition_by_input_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, with one partition for every few megabytes of source data.

    Spark sizes partitions by shuffle bytes, which is far too coarse for rows that explode later.
    """
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        plan_leaves.apply(i).stats().sizeInBytes() for i in range(plan_leaves.size())
    )
    if input_bytes >= _UNKNOWN_BYTES:
        return df.repartition(*keys)
    n_tasks = min(input_bytes // _STORED_BYTES_PER_TASK, _MAX_TASKS)
    return df.repartition(
        max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size in memory is within `spark.sql.autoBroadcastJoinThreshold`.

    Compressed files can hold any number of rows, so a table that merely looks small is measured.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if _estimated_bytes(df) > threshold:
        return False
    is_uncompressed = all(
        file.rpartition("/")[0].endswith(UNCOMPRESSED_SUFFIX)
        for file in df.inputFiles()
    )
    return is_uncompressed or _measured_bytes(df) <= threshold


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def _measured_bytes(df: DataFrame) -> int:
    variable_widths = [
        F.zeroifnull(F.octet_length(F.col(f"`{field.name}`").cast("string")))
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    row_bytes = sum(variable_widths, F.lit(8 + 8 * len(df.columns)).cast("long"))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _replicate_by_salt(
    lookup: DataFrame, keys: Sequence[str], salts: DataFrame
) -> DataFrame:
    # The merge hint stops Spark from broadcasting the lookup based on its compressed size.
    nonzero_salts = (
        salts.filter(F.col(SALT) != 0).select(*keys, SALT).distinct().hint("merge")
    )
    return lookup.withColumn(SALT, F.lit(0)).unionByName(
        nonzero_salts.join(lookup, list(keys))
    )
