"""A versioned Parquet result table with atomic commits."""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from soilbreath.scale.salting import join_lookup
from soilbreath.sources.filesystem import (
    UNCOMPRESSED_SUFFIX,
    exists,
    publish_text,
    read_small_text,
    write_splittable,
)

_ROWS = "rows"
_KEYS = f"keys{UNCOMPRESSED_SUFFIX}"
_PARTS_PER_FOLD = 8


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table first, so this write was not committed."""


class _Part(NamedTuple):
    """A folder with the rows and any tombstones (deleted keys) of consecutive commits."""

    name: str
    last_commit: int
    has_keys: bool
    times_folded: int


class _Version(NamedTuple):
    number: int = 0
    parts: Sequence[_Part] = ()
    label: str = ""

    @property
    def last_commit(self) -> int:
        return self.parts[-1].last_commit if self.parts else 0


class StoredTable:
    """A table of append-only Parquet folders. Manifests in `versions/` list the active ones.

    A write commits by claiming the next version number, which only one writer can do. A job that
    fails before then leaves the table unchanged, and files are never overwritten or deleted. A
    commit with the same `label` as the last labelled one is skipped, so replays are idempotent.

    Streams commit indefinitely, so `folds_itself` enables auto-compaction, which merges every eight
    folders of the same compaction level into one. A read after n commits then opens about log n
    folders.
    """

    def __init__(self, spark: SparkSession, path: str, folds_itself: bool = False):
        self.spark = spark
        self.path = path
        self._folds_itself = folds_itself
        self._schemas: dict[str, StructType] = {}
        self._version = _Version()

    def exists(self) -> bool:
        """Check whether anything has been committed, even an empty table."""
        return bool(self._latest().parts)

    def read(self) -> DataFrame:
        """Return the current snapshot. Later commits don't affect the returned DataFrame."""
        return self._live_rows(self._existing_parts()).drop("_commit")

    def last_added(self) -> DataFrame:
        """Return the rows added by the latest commit."""
        last_part = self._existing_parts()[-1]
        return (
            self._scan(_ROWS, [last_part])
            .filter(f"_commit = {last_part.last_commit}")
            .drop("_commit")
        )

    def replace_all(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        self._commit(df, None, "", keep_earlier=False)
        return self.read()

    def replace(self, delete_keys: DataFrame, df: DataFrame, label: str = "") -> None:
        """Upsert atomically: delete the stored rows that match `delete_keys` and insert `df`.

        `delete_keys` must have the same columns on every call and must not contain nulls.
        """
        self._commit(df, delete_keys, label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows to the table."""
        self._commit(df, None, label)

    def compact(self) -> list[str]:
        """Compact all folders into one and return the replaced paths. Allows concurrent writes."""
        parts = self._existing_parts()
        self._fold(parts, are_oldest=True)
        return [f"{self.path}/data/{part.name}" for part in parts]

    def _commit(
        self,
        df: DataFrame,
        tombstones: DataFrame | None,
        label: str,
        keep_earlier: bool = True,
    ) -> None:
        base = self._latest()
        if label and label == base.label:
            return
        commit_col = {"_commit": F.lit(base.last_commit + 1).cast("long")}
        tombstones = (
            tombstones.withColumns(commit_col)
            if tombstones is not None and base.parts
            else None
        )
        part = self._write(
            df.withColumns(commit_col), tombstones, base.last_commit + 1, 0
        )

        def add_part(current: _Version) -> _Version | None:
            if current.last_commit != base.last_commit:
                return None
            parts = [*current.parts, part] if keep_earlier else [part]
            return current._replace(parts=parts, label=label or current.label)

        self._publish(add_part)
        if self._folds_itself:
            self._fold_newest()

    def _fold_newest(self) -> None:
        while (
            len(latest_parts := self._version.parts[-_PARTS_PER_FOLD:])
            == _PARTS_PER_FOLD
        ):
            if latest_parts[0].times_folded > latest_parts[-1].times_folded:
                break
            self._fold(
                latest_parts, are_oldest=len(self._version.parts) == _PARTS_PER_FOLD
            )

    def _fold(self, parts: Sequence[_Part], are_oldest: bool) -> None:
        tombstones = None if are_oldest else self._withdrawals(parts)
        compaction_level = max(part.times_folded for part in parts) + 1
        compacted_part = self._write(
            self._live_rows(parts), tombstones, parts[-1].last_commit, compaction_level
        )

        def replace_parts(current: _Version) -> _Version | None:
            if not set(parts) <= set(current.parts):
                return None
            other_parts = [part for part in current.parts if part not in parts]
            return current._replace(
                parts=sorted(
                    [*other_parts, compacted_part], key=lambda p: p.last_commit
                )
            )

        self._publish(replace_parts)

    def _write(
        self,
        df: DataFrame,
        tombstones: DataFrame | None,
        last_commit: int,
        compaction_level: int,
    ) -> _Part:
        name = f"{last_commit:010d}-{uuid.uuid4().hex[:12]}"
        for kind, table in {_ROWS: df, _KEYS: tombstones}.items():
            if table is not None:
                write_splittable(table, f"{self.path}/data/{name}/{kind}")
                self._schemas[kind] = table.schema
        return _Part(name, last_commit, tombstones is not None, compaction_level)

    def _publish(self, update: Callable[[_Version], _Version | None]) -> None:
        """Commit `update` on the latest version, with retries. `update` returns None on conflict."""
        while new_version := update(self._latest()):
            new_version = new_version._replace(number=new_version.number + 1)
            if publish_text(
                self.spark,
                self._version_path(new_version.number),
                json.dumps(new_version),
            ):
                self._version = new_version
                return
        raise ConcurrentWriteError(f"another writer changed {self.path} first")

    def _latest(self) -> _Version:
        """Find the latest version. Numbers are contiguous, so exponential search avoids listing."""
        number, step = self._version.number, 1
        while exists(self.spark, self._version_path(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * exists(self.spark, self._version_path(number + step))
        if number != self._version.number:
            _, parts, label = json.loads(
                read_small_text(self.spark, self._version_path(number))
            )
            self._version = _Version(number, [_Part(*part) for part in parts], label)
        return self._version

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _existing_parts(self) -> Sequence[_Part]:
        if not (parts := self._latest().parts):
            raise FileNotFoundError(f"no stored table at {self.path}")
        return parts

    def _live_rows(self, parts: Sequence[_Part]) -> DataFrame:
        df = self._scan(_ROWS, parts)
        tombstones = self._withdrawals(parts[1:])
        if tombstones is None:
            return df
        delete_commits = tombstones.withColumnRenamed("_commit", "_since")
        join_keys = tombstones.drop("_commit").columns
        salt_position = F.xxhash64("_metadata.file_path").bitwiseXOR(
            F.col("_metadata.row_index")
        )
        return (
            join_lookup(
                df.withColumn("_place", salt_position),
                delete_commits,
                join_keys,
                "_place",
                "left",
            )
            .filter("_since IS NULL OR _commit >= _since")
            .select(df.columns)
        )

    def _withdrawals(self, parts: Sequence[_Part]) -> DataFrame | None:
        """Return the tombstones in these parts: each key with the last `_commit` to delete it."""
        if not (tombstone_parts := [part for part in parts if part.has_keys]):
            return None
        tombstones = self._scan(_KEYS, tombstone_parts)
        return tombstones.groupBy(tombstones.drop("_commit").columns).agg(
            F.max("_commit").alias("_commit")
        )

    def _scan(self, kind: str, parts: Sequence[_Part]) -> DataFrame:
        folders = [f"{self.path}/data/{part.name}/{kind}" for part in parts]
        if kind not in self._schemas:
            self._schemas[kind] = self.spark.read.parquet(folders[-1]).schema
        return self.spark.read.schema(self._schemas[kind]).parquet(*folders)
