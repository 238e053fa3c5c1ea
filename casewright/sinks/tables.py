"""Incrementally updated, merge-on-read Parquet tables.

Each batch commits only its own rows as a new version, so write cost is independent of table size. Reads merge the
batches. To keep reads cheap, the table is periodically compacted into a full snapshot, but only once the new batches
are at least as large as the base version. This keeps the total rewrite cost proportional to the data added.
"""

import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank

from casewright.operators.joins import null_safe_join, skew_join
from casewright.operators.sizing import estimate_size_bytes
from casewright.sinks.versions import FULL, Version, VersionedFolder

VERSION_COLUMN = "_version"
COMPACT_AFTER_BATCHES = 32


class AppendOnlyTable:
    """An append-only table. Batches with an already committed ID are skipped, so replays are idempotent."""

    def __init__(self, spark: SparkSession, path: str, fold_after: int | None = None):
        self.spark = spark
        self.path = path
        self._folder = VersionedFolder(spark, path)
        self._fold_after = fold_after
        self._schema = None

    def exists(self, before: str | None = None) -> bool:
        """Return whether the table has any commits, optionally counting only those ``before`` the given batch."""
        return bool(self._live_versions(before))

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return [
            version.label for version in self._folder.committed if version.label != FULL
        ]

    def holds(self, batch_id: str) -> bool:
        """Return whether the given batch has been committed."""
        return batch_id in self.batches()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self._write(df, FULL)
        return self.read()

    def add(self, df: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Commit ``df`` as a batch, unless ``batch_id`` is already committed, and return the stored batch."""
        batch_id = batch_id or uuid.uuid4().hex
        if batch_id == FULL:
            raise ValueError(f"{FULL!r} cannot name a batch")
        if not self.holds(batch_id):
            self._write(df, batch_id)
            if self._is_worth_folding():
                self.replace(self.read())
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows written by one committed batch."""
        versions = [
            version for version in self._folder.committed if version.label == batch_id
        ]
        return self._scan(versions).drop(VERSION_COLUMN)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot ``before`` the given batch. Later commits don't affect it."""
        versions = self._live_versions(before)
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return (
            self._fold(versions) if len(versions) > 1 else self._scan(versions)
        ).drop(VERSION_COLUMN)

    def _is_worth_folding(self) -> bool:
        base, *deltas = self._live_versions()
        if not self._fold_after or not deltas or len(deltas) % self._fold_after:
            return False
        return estimate_size_bytes(self._scan(deltas)) >= estimate_size_bytes(
            self._scan([base])
        )

    def _fold(self, versions: list[Version]) -> DataFrame:
        return self._scan(versions)

    def _live_versions(self, before: str | None = None) -> list[Version]:
        committed = list(
            takewhile(lambda version: version.label != before, self._folder.committed)
        )
        base_index = max(
            (i for i, version in enumerate(committed) if version.label == FULL),
            default=0,
        )
        return committed[base_index:]

    def _scan(self, versions: list[Version]) -> DataFrame:
        self._schema = (
            self._schema
            or self.spark.read.parquet(self._live_versions()[0].path).schema
        )
        return self.spark.read.schema(self._schema).parquet(
            *[version.path for version in versions]
        )

    def _write(self, df: DataFrame, label: str) -> None:
        with self._folder.new_version(label) as version:
            versioned_df = df.withColumn(VERSION_COLUMN, lit(version.number))
            versioned_df.write.parquet(version.path)
        if len(self._live_versions()) == 1:
            self._schema = versioned_df.schema


class UpsertTable(AppendOnlyTable):
    """A table with upsert semantics: a batch's rows for a key replace all earlier rows for that key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        fold_after: int = COMPACT_AFTER_BATCHES,
    ):
        super().__init__(spark, path, fold_after)
        self.key = list(key)

    def _fold(self, versions: list[Version]) -> DataFrame:
        base_df = self._scan(versions[:1])
        updates_df = self._scan(versions[1:])
        unchanged_df = null_safe_join(
            base_df, updates_df.select(*self.key), self.key, "left_anti"
        )
        if len(versions) > 2:
            version_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(desc(VERSION_COLUMN))
            )
            updates_df = (
                updates_df.withColumn("_age", version_rank)
                .filter("_age = 1")
                .drop("_age")
            )
        return unchanged_df.unionByName(updates_df)


def make_combiner(
    key: Sequence[str], **aggregations: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that groups by ``key`` and applies each column's aggregation, e.g. ``F.sum`` or ``F.min``."""
    return lambda df: df.groupBy(*key).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
    )


class SummaryTable(AppendOnlyTable):
    """A table of partial aggregates that ``combine`` merges into one row per key, regardless of batch order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        fold_after: int = COMPACT_AFTER_BATCHES,
    ):
        super().__init__(spark, path, fold_after)
        self.combine = combine

    def add(self, df: DataFrame, batch_id: str | None = None) -> DataFrame:
        return super().add(self.combine(df), batch_id)

    def read_keys(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """Read the aggregates matching ``keys`` from the latest snapshot, or the one ``before`` the given batch."""
        versions = self._live_versions(before)
        if not versions:
            return self.read().limit(0)
        stored_df = self._scan(versions).drop(VERSION_COLUMN)
        return self.combine(skew_join(stored_df, keys, keys.columns, "left_semi"))

    def _fold(self, versions: list[Version]) -> DataFrame:
        return self.combine(self._scan(versions).drop(VERSION_COLUMN))
