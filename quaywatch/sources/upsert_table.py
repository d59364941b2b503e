"""A merge-on-read Parquet table that supports upserts by key without a full rewrite each time."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quaywatch.operators.relational import (
    get_max_row_per_key,
    null_safe_anti_join,
    union_all,
)
from quaywatch.schemas import conform_to_schema
from quaywatch.sources import files
from quaywatch.sources.tables import empty, create_partitioned_writer


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its data folders, base first, and writer-supplied metadata (`notes`)."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, stored as a base folder plus a few delta folders.

    An upsert writes only the changed rows to a new delta folder, then records a commit. Readers
    use the latest commit, so a failed write leaves the previous snapshot intact. Commit metadata
    (`notes`) lets a job save its progress atomically with the data. Once there are `max_changes`
    delta folders, the next upsert first compacts the newest folders.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    max_changes: int = 8
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._last_commit().number > 0

    def notes(self) -> dict:
        """Return the metadata of the latest commit."""
        return self._last_commit().notes

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Read the current snapshot, pushing an optional filter on the key columns down to the scans."""
        return self._merged(self._last_commit().folders, key_filter)

    def replace(self, rows: DataFrame, **notes: object) -> None:
        """Overwrite the table with `rows`."""
        self._commit(self._last_commit(), [self._write(rows)], notes)

    def upsert(self, rows: DataFrame, **notes: object) -> None:
        """Insert `rows`, replacing existing rows with the same key. Keys must be unique within `rows`."""
        last_commit = self._last_commit()
        folders = (
            self._fold(last_commit.folders)
            if len(last_commit.folders) > self.max_changes
            else last_commit.folders
        )
        self._commit(last_commit, [*folders, self._write(rows)], notes)

    def unused_folders(self) -> list[str]:
        """Return the folders not referenced by the latest commit, for a retention job to delete."""
        active_folders = self._last_commit().folders
        all_folders = files.list_names(self.spark, f"{self.path}/data")
        return [
            self._folder(name) for name in all_folders if name not in active_folders
        ]

    def _fold(self, folders: Sequence[str]) -> list[str]:
        """Compact the newest folders. A large folder is rewritten only once its deltas reach its size."""
        sizes = [
            files.get_total_bytes(self.spark, self._folder(name)) for name in folders
        ]
        last_pair_start = len(folders) - 2
        candidate_starts = (
            i for i in range(last_pair_start) if sizes[i] <= sum(sizes[i + 1 :])
        )
        start = next(candidate_starts, last_pair_start)
        return [*folders[:start], self._write(self._merged(folders[start:]))]

    def _merged(
        self, folders: Sequence[str], key_filter: Column | str = "true"
    ) -> DataFrame:
        if not folders:
            return empty(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        base_df, *deltas = (
            reader.parquet(self._folder(name)).filter(key_filter) for name in folders
        )
        if not deltas:
            return base_df
        ranked_deltas = (
            df.withColumn("_commit", lit(rank)) for rank, df in enumerate(deltas)
        )
        changes_df = union_all(ranked_deltas)
        # Spark knows the size of the delta files, so it shuffles the base only if they are large.
        unchanged_df = null_safe_anti_join(base_df, changes_df, self.key)
        latest_df = (
            get_max_row_per_key(changes_df, self.key, ["_commit"])
            if len(deltas) > 1
            else changes_df
        )
        return unchanged_df.unionByName(latest_df.drop("_commit"))

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _write(self, rows: DataFrame) -> str:
        folder_name = uuid4().hex
        writer = create_partitioned_writer(
            conform_to_schema(rows, self.schema), self.partition_by
        )
        writer.parquet(self._folder(folder_name))
        return folder_name

    def _record_path(self, commit_number: int) -> str:
        return f"{self.path}/commits/{commit_number:010d}.json"

    def _last_commit(self) -> Commit:
        """Find the latest commit. Numbers are contiguous, so exponential search avoids a listing."""

        def is_missing(commit_number: int) -> bool:
            return not files.exists(self.spark, self._record_path(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        last_number = bisect_left(range(1, upper_bound), True, key=is_missing)
        if last_number == 0:
            return Commit()
        return Commit(**files.read_record(self.spark, self._record_path(last_number)))

    def _commit(self, last_commit: Commit, folders: list[str], notes: dict) -> None:
        commit = Commit(last_commit.number + 1, folders, notes)
        files.write_record(self.spark, self._record_path(commit.number), asdict(commit))
