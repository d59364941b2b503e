"""Parquet tables that are overwritten in full, by run or by date partition."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from quaywatch.schemas import conform_to_schema
from quaywatch.session import defaults
from quaywatch.sources import files

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class TableNotReady(RuntimeError):
    """Raised when a table was never written or its last write did not complete."""


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. The always-false filter lets the optimizer eliminate joins with it."""
    return conform_to_schema(spark.range(0).select(), schema).filter("false")


def _read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    # Cap listing parallelism; by default Spark would launch one task per date partition.
    with defaults(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def create_partitioned_writer(
    df: DataFrame, partition_by: str | None
) -> DataFrameWriter:
    """Return a writer for `df`, partitioned by `partition_by` if given."""
    if not partition_by:
        return df.write
    # Rebalance to coalesce small partitions and split large ones, avoiding a file per task per partition.
    return df.hint("rebalance", partition_by).write.partitionBy(partition_by)


@dataclass(frozen=True)
class Table:
    """A full-refresh Parquet table with a declared schema."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether the `_SUCCESS` marker exists. A partially written table counts as missing."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        return _read_parquet(self.spark, self.schema, self._finished_path())

    def read_as_stored(self) -> DataFrame:
        """Read the table with the schema inferred from its files, which may have drifted."""
        return self.spark.read.parquet(self._finished_path())

    def replace(self, df: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Overwrite the table with `df` and read it back.

        Columns are matched by name to `schema`, which defaults to the declared schema. An existing
        table stays in place until the write completes, and is then archived.
        """
        schema = schema or self.schema
        writer = create_partitioned_writer(
            conform_to_schema(df, schema), self.partition_by
        )
        with files.replacing(self.spark, self.path) as staging_path:
            writer.option(_SUCCESS_MARKER_SETTING, "true").parquet(staging_path)
        return _read_parquet(self.spark, schema, self.path)

    def load(self, df: DataFrame) -> DataFrame:
        """Overwrite the data, preserving the stored schema. A new table uses the declared schema."""
        return self.replace(
            df, self.read_as_stored().schema if self.exists() else self.schema
        )

    def _finished_path(self) -> str:
        if not self.exists():
            raise TableNotReady(f"{self.path} is missing or was not written to the end")
        return self.path


@dataclass(frozen=True)
class AppendTable:
    """A table that appends one partition per run or micro-batch.

    Appends are idempotent: reusing a partition value overwrites it, so retries never duplicate rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    label: str

    def entry(self, partition_value: object) -> Table:
        """Return the partition for one run or micro-batch as a `Table`."""
        return Table(
            self.spark, f"{self.path}/{self.label}={partition_value}", self.schema
        )

    def append(self, df: DataFrame, partition_value: object) -> DataFrame:
        """Write `df` to the given partition, even if it is empty, and read it back."""
        return self.entry(partition_value).replace(df)

    def read_previous(self, partition_value: object) -> DataFrame:
        """Read the last completed partition that sorts lexicographically before `partition_value`, if any."""
        partition_name = f"{self.label}={partition_value}"
        prior_paths = [
            path
            for path in self._finished_folders()
            if path.rpartition("/")[2] < partition_name
        ]
        if not prior_paths:
            return empty(self.spark, self.schema)
        return _read_parquet(self.spark, self.schema, max(prior_paths))

    def exists(self) -> bool:
        """Return whether any append has completed."""
        return bool(self._finished_folders())

    def read(self) -> DataFrame:
        """Read all completed partitions, or return an empty DataFrame if there are none."""
        partition_paths = self._finished_folders()
        if not partition_paths:
            return empty(self.spark, self.schema)
        return _read_parquet(self.spark, self.schema, *partition_paths)

    def _finished_folders(self) -> list[str]:
        markers = files.glob_paths(self.spark, f"{self.path}/{self.label}=*/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by a date column, where one write can overwrite many partitions."""

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str

    def days(self) -> set[date]:
        """Return the dates of the existing partitions."""
        partition_names = files.list_names(self.spark, self.path)
        return {date.fromisoformat(name.partition("=")[2]) for name in partition_names}

    def read(self) -> DataFrame:
        """Read all partitions, or return an empty DataFrame if there are none."""
        if not self.days():
            return empty(self.spark, self.schema)
        return _read_parquet(self.spark, self.schema, self.path)

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for `days` with `df`, leaving other partitions unchanged."""
        existing_days = self.days().intersection(days)
        writer = create_partitioned_writer(
            conform_to_schema(df, self.schema), self.date_column
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC").parquet(
            self.path
        )
        if existing_days:
            # Dynamic partition overwrite skips dates with no incoming rows, so truncate those explicitly.
            written_days = {
                day for (day,) in df.select(self.date_column).distinct().collect()
            }
            for day in existing_days - written_days:
                self._blank(day)

    def _blank(self, day: date) -> None:
        empty_df = empty(self.spark, self.schema).drop(self.date_column)
        Table(
            self.spark, f"{self.path}/{self.date_column}={day}", empty_df.schema
        ).replace(empty_df)
