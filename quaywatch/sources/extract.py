"""Readers that apply the validation rules to the daily raw extract."""

from pyspark.sql import DataFrame, SparkSession

from quaywatch.operators import validation
from quaywatch.sources.inputs import read_input


def read_tagged_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw extract and tag each row with its rejection reason, if any."""
    return validation.apply_validation_rules(
        read_input(spark, data_dir, "raw_shipments")
    )


def read_valid_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw extract and return the rows that pass validation, cast to their declared types."""
    return validation.valid_rows(read_tagged_extract(spark, data_dir))
