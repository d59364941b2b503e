"""Binary encoding of part names for the demand model.

Spark's trees store every feature for every row, so one-hot encoding would cost rows x parts.
Instead, a part's indicators are the bits of `part_index + 1`. Codes are unique for any number of
parts, and an unknown part is encoded as all zeros.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    getbit,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from quaywatch import schemas
from quaywatch.operators.demand import build_part_index
from quaywatch.scratch import materialize
from quaywatch.sources.tables import Table

_PARTS_SCHEMA = schemas.build_schema(part_name=schemas.TEXT, part_index=schemas.INT)


@dataclass(frozen=True)
class PartLayout:
    """A lookup table of known parts, indexed in code point order. It is joined, never collected."""

    parts: DataFrame
    part_count: int

    @classmethod
    def of(cls, df: DataFrame) -> "PartLayout":
        """Build a layout that depends only on the non-null part names in `df`."""
        parts = materialize(build_part_index(df))
        return cls(parts, parts.count())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PartLayout":
        """Load a layout written by `save`."""
        parts = Table(spark, path, _PARTS_SCHEMA).read()
        return cls(parts, parts.count())

    def save(self, path: str) -> None:
        """Save the layout, overwriting any existing one."""
        Table(self.parts.sparkSession, path, _PARTS_SCHEMA).replace(self.parts)

    @property
    def indicators(self) -> list[str]:
        """The indicator column names, least significant bit first."""
        return [f"part_bit_{bit}" for bit in range(self.part_count.bit_length())]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `part_index` (null for unknown parts) and the indicator columns."""
        code = zeroifnull(col("part_index") + 1)
        bit_cols = {
            name: getbit(code, lit(bit)) for bit, name in enumerate(self.indicators)
        }
        return df.join(self.parts, "part_name", "left").withColumns(bit_cols)

    def describe(self, df: DataFrame) -> DataFrame:
        """Report whether each distinct `part_name` is known and which indicators it sets."""
        set_bits = (
            when(col(name) == 1, str(bit)) for bit, name in enumerate(self.indicators)
        )
        return self.encode(df.select("part_name").dropna().distinct()).select(
            "part_name",
            isnotnull("part_index").alias("is_known"),
            "part_index",
            lit(len(self.indicators)).alias("indicator_count"),
            concat_ws(",", *set_bits).alias("indicators_set"),
        )
