"""Declarative data tests. Each finds the failing rows or values and passes if there are none."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from quaywatch.operators.relational import union_all
from quaywatch.operators.skew import dimension_join
from quaywatch.scratch import materialize


@dataclass(frozen=True)
class ColumnTests:
    """Constraints on one column. `parent` is the model that it references as a foreign key."""

    model: str
    column: str
    not_null: bool = False
    unique: bool = False
    accepted: Sequence[str] = ()
    parent: str | None = None

    def domain(self) -> tuple[str, str]:
        """Return the (model, column) that this column references, or its own without a parent."""
        return self.parent or self.model, self.column

    def needs_values(self) -> bool:
        """Return whether any test needs the column's values rather than just a null check."""
        return bool(self.unique or self.accepted or self.parent)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("row_count"))
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values, with their row counts."""
    return _value_counts(df, column).filter(col("row_count") > 1)


def check_accepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return the non-null values that are not in `accepted`, with their row counts."""
    return _value_counts(df.filter(~col(column).isin(*accepted)), column)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in `columns`, naming it in a leading `failed_column`."""
    null_cols = array_compact(array(*(when(isnull(name), name) for name in columns)))
    has_null = " OR ".join(f"`{name}` IS NULL" for name in columns)
    return df.filter(has_null).select(explode(null_cols).alias("failed_column"), "*")


def check_relationships(
    child_df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    """Return the child rows whose non-null `column` has no match in the same parent column.

    Orphan keys are computed first. As long as there are few, the child rows are never shuffled.
    """
    non_null_df = child_df.filter(isnotnull(column))
    orphan_keys_df = materialize(
        non_null_df.select(column).distinct().join(parent_df, column, "left_anti")
    )
    return dimension_join(non_null_df, orphan_keys_df, column, "left_semi").select(
        *child_df.columns
    )


class _ValueCounts:
    """Per-model counts of each tested value, computed with one scan per model and one shuffle.

    Each model in a domain gets its own count column, with the parent in slot 0. Foreign keys can
    therefore be checked without a join, and partial aggregation collapses hot keys before the
    shuffle.
    """

    def __init__(self, suite: Sequence[ColumnTests]):
        self.members: dict[tuple[str, str], list[str]] = {}
        for tests in suite:
            models = self.members.setdefault(
                tests.domain(), [tests.parent or tests.model]
            )
            if tests.model not in models:
                models.append(tests.model)
        self.numbers = {
            domain: domain_id for domain_id, domain in enumerate(self.members)
        }
        self.by_value = {tests.domain() for tests in suite if tests.needs_values()}

    def take(self, models: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row per domain and value, with a count column for each slot."""
        structs = defaultdict(list)
        for domain, members in self.members.items():
            for slot, model in enumerate(members):
                structs[model].append(self._cell(domain, slot))
        unpivoted_df = union_all(
            models[name].select(inline(array(structs[name]))) for name in structs
        )
        slots = range(max(map(len, self.members.values())))
        counts = (
            count_if(col("slot") == slot).alias(f"count_{slot}") for slot in slots
        )
        return unpivoted_df.filter("matters").groupBy("domain", "value").agg(*counts)

    def failures(self, tests: ColumnTests) -> dict[str, Column]:
        """Map each test name to an aggregate that counts its failures in the output of `take`."""
        value = col("value")
        row_count = col(f"count_{self.members[tests.domain()].index(tests.model)}")
        is_present = (col("domain") == self.numbers[tests.domain()]) & (row_count > 0)

        def count_rows_where(condition: Column) -> Column:
            return zeroifnull(F.sum(when(is_present & condition, row_count)))

        failures = {}
        if tests.not_null:
            failures["not_null"] = count_rows_where(value.isNull())
        if tests.unique:
            failures["unique"] = count_if(
                is_present & value.isNotNull() & (row_count > 1)
            )
        if tests.accepted:
            failures["accepted_values"] = count_if(
                is_present & ~value.isin(*tests.accepted)
            )
        if tests.parent:
            failures["relationships"] = count_rows_where(
                value.isNotNull() & (col("count_0") == 0)
            )
        return failures

    def _cell(self, domain: tuple[str, str], slot: int) -> Column:
        value = col(domain[1])
        return struct(
            (value.isNull() | (domain in self.by_value)).alias("matters"),
            lit(self.numbers[domain]).alias("domain"),
            lit(slot).alias("slot"),
            value.cast("string").alias("value"),
        )


def check_suite(
    models: Mapping[str, DataFrame], suite: Sequence[ColumnTests]
) -> DataFrame:
    """Run all tests without failing fast. Return one row per test with `failures` and `passed`."""
    value_counts = _ValueCounts(suite)
    outcomes = [
        struct(lit(tests.model), lit(tests.column), lit(test_name), failures)
        for tests in suite
        for test_name, failures in value_counts.failures(tests).items()
    ]
    totals_df = value_counts.take(models).agg(array(outcomes).alias("outcomes"))
    columns = ("model", "column_name", "test_name", "failures")
    results_df = totals_df.select(inline("outcomes")).toDF(*columns)
    return results_df.withColumn("passed", col("failures") == 0)
