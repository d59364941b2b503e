"""Shipment validation rules, rejection reasons and the batch quality gate.

Each rule is a column expression that returns a rejection reason on failure and null otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    nullif,
    split,
    trim,
    try_divide,
    when,
)

from quaywatch.domain import SHIPMENT_STATUSES
from quaywatch.operators.skew import flag_duplicates
from quaywatch.schemas import SHIPMENTS, conform_to_schema, cast_to_field

MAX_QUARANTINE_RATIO = 0.10
REASON_SEPARATOR = "; "

# The actual delivery date is excluded because it is null until delivery.
REQUIRED_DATES = ("shipment_date", "order_date", "promised_delivery_date")


def rule_required_key(name: str, value: Column) -> Column:
    """Reject keys that are null, empty or all spaces."""
    return when(value.isNull() | (trim(value) == ""), f"{name} is null")


def rule_duplicate_key(name: str, value: Column, is_duplicate: Column) -> Column:
    """Reject every row with a duplicate key, since the correct one cannot be determined."""
    return when(value.isNotNull() & is_duplicate, f"{name} is duplicate")


def rule_positive_int(name: str, value: Column) -> Column:
    """Require a positive integer."""
    cast_error = when(value.isNull(), f"{name} cannot be coerced to int")
    return cast_error.when(value <= 0, f"{name} is not a positive integer")


def rule_non_negative(name: str, value: Column) -> Column:
    """Require a non-negative number."""
    cast_error = when(value.isNull(), f"{name} cannot be coerced to float")
    return cast_error.when(value < 0, f"{name} is negative")


def rule_in_set(name: str, value: Column, allowed: Sequence[str]) -> Column:
    """Require an exact match with one of `allowed`. Nulls pass."""
    return when(~value.isin(*allowed), f"{name} not in {sorted(allowed)}")


def rule_parsable_date(name: str, value: Column) -> Column:
    """Require a valid date."""
    return when(value.isNull(), f"{name} cannot be parsed as a date")


def concat_reasons(*rules: Column) -> Column:
    """Concatenate the rejection reasons in rule order. Valid rows get an empty string."""
    return concat_ws(REASON_SEPARATOR, *rules)


def is_valid() -> Column:
    """Return whether a tagged row passed all rules."""
    return col("reason") == ""


def _value_rules(df: DataFrame) -> list[Column]:
    def cast_column(name: str) -> Column:
        return cast_to_field(df, SHIPMENTS[name])

    return [
        rule_positive_int("quantity", cast_column("quantity")),
        rule_non_negative("cost", cast_column("cost")),
        rule_in_set("status", cast_column("status"), SHIPMENT_STATUSES),
        *(rule_parsable_date(name, cast_column(name)) for name in REQUIRED_DATES),
    ]


def apply_row_level_rules(df: DataFrame) -> DataFrame:
    """Add a `reason` column using only row-level rules. Supports streaming DataFrames."""
    missing_id = rule_required_key("shipment_id", col("shipment_id"))
    return df.withColumn("reason", concat_reasons(missing_id, *_value_rules(df)))


def apply_validation_rules(
    df: DataFrame, unique_within: Sequence[str] = ()
) -> DataFrame:
    """Add a `reason` column using all rules, leaving typed or raw string values unchanged.

    Shipment IDs must be unique across the table, or within each `unique_within` group if given.
    """
    # Evaluate before the shuffle so count-only jobs shuffle the reasons, not the value columns.
    checked_df = df.withColumn("_faults", concat_reasons(*_value_rules(df)))
    flagged_df = flag_duplicates(
        checked_df, [*unique_within, "shipment_id"], "_repeated"
    )
    shipment_id = col("shipment_id")
    reason = concat_reasons(
        rule_required_key("shipment_id", shipment_id),
        rule_duplicate_key("shipment_id", shipment_id, col("_repeated")),
        nullif("_faults", lit("")),
    )
    return flagged_df.select(*df.columns, reason.alias("reason"))


def valid_rows(tagged_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, cast to the shipment schema."""
    return conform_to_schema(tagged_df.filter(is_valid()), SHIPMENTS)


def quarantined_rows(tagged_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original values and rejection reason."""
    return tagged_df.filter(~is_valid())


def compute_gate_metrics(
    tagged_df: DataFrame,
    per: Sequence[str] = (),
    max_ratio: float = MAX_QUARANTINE_RATIO,
) -> DataFrame:
    """Count rejected rows, overall or grouped by `per`, and check their ratio against `max_ratio`.

    An empty extract fails the gate because loading it would empty the warehouse.
    """
    counts = tagged_df.groupBy(*per).agg(
        count("*").alias("total_rows"),
        count_if(is_valid()).alias("valid_rows"),
        count_if(~is_valid()).alias("quarantined_rows"),
    )
    ratio = try_divide("quarantined_rows", "total_rows")
    passed = coalesce(ratio <= max_ratio, lit(False))
    return counts.withColumns({"quarantine_ratio": ratio, "passed": passed})


def compute_reason_shares(tagged_df: DataFrame, group_col: str) -> DataFrame:
    """Return the count and share of rows with each rejection reason per `group_col` value."""
    reason_counts = tagged_df.groupBy(group_col, "reason").agg(count("*").alias("rows"))
    with_totals = reason_counts.withColumn(
        "all_rows", F.sum("rows").over(Window.partitionBy(group_col))
    )
    exploded_df = quarantined_rows(with_totals).withColumn(
        "reason", explode(split("reason", REASON_SEPARATOR))
    )
    counts = exploded_df.groupBy(group_col, "reason").agg(
        F.sum("rows").alias("rejected_rows"), F.max("all_rows").alias("all_rows")
    )
    return counts.withColumn("rejected_share", col("rejected_rows") / col("all_rows"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with row counts. A `distinct_rows` of 1 means exact duplicates."""
    distinct_df = (
        df.filter(isnotnull(key)).groupBy(*df.columns).agg(count("*").alias("_rows"))
    )
    counts = distinct_df.groupBy(key).agg(
        F.sum("_rows").alias("row_count"), count("*").alias("distinct_rows")
    )
    return counts.filter(col("row_count") > 1)
