"""Parsing of extract lines, which are stored as raw JSON because their schema varies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode_outer,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    md5,
    reverse,
    size,
    transform,
    trim,
    when,
)

from quaywatch.functions.text import ascii_lower
from quaywatch.schemas import (
    FEED,
    FEED_METADATA,
    SHIPMENTS,
    conform_to_schema,
    build_schema,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end-of-payload"


def _normalize_field_name(name: Column) -> Column:
    # Most names already match the schema, and comparing is much cheaper than lowercasing.
    return when(name.isin(*SHIPMENTS.names), name).otherwise(ascii_lower(name))


def with_payload_fields(lines: DataFrame) -> DataFrame:
    """Add each payload's lowercased `field_names` and its `field_values`, in reverse field order.

    Both are null unless the payload is exactly one complete JSON object. `from_json` ignores
    trailing content, so the payload is wrapped in an array whose second element must be a sentinel.
    The sentinel contains the payload's hash, so the payload cannot spoof it.
    """
    payload_hash = md5("payload")
    wrapped = concat(
        lit("["), "payload", lit(f',{{"{_END_SENTINEL}":"'), payload_hash, lit('"}]')
    )
    parsed = lines.withColumn(
        "_objects",
        from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
    )
    is_valid = (size("_objects") == 2) & (
        get("_objects", 1)[_END_SENTINEL] == payload_hash
    )
    fields = when(is_valid, get("_objects", 0))
    return parsed.select(
        *lines.columns,
        reverse(transform(map_keys(fields), _normalize_field_name)).alias(
            "field_names"
        ),
        reverse(map_values(fields)).alias("field_values"),
    )


def _field_text(name: Column) -> Column:
    return get("field_values", array_position("field_names", name).cast("int") - 1)


def field_texts(names: Sequence[str]) -> list[Column]:
    """Extract string fields from `with_payload_fields` output. Duplicate keys use the last value."""
    return [_field_text(lit(name)).alias(name) for name in names]


def parse_shipments(lines: DataFrame) -> DataFrame:
    """Add typed shipment columns to each line. Missing or unparseable fields are null."""
    raw_fields = with_payload_fields(lines).select(
        *FEED.names, *field_texts(SHIPMENTS.names)
    )
    return conform_to_schema(raw_fields, build_schema(FEED, SHIPMENTS))


def diff_batch_schemas(lines: DataFrame) -> DataFrame:
    """List the `missing` and `undeclared` columns per `batch_date`, relative to the schema."""
    exploded = with_payload_fields(lines).select(
        "batch_date", explode_outer("field_names").alias("name")
    )
    observed = collect_set("name")
    declared = lit(SHIPMENTS.names)
    return exploded.groupBy("batch_date").agg(
        array_except(declared, observed).alias("missing"),
        array_except(observed, concat(declared, lit(FEED_METADATA.names))).alias(
            "undeclared"
        ),
    )


def parse_with_added_fields(lines: DataFrame) -> DataFrame:
    """Parse shipment columns as strings and collect undeclared fields in the `added_fields` map."""
    names = array_except("field_names", lit([*FEED_METADATA.names, *SHIPMENTS.names]))
    added = map_from_arrays(names, transform(names, _field_text)).alias("added_fields")
    return with_payload_fields(lines).select(
        *FEED_METADATA.names, *field_texts(SHIPMENTS.names), added
    )


def find_resent_ids(lines: DataFrame) -> DataFrame:
    """Find non-blank shipment ids in multiple batches, with their first and last batch dates."""
    ids = with_payload_fields(lines).select("batch_date", *field_texts(["shipment_id"]))
    # Blank ids are counted as zero batches, because a filter on the id would parse each line again.
    has_id = trim("shipment_id") != ""
    id_stats = ids.groupBy("shipment_id").agg(
        count_distinct(when(has_id, col("batch_date"))).alias("batch_count"),
        count("*").alias("line_count"),
        F.min("batch_date").alias("first_batch_date"),
        F.max("batch_date").alias("last_batch_date"),
    )
    return id_stats.filter(col("batch_count") > 1)
