"""Jobs on the archived shipment feed, whose schema varies between daily batches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    size,
    when,
)

from quaywatch import schemas
from quaywatch.operators import drift, validation
from quaywatch.operators.feed import (
    diff_batch_schemas,
    field_texts,
    parse_shipments,
    parse_with_added_fields,
    find_resent_ids,
    with_payload_fields,
)
from quaywatch.operators.mix import detect_mix_drift
from quaywatch.scratch import cached, materialize
from quaywatch.sources.inputs import read_input
from quaywatch.sources.warehouse import Warehouse


def load_feed_by_name(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every feed line into the declared shipment schema, matching fields by name."""
    lines = parse_shipments(read_input(spark, data_dir, "shipment_feed"))
    return (
        Warehouse(spark, out_dir)
        .table("feed/lines", schemas.FEED_SHIPMENTS)
        .replace(lines)
    )


def backfill_feed_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    only: Sequence[date] = (),
) -> DataFrame:
    """Validate and load multiple batches in one pass, partitioned by batch date.

    A batch that fails the quality gate loads no rows and does not block the others. Pass `only`
    to reprocess specific dates. Returns the row counts and gate result for each batch.
    """
    warehouse = Warehouse(spark, out_dir)
    target = warehouse.dated_table(
        "feed/shipments", schemas.FEED_SHIPMENTS, "batch_date"
    )
    quarantine = warehouse.dated_table(
        "quarantine/feed", schemas.FEED_QUARANTINE, "batch_date"
    )
    batch_date = col("batch_date")

    lines = read_input(spark, data_dir, "shipment_feed")
    if only:
        lines = lines.filter(batch_date.isin(*only))
    with cached(
        validation.apply_validation_rules(parse_shipments(lines), ["batch_date"])
    ) as tagged:
        gate_metrics = materialize(
            validation.compute_gate_metrics(tagged, per=["batch_date"])
        )
        passed_by_date = dict(gate_metrics.select("batch_date", "passed").collect())
        batch_dates = {*only, *passed_by_date}
        passed_gate = batch_date.isin(
            [day for day, passed in passed_by_date.items() if passed]
        )
        quarantine.replace_days(validation.quarantined_rows(tagged), batch_dates)
        target.replace_days(
            tagged.filter(validation.is_valid() & passed_gate), batch_dates
        )

    loaded_counts = (
        target.read().groupBy("batch_date").agg(count("*").alias("loaded_rows"))
    )
    gate_results = gate_metrics.select(
        "batch_date", "total_rows", "quarantined_rows", "passed"
    )
    return gate_results.join(loaded_counts, "batch_date", "left").fillna(
        {"loaded_rows": 0}
    )


class EvolvingFeed:
    """A date-partitioned feed table with additive schema evolution.

    Added columns are stored as strings in a single map column, so earlier partitions are never
    rewritten and any field name is allowed. `read` exposes them as top-level columns.
    """

    def __init__(self, warehouse: Warehouse):
        self.lines = warehouse.dated_table(
            "feed/evolving", schemas.EVOLVING_FEED, "batch_date"
        )
        self.held = warehouse.dated_table(
            "quarantine/held_feed", schemas.HELD_FEED, "batch_date"
        )
        self.added = warehouse.upsert_table(
            "feed/columns", schemas.ADDED_COLUMNS, "column_name"
        )

    def load(self, lines: DataFrame) -> None:
        """Overwrite each batch's partition, or quarantine a batch that lacks a declared column."""
        schema_diffs = materialize(diff_batch_schemas(lines))
        is_complete = size("missing") == 0
        undeclared = schema_diffs.filter(is_complete).select(
            "*", explode("undeclared").alias("column_name")
        )
        first_seen = undeclared.groupBy("column_name").agg(
            F.min("batch_date").alias("added_on")
        )
        new_columns = materialize(
            first_seen.join(self.added.read(), "column_name", "left_anti")
        )
        if not new_columns.isEmpty():
            self.added.upsert(new_columns)

        # The schema diffs have one row per day, so they are safe to broadcast and collect.
        tagged = lines.join(broadcast(schema_diffs.drop("undeclared")), "batch_date")
        complete_by_date = dict(
            schema_diffs.select("batch_date", is_complete).collect()
        )
        quarantined = tagged.filter(~is_complete).withColumn(
            "missing_columns", array_join("missing", ",")
        )
        self.held.replace_days(quarantined, complete_by_date)
        complete_dates = [day for day, complete in complete_by_date.items() if complete]
        self.lines.replace_days(
            parse_with_added_fields(tagged.filter(is_complete)), complete_dates
        )

    def read(self) -> DataFrame:
        """Return all loaded lines, with added columns ordered by the date they were added."""
        added_columns = self.added.read().orderBy("added_on", "column_name").collect()
        columns = (col("added_fields")[name].alias(name) for name, _ in added_columns)
        return self.lines.read().select(*schemas.FEED_SHIPMENTS.names, *columns)

    def fill_counts(self) -> DataFrame:
        """Count loaded rows and non-null values for each stored batch date and column."""
        lines = self.lines.read()
        declared = schemas.SHIPMENTS.names
        non_null_columns = concat(
            array_compact(array(*(when(isnotnull(name), name) for name in declared))),
            map_keys(map_filter("added_fields", lambda _, value: value.isNotNull())),
        )
        exploded = lines.select(
            "batch_date", explode(non_null_columns).alias("column_name")
        )
        non_null_counts = exploded.groupBy(*exploded.columns).agg(
            count("*").alias("filled_rows")
        )

        received = lines.unionByName(self.held.read(), allowMissingColumns=True)
        batch_stats = received.groupBy("batch_date").agg(
            (count("missing_columns") > 0).alias("held"),
            count_if(isnull("missing_columns")).alias("loaded_rows"),
        )
        added_columns = self.added.read()
        names = concat(
            lit(declared), added_columns.agg(collect_list("column_name")).scalar()
        )
        grid = batch_stats.withColumn("names", names).withColumn(
            "column_name", explode("names")
        )
        return (
            grid.join(added_columns, "column_name", "left")
            .join(non_null_counts, exploded.columns, "left")
            .select(*exploded.columns, "held", "added_on", "loaded_rows", "filled_rows")
            .fillna({"filled_rows": 0})
        )


def evolve_feed_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the feed with schema evolution, quarantining batches that lack a declared column.

    Returns the row and non-null counts for each batch date and column.
    """
    table = EvolvingFeed(Warehouse(spark, out_dir))
    table.load(read_input(spark, data_dir, "shipment_feed"))
    return table.fill_counts()


def feed_resent_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipment IDs duplicated across batches, which a backfill would load once per batch."""
    return find_resent_ids(read_input(spark, data_dir, "shipment_feed"))


def feed_drift_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in row counts, null rates and status values between consecutive batches."""
    return drift.detect_feed_drift(read_input(spark, data_dir, "shipment_feed"))


def feed_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in status, part, carrier and warehouse between batches."""
    columns = ["status", *drift.MONITORED_COLUMNS]
    lines = with_payload_fields(read_input(spark, data_dir, "shipment_feed"))
    return detect_mix_drift(
        lines.select("batch_date", *field_texts(columns)), "batch_date", columns
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, dropped and expected but missing fields in each batch."""
    return drift.feed_schema_drift(read_input(spark, data_dir, "shipment_feed"))
