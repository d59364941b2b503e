"""Streaming job that validates the shipment feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quaywatch import schemas
from quaywatch.operators import validation
from quaywatch.operators.feed import parse_shipments
from quaywatch.scratch import cached
from quaywatch.sources.warehouse import Warehouse
from quaywatch.streaming.runner import Pace, run_stream, read_input_stream


def stream_feed_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Validate each incoming feed line and append it to the staged or quarantine table.

    Returns each line's destination and rejection reason. Rules are row-level, so duplicate IDs pass.
    """
    warehouse = Warehouse(spark, out_dir)
    staged = warehouse.append_table(
        "streams/staged_feed", schemas.FEED_SHIPMENTS, "batch"
    )
    quarantine = warehouse.append_table(
        "quarantine/stream", schemas.FEED_QUARANTINE, "batch"
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            staged.append(batch_df.filter(validation.is_valid()), batch_id)
            quarantine.append(validation.quarantined_rows(batch_df), batch_id)

    parsed_df = parse_shipments(
        read_input_stream(spark, data_dir, "shipment_feed", pace)
    )
    run_stream(
        warehouse,
        "feed_validation",
        validation.apply_row_level_rules(parsed_df),
        route_batch,
        pace,
    )

    def tag_destination(df: DataFrame, destination: str) -> DataFrame:
        destination_col = lit(destination).alias("destination")
        return df.select(
            "line_id", "batch_date", "shipment_id", destination_col, "reason"
        )

    valid_df = staged.read().withColumn("reason", lit(""))
    return tag_destination(valid_df, "staged").unionByName(
        tag_destination(quarantine.read(), "quarantine")
    )
