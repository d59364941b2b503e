"""However a stream is cut, stopped and restarted, it ends with the result of the batch SQL."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from quaywatch.schemas import SHIPMENT_UPDATES, SHIPMENTS
from quaywatch.sources.tables import AppendTable
from quaywatch.sources.upsert_table import UpsertTable
from quaywatch.streaming import (
    carriers,
    carriers_sql,
    feed,
    feed_sql,
    scans,
    scans_sql,
    stock,
    stock_sql,
)
from quaywatch.streaming.runner import STATE_DEFAULTS, Pace
from tests.awkward import INFINITY, NAN, generate_edge_case_tables
from tests.builders import day, get_file_mtimes, create_df, shipment, write_inputs
from tests.comparing import assert_matches_sql, assert_rows_equal

SCAN_LOG = "shipment_status_history"
STREAMS = [
    (feed.stream_feed_validation, "shipment_feed", feed_sql.STREAM_FEED_VALIDATION),
    (scans.stream_current_status, SCAN_LOG, scans_sql.STREAM_CURRENT_STATUS),
    (scans.stream_hourly_event_counts, SCAN_LOG, scans_sql.STREAM_HOURLY_EVENT_COUNTS),
    (scans.stream_ship_to_delivery, SCAN_LOG, scans_sql.STREAM_SHIP_TO_DELIVERY),
    (
        carriers.stream_carrier_kpis,
        "shipment_updates",
        carriers_sql.STREAM_CARRIER_KPIS,
    ),
    (stock.stream_stock_levels, "inventory_snapshots", stock_sql.STREAM_STOCK_LEVELS),
]


def fail_after_first_write(patch: pytest.MonkeyPatch) -> None:
    """Let a micro-batch store one table, and fail before it can store more or be checkpointed."""
    for table, name in [
        (UpsertTable, "upsert"),
        (UpsertTable, "replace"),
        (AppendTable, "append"),
    ]:

        def write_and_stop(*arguments, write=getattr(table, name), **notes):
            write(*arguments, **notes)
            raise InterruptedError("stopped by the test")

        patch.setattr(table, name, write_and_stop)


@pytest.mark.parametrize(
    ("job", "source", "sql"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_a_stopped_stream_resumes(
    spark, tmp_path, warehouse, monkeypatch, job, source, sql
):
    tables = generate_edge_case_tables()
    rows = Random(1).sample(tables[source], len(tables[source]))
    data_dir = write_inputs(
        tmp_path, shipments=tables["shipments"], **{source: rows[0::3]}
    )

    def catch_up():
        return job(spark, data_dir, warehouse.root, pace=Pace(max_files=1))

    catch_up()
    write_inputs(tmp_path, **{source: rows[1::3]})
    write_inputs(tmp_path, **{source: rows[2::3]})
    with monkeypatch.context() as patch:
        fail_after_first_write(patch)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            catch_up()
    assert_matches_sql(catch_up(), sql, data_dir)

    caught_up = get_file_mtimes(warehouse.root)
    catch_up()
    assert get_file_mtimes(warehouse.root) == caught_up
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)


def test_a_replaced_cost_leaves_no_trace_in_the_carrier_figures(spark, tmp_path):
    costs = {"a": 3.0, "b": NAN, "c": INFINITY, "d": 1e300}
    loaded = [shipment(id_, cost=cost) for id_, cost in costs.items()]
    loaded += [shipment("e", carrier_name="gone")]
    arrival = {"changed_at": datetime(2024, 5, 1), "load_date": day(122)}
    corrections = [
        shipment(id_, cost=0.5, update_id=n, **arrival) for n, id_ in enumerate("bcde")
    ]
    data_dir = write_inputs(tmp_path, shipments=loaded, shipment_updates=corrections)
    assert_rows_equal(
        carriers.stream_carrier_kpis(spark, data_dir), [("C1", 5, 5, 5, 0, 1.0, 100.0)]
    )


def test_a_small_batch_reads_only_its_own_bucket_of_shipments(spark, warehouse):
    ledger = carriers.CarrierKpiStore(warehouse)
    ledger.open(
        create_df(spark, SHIPMENTS, [shipment(f"s{n}") for n in range(80)]),
        bucket_rows=10,
    )
    own = ledger.versions.read().filter("shipment_id = 's7'").first().bucket
    others = [
        file
        for file in Path(ledger.versions.path).rglob("*.parquet")
        if file.parent.name != f"bucket={own}"
    ]
    assert len(others) == 7
    for file in others:
        file.write_text("Deliberately corrupted for the test: reading this file fails.")

    for number, carrier in enumerate(["C2", "C3"]):
        arrival = {
            "update_id": number,
            "changed_at": datetime(2024, 5, 1),
            "load_date": day(122),
        }
        moved = shipment("s7", carrier_name=carrier, **arrival)
        ledger.apply(create_df(spark, SHIPMENT_UPDATES, [moved]), batch_id=number)
    counts = ledger.figures.read().select("carrier_name", "shipment_count")
    assert_rows_equal(counts, [("C1", 79), ("C3", 1)])


def test_a_missing_input_is_an_error_and_not_an_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stock.stream_stock_levels(spark, str(tmp_path))


def test_a_paced_stream_keeps_following_its_input(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, inventory_snapshots=[("2024-01-01", "P1", "W1", 5)]
    )
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            stock.stream_stock_levels, spark, data_dir, pace=Pace(every="1 second")
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_inputs(tmp_path, inventory_snapshots=[("2024-01-02", "P1", "W1", 0)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(job.result(), [("P1", "W1", day(2), 0, True)])
