"""Tests for parsing JSON feed lines and backfilling by date. Malformed payloads are synthetic."""

import json

from quaywatch import schemas
from quaywatch.operators.feed import parse_shipments
from quaywatch.plans.feed import EvolvingFeed, backfill_feed_batches
from tests.awkward import BROKEN_PAYLOADS
from tests.builders import day, create_df, raw_shipment, write_inputs
from tests.comparing import assert_rows_equal


def make_feed_line(
    line_id: int, batch_day: int, shipment_id: str, quantity: str = "1"
) -> tuple:
    return (
        line_id,
        day(batch_day),
        json.dumps(raw_shipment(shipment_id, quantity=quantity, cost="2")),
    )


def test_parser_ignores_key_case_and_keeps_last_duplicate_key(spark):
    status_by_payload = {
        '{"STATUS":"a"}': "a",
        '{"status":"a","Status":"b"}': "b",
        '{"Status":"a","status":"b","Status":null}': None,
        ' {"st\\u0061tus": "\\u00e9 }"}\n': "é }",
        '{"status":""}': "",
        '{"\u017ftatus":"a"}': None,
        '{"status":"a",}': None,
        '{"status":"a"}]': None,
        '{"status":"a"},{"end-of-payload":""}] junk': None,
        **dict.fromkeys(BROKEN_PAYLOADS),
    }
    feed_df = create_df(
        spark,
        schemas.FEED,
        [(n, day(1), payload) for n, payload in enumerate(status_by_payload)],
    )
    assert_rows_equal(
        parse_shipments(feed_df).select("payload", "status"), status_by_payload.items()
    )


def test_backfill_validates_each_batch_and_rerun_overwrites_only_selected_dates(
    spark, tmp_path, warehouse
):
    shipments_table = warehouse.dated_table(
        "feed/shipments", schemas.FEED_SHIPMENTS, "batch_date"
    )
    quarantine_table = warehouse.dated_table(
        "quarantine/feed", schemas.FEED_QUARANTINE, "batch_date"
    )
    initial_lines = [
        make_feed_line(1, 1, "a"),
        make_feed_line(2, 2, "a"),
        make_feed_line(3, 2, "b", "many"),
        make_feed_line(4, 3, "c"),
    ]

    data_dir = write_inputs(tmp_path / "1", shipment_feed=initial_lines)
    expected_results = [
        (day(1), 1, 0, True, 1),
        (day(2), 2, 1, False, 0),
        (day(3), 1, 0, True, 1),
    ]
    assert_rows_equal(
        backfill_feed_batches(spark, data_dir, warehouse.root), expected_results
    )
    assert_rows_equal(
        quarantine_table.read(),
        [(*initial_lines[2], "b", "quantity cannot be coerced to int")],
    )

    rerun_lines = [
        make_feed_line(5, 1, "ignored"),
        make_feed_line(6, 2, "b"),
        make_feed_line(7, 3, "c", "0"),
    ]
    data_dir = write_inputs(tmp_path / "2", shipment_feed=rerun_lines)
    backfill_feed_batches(spark, data_dir, warehouse.root, only=[day(2), day(3)])
    assert_rows_equal(
        shipments_table.read().select("line_id", "batch_date"),
        [(1, day(1)), (6, day(2))],
    )
    assert_rows_equal(quarantine_table.read().select("line_id"), [(7,)])


def test_schema_evolution_adds_columns_and_quarantines_batch_missing_a_column(
    spark, warehouse
):
    full_payload = json.loads(make_feed_line(0, 0, "a")[2])
    payload_without_cost = {
        name: value for name, value in full_payload.items() if name != "cost"
    }
    payloads = [
        full_payload,
        {**full_payload, "Dock.Door": "", "line_id": "9"},
        {**payload_without_cost, "pin": "1"},
    ]
    lines = [
        (n, day(n), json.dumps(payload)) for n, payload in enumerate(payloads, start=1)
    ]
    table = EvolvingFeed(warehouse)
    for incoming_lines in (lines[:1], [*lines[1:], (4, day(2), "cut {")], lines[:1]):
        table.load(create_df(spark, schemas.FEED, incoming_lines))

    assert table.read().columns == [*schemas.FEED_SHIPMENTS.names, "dock.door"]
    loaded_rows = [
        (row.line_id, row.cost, row["dock.door"]) for row in table.read().collect()
    ]
    assert_rows_equal(loaded_rows, [(1, 2.0, None), (2, 2.0, ""), (4, None, None)])
    assert_rows_equal(table.held.read(), [(*lines[2], "cost")])
    assert_rows_equal(
        table.fill_counts().filter("column_name = 'dock.door'").drop("column_name"),
        [
            (day(1), False, day(2), 1, 0),
            (day(2), False, day(2), 2, 1),
            (day(3), True, day(2), 0, 0),
        ],
    )
