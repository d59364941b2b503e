"""Generators for small input tables with many edge cases and hot keys.

All data, including the malformed dates, numbers and JSON, is synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from quaywatch.domain import SHIPMENT_STATUSES, STAGES
from quaywatch.schemas import SHIPMENTS
from tests.builders import to_raw_row, day

NAN, INFINITY = float("nan"), float("inf")
MAX_INT = 2**31 - 1

# NFC and NFD forms of é, and a pair whose code point order differs from its UTF-16 order.
PARTS = ["caf\u00e9", "cafe\u0301", "\uff5e", "\U0001f529"]
PARTS += ["Bolt", "bolt ", "", None] + ["bolt"] * 6
CARRIERS = ["Fast"] * 4 + ["fast", 'O\'Neil, "Sons"', "霧", "all", "", None]
WAREHOUSES = ["W1"] * 4 + ["W2", "w2", None]
STATUSES = [*SHIPMENT_STATUSES * 3, "delivered", "delivered", None]
BAD_DATES = [
    None,
    "",
    "TBD",
    "2024-02-30",
    "2024-3-1",
    "2024",
    " 2024-03-01",
    "2024-03-01\n",
]
BAD_DATES += ["0000-01-01", "01/03/2024", "2024-03-01T00:00:00", "٢٠٢٤-٠٣-٠١"]
BAD_TIMES = [
    None,
    "",
    "n/a",
    "2024-03-10 02:30:00",
    "2024-03-10T24:00:00",
    "2024-03-10T02:30",
]
BAD_TIMES += [
    "2024-03-10T02:30:00Z",
    "2024-03-10T02:30:00.1234567",
    "2024-03-10T23:59:60",
]
BAD_NUMBERS = [
    "",
    "12 pcs",
    "1,204.50",
    "2147483648",
    "3.7",
    "1e3",
    " 7",
    "+7",
    "-0",
    "NaN",
    None,
]
BROKEN_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "not json",
    '{"status":"del',
    "{'status':'delayed'}",
]
BROKEN_PAYLOADS += [
    '[{"status":"x"}]',
    '{"status":"x"} trailing',
    '{"status":"x"},{"status":"y"}',
]


def _generate_shipment(rng: Random, shipment_id: str | None) -> dict:
    order_date = day(rng.randint(55, 100))
    delivery_dates = [
        order_date + timedelta(days=lead_days) for lead_days in (-1, 0, 5)
    ]
    carrier = rng.choice(CARRIERS)
    edge_case_costs = [NAN, INFINITY] if carrier == "fast" else [0.0, 0.005, 90_000.0]
    return {
        "shipment_id": shipment_id,
        "part_name": rng.choice(PARTS),
        "carrier_name": carrier,
        "quantity": MAX_INT if rng.random() < 0.02 else rng.randint(1, 9),
        "cost": (
            rng.choice(edge_case_costs)
            if rng.random() < 0.1
            else rng.randint(1, 999) / 100
        ),
        "shipment_date": order_date + timedelta(days=1),
        "status": rng.choice(["Delivered", ""] if rng.random() < 0.02 else STATUSES),
        "warehouse_id": rng.choice(WAREHOUSES),
        "order_date": order_date,
        "promised_delivery_date": order_date + timedelta(days=rng.randint(-2, 8)),
        "actual_delivery_date": rng.choice([None, *delivery_dates]),
    }


def _generate_raw_shipments(rng: Random, existing_shipments: list[dict]) -> list[dict]:
    ids = (
        [f"s{n}" for n in range(220, 300)]
        + ["PENDING"] * 50
        + [None, None, "", " ", " ", "\t"]
    )
    rows = [
        to_raw_row(row)
        for row in existing_shipments[:30]
        + [_generate_shipment(rng, id_) for id_ in ids]
    ]
    bad_values = {name: BAD_DATES for name in SHIPMENTS.names if name.endswith("date")}
    bad_values |= {"quantity": [None, 0, -1], "cost": [None, -0.01, -0.0, -INFINITY]}
    for row in rng.choices(rows, k=70):
        column = rng.choice(list(bad_values))
        row[column] = rng.choice(bad_values[column])
    return rows + rows[40:44]


def _generate_scans(rng: Random) -> list[tuple]:
    def generate_scan(shipment_id: str | None, stage_index: int) -> tuple:
        # Timestamps fall around New York's spring-forward DST transition.
        event_ts = datetime(2024, 3, 9, 22) + timedelta(
            minutes=70 * stage_index + rng.randint(-90, 90)
        )
        raw_ts = event_ts.isoformat() + rng.choice(["", "", ".5", ".000001"])
        return (
            shipment_id,
            (
                STAGES[stage_index]
                if rng.random() < 0.9
                else rng.choice([None, "", "DELIVERED"])
            ),
            raw_ts if rng.random() < 0.85 else rng.choice(BAD_TIMES),
            stage_index if rng.random() < 0.9 else rng.choice([None, -1, 9, MAX_INT]),
        )

    ids = [f"s{n}" for n in range(200, 260)] + ["s0"] * 30 + [None] * 5 + ["lost"] * 5
    rows = [
        generate_scan(id_, stage_index)
        for id_ in ids
        for stage_index in range(6)
        if rng.random() < 0.9
    ]
    return (
        rows
        + rng.choices(rows, k=40)
        + [("s0", "picked", "2024-03-10T02:30:00", 1)] * 120
    )


def _generate_inventory(rng: Random) -> list[tuple]:
    def generate_snapshot() -> tuple:
        snapshot_date = day(rng.randint(70, 90)).isoformat()
        return (
            (
                snapshot_date
                if rng.random() < 0.9
                else rng.choice([*BAD_DATES, "2024-13-01"])
            ),
            rng.choice([*PARTS[:2], "bolt", "bolt", "bolt ", "never shipped", None]),
            rng.choice([*WAREHOUSES, "W9"]),
            rng.choice([0, 0, 0, 0, 3, 8, 20, -2, None, MAX_INT, -MAX_INT - 1]),
            rng.choice([1.5, 1.5, 2.25, 2.25, None, None, NAN]),
        )

    rows = [generate_snapshot() for _ in range(500)]
    return (
        rows
        + [(day(80).isoformat(), "bolt", "W1", 0, 1.5)] * 200
        + [("2024-04-05", "bolt")]
    )


def _generate_feed(rng: Random) -> list[tuple]:
    def generate_payload(
        batch_day: int, line_number: int, is_corrupt: bool
    ) -> str | None:
        row = to_raw_row(
            _generate_shipment(rng, f"f{line_number}")
            | {"status": "delayed", "cost": 1.5}
        )
        fields = [
            (name, None if value is None else str(value)) for name, value in row.items()
        ]
        if is_corrupt:
            if rng.random() < 0.3:
                return rng.choice(BROKEN_PAYLOADS)
            name = rng.choice(
                ["QUANTITY", "Cost", "order_date", "status", "shipment_id"]
            )
            fields += [(name, rng.choice(BAD_NUMBERS)), (rng.choice("\u212aÉ"), None)]
        fields = [
            field for field in fields if (batch_day, field[0]) != (4, "warehouse_id")
        ]
        return (
            "{"
            + ",".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in fields)
            + "} "
        )

    line_counts_by_day = {1: (30, 3), 2: (36, 0), 4: (20, 0), 5: (90, 80), 9: (10, 1)}
    lines = [
        (
            day(batch_day),
            generate_payload(batch_day, line_number, line_number < num_corrupt),
        )
        for batch_day, (num_lines, num_corrupt) in line_counts_by_day.items()
        for line_number in range(num_lines)
    ]
    lines += [(day(7), payload) for payload in BROKEN_PAYLOADS]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_updates(rng: Random) -> list[dict]:
    ids = [f"s{rng.randint(215, 255)}" for _ in range(110)] + ["s1"] * 60
    rows = [
        _generate_shipment(rng, shipment_id)
        | {
            "update_id": update_id,
            "changed_at": datetime(2024, 5, 1) + timedelta(hours=rng.randint(0, 40)),
            "load_date": day(rng.randint(122, 132)),
        }
        for update_id, shipment_id in zip(rng.sample(range(1000), len(ids)), ids)
    ]
    return rows + rng.choices(rows, k=15)


def _generate_forecasts(rng: Random) -> list[tuple]:
    parts = sorted({part for part in PARTS if part is not None}) + [
        f"p{n}" for n in range(6)
    ]
    return [
        (
            day(issue_day),
            day(issue_day + day_offset - len(part)),
            part,
            rng.choice([-1.5, 2.0]),
        )
        for issue_day in (70, 77, 84)
        for part in rng.sample(parts, 11)
        for day_offset in range(7)
    ]


def _generate_quality_history(rng: Random) -> list[tuple]:
    def generate_profile(run_ts: datetime) -> tuple:
        monitored_cols = rng.sample(
            ["part_name", "carrier_name", "warehouse_id", "cost"], 3
        )
        return (
            run_ts,
            rng.choice([0, 80, 100, 120, 121]),
            json.dumps(
                {name: rng.choice([0, 0.01, 0.03, 0.05]) for name in monitored_cols}
            ),
            json.dumps(
                rng.choices(["delayed", "delivered", "é", ""], k=rng.randint(0, 3))
            ),
            json.dumps(rng.sample([*SHIPMENTS.names, "dock_door", "Cost"], 12)),
        )

    return [
        generate_profile(datetime(2024, 4, 10, 6) + timedelta(days=n))
        for n in range(22)
    ]


def _generate_reports(rng: Random) -> list[tuple]:
    contents = [None, "", "fine", "Fine", "two\nlines", "～", "\U0001f529"]
    return [
        (datetime(2024, 4, rng.randint(25, 28)), report_type, rng.choice(contents))
        for report_type in ["quality"] * 25 + ["Quality", "weekly", "weekly"]
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    shipments = [_generate_shipment(rng, f"s{n}") for n in range(240)]
    return {
        "shipments": shipments,
        "raw_shipments": _generate_raw_shipments(rng, shipments),
        "shipment_status_history": _generate_scans(rng),
        "inventory_snapshots": _generate_inventory(rng),
        "shipment_feed": _generate_feed(rng),
        "shipment_updates": _generate_updates(rng),
        "past_forecasts": _generate_forecasts(rng),
        "quality_history": _generate_quality_history(rng),
        "run_reports": _generate_reports(rng),
    }
