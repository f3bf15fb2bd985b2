"""Small raw tables sampled from low-cardinality pools to produce many ties, duplicates, nulls and boundary values.

All data is synthetic, including the addresses and the intentionally malformed text.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from haulhouse.sources.feeds import MASTER_DATA, SOURCES, TRACKING

INT_MAX = 2**31 - 1

# Each ID list is skewed: the first ID accounts for about a third of the rows.
ORDER_IDS = [
    *["O0"] * 35,
    *(f"O{n}" for n in range(1, 65)),
    "",
    "o1",
    "O1 ",
    "Ö" * 51,
    None,
]
SHIPMENT_IDS = [*["S0"] * 60, *(f"S{n}" for n in range(1, 120)), "", None]
CUSTOMER_IDS = [
    *["C0"] * 7,
    *(f"C{n}" for n in range(1, 12)),
    "",
    "c1",
    "\U0001f69a",
    "Ａ",
    None,
]
PRODUCT_IDS = ["P0", "P0", "P0", "P1", "P2", "P3", "P4", ""]
WAREHOUSE_IDS = ["W0", "W0", "W1", "W2", "W3", "W4", "W9", ""]
CARRIER_IDS = ["K0", "K0", "K0", "K1", "K2", "K9", "", None]
LOCATIONS = [
    "Aldmere",
    "aldmere",
    "Brisk, Dock 2",
    'The "Yard"',
    "Çolmar",
    "two\r\nlines\\",
    "",
    None,
]
STATUSES = [
    "PENDING",
    "p",
    "PND",
    "SHP",
    "dispatched",
    "In Transit",
    "DEL",
    "D",
    "CANCELED",
    " SHP",
    "lost",
    "",
    None,
]
SCAN_TYPES = [
    "PICKED_UP",
    "pickup",
    "PICKUP",
    "INTRANSIT",
    "DELIVERED",
    "Del",
    "DEL",
    "FAILED_DEL",
    "OUT_FOR_DEL",
]
EDGE_CASE_SCAN_TYPES = ["OUT_FOR_DELIVERY", "FAILED_DELIVERY", "DEL ", "", None]
COUNTS = [0, 1, 2, 5, 9, 10, 11, 40, -3, INT_MAX, -INT_MAX, None]
PRICES = [*map(Decimal, ("0.01", "19.99", "20.00", "-5.00", "99999999.99")), None]
EMAILS = [
    *(f"user{n}@mail.example" for n in range(150)),
    " USER1@mail.example ",
    *["unknown", "", None] * 150,
]

# Cutoff times for runs, merges and batches, plus one microsecond either side.
LOAD_TIMES = [
    cutoff + timedelta(microseconds=offset)
    for offset in (-1, 0, 1)
    for cutoff in (
        *(datetime(2024, month, day) for month, day in ((4, 2), (4, 15), (5, 10))),
        *(datetime(2024, 6, day, 6) for day in (3, 24, 25, 28, 30)),
        datetime(2023, 12, 4, 6),
        datetime(2024, 7, 1, 6),
    )
]

EDGE_CASE_TIMESTAMP_STRINGS = [
    "2024-06-29 06:00:00",
    "2024-06-29 05:59:59.999",
    "2024-06-29T01:00:00-05:00",
    "2024-06-29 18:30:00",
    "2024-03-10 02:30:00",
    " 2024-06-01 ",
    "1970-01-01 00:00:00+02:00",
    "1582-10-10",
    "9999-12-28 23:59:59",
    "2019-12-31 23:59:59",
    "2030-12-31T23:30:00-01:00",
    "2024-02-30 10:00:00",
    "2024-06-01 24:00:00",
    "2024-06-01 10:00",
    "2024-06-01 10:00:00+25:00",
    "03/14/2024 4:20 PM",
    "2024",
    "n/a",
    "",
    None,
]

MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "{}",
    '{"orders": null}',
    '{"orders": [1]}',
    '{"orders": [{}]',
    '{"orders": []} x',
]
MALFORMED_LINES = [
    "",
    " ",
    "END OF FILE",
    '"unclosed,,,,,,',
    'a"b,,,,,,',
    '"a"b,,,,,,',
    "," * 30,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    return {
        "order_events": generator.with_repeats(
            generator.order_event() for _ in range(300)
        ),
        "shipment_tracking": generator.with_repeats(
            generator.scan() for _ in range(900)
        ),
        "warehouse_inventory": generator.with_repeats(generator.stock_reports()),
        "master_data": generator.with_repeats(
            generator.master_row() for _ in range(250)
        ),
        "carrier_master": generator.with_repeats(generator.carrier_copies()),
        "warehouse_master": [generator.warehouse(index) for index in range(5)],
        "order_api_pages": [generator.page(page_id) for page_id in range(60)],
        "drop_file_lines": generator.drop_lines(),
        "copy_attempts": [generator.attempt(attempt_id) for attempt_id in range(120)],
        "feed_schemas": generator.schemas(),
    }


class _RandomDataGenerator(random.Random):
    def with_repeats(self, rows) -> list[dict]:
        rows = list(rows)
        return rows + self.choices(rows, k=len(rows) // 8)

    def moment(self) -> datetime:
        return datetime(2024, 5, 24) + timedelta(
            hours=6 * self.randrange(60), seconds=self.choice([0, 0, 431, 432])
        )

    def time_text(self) -> str | None:
        if self.random() < 0.2:
            return self.choice(EDGE_CASE_TIMESTAMP_STRINGS)
        return self.moment().isoformat(self.choice(" T")) + self.choice(
            ["", "", ".75", "Z", "-05:00", "+05:30"]
        )

    def order_event(self) -> dict:
        return {
            "order_id": self.choice(ORDER_IDS),
            "event_timestamp": self.choice(
                [
                    self.moment(),
                    self.moment(),
                    *LOAD_TIMES[:2],
                    datetime(1970, 1, 1),
                    None,
                ]
            ),
            "order_updated_at": self.choice([*LOAD_TIMES, None]),
            "customer_id": self.choice([*CUSTOMER_IDS, "C99"]),
            "product_id": self.choice([*PRODUCT_IDS * 3, "P99", None]),
            "warehouse_id": self.choice([*WAREHOUSE_IDS * 3, None]),
            "order_placed_at": self.choice(
                [self.time_text(), self.choice(EDGE_CASE_TIMESTAMP_STRINGS)]
            ),
            "expected_delivery": self.time_text(),
            "order_status": self.choice(STATUSES),
            "quantity": self.choice(COUNTS),
            "unit_price": self.choice(PRICES),
            "promo_code": self.choice(["SPRING", "", None]),
            "customer_segment": self.choice(["Trade", None]),
            "ingestion_timestamp": self.choice(LOAD_TIMES),
        }

    def scan(self) -> dict:
        return {
            "shipment_id": self.choice(SHIPMENT_IDS),
            "order_id": self.choice([*ORDER_IDS, "O99"]),
            "carrier_id": self.choice(CARRIER_IDS),
            "event_type": self.choice(SCAN_TYPES * 3 + EDGE_CASE_SCAN_TYPES),
            "event_timestamp": self.time_text(),
            "location": self.choice(LOCATIONS),
            "carrier_zone": self.choice(["Z1", "Z1", "Z1", "", None]),
            "ingestion_timestamp": self.choice(LOAD_TIMES),
        }

    def stock_reports(self) -> list[dict]:
        days = [date(2023, 12, day) for day in (1, 3, 4)] + [
            date(2024, 5, 24) + timedelta(n) for n in range(41)
        ]
        days += [date(2024, 6, 30)] * 5
        value_pools = (PRODUCT_IDS + ["P99"], WAREHOUSE_IDS, days, LOAD_TIMES)
        return [
            {
                "product_id": product_id,
                "warehouse_id": warehouse_id,
                "snapshot_date": day,
                "stock_on_hand": self.choice(COUNTS),
                "reorder_threshold": self.choice([10, 10, 10, self.choice(COUNTS)]),
                "units_received": self.choice(COUNTS),
                "units_dispatched": self.choice(COUNTS),
                "updated_at": self.choice(LOAD_TIMES[:3] + [ingested_at]),
                "ingestion_timestamp": ingested_at,
            }
            for product_id, warehouse_id, day, ingested_at in sorted(
                {tuple(map(self.choice, value_pools)) for _ in range(300)}
            )
        ]

    def master_row(self) -> dict:
        return {
            "entity_type": self.choice(
                [*["customer", "product"] * 5, "Customer", None]
            ),
            "customer_id": self.choice(CUSTOMER_IDS),
            "customer_name": self.choice(["Vorna Quill", "é" * 200, "é" * 201, None]),
            "city": self.choice(["Aldmere", "Aldmere", "", None]),
            "loyalty_tier": self.choice(["Basic", "Basic", None]),
            "email": self.choice(EMAILS),
            "product_id": self.choice([*PRODUCT_IDS, None]),
            "product_name": self.choice(["Tin Kettle", "x" * 301, None]),
            "category": self.choice(["Garden", "garden", None]),
            "sub_category": self.choice(["Tools", None]),
            "unit_price": self.choice(PRICES),
            "ingestion_timestamp": self.choice(LOAD_TIMES),
        }

    def carrier_copies(self) -> list[dict]:
        return [
            {
                "carrier_id": carrier_id,
                "carrier_name": self.choice(
                    ["Swiftmoor", "Swiftmoor", "Tern Freight", None]
                ),
                "carrier_type": self.choice(["Express"] * 5 + [None]),
                "region": self.choice(["North", None]),
                "contact_email": self.choice(["desk@carrier.example", None]),
                "ingestion_timestamp": ingested_at,
            }
            for ingested_at in LOAD_TIMES[:4]
            for carrier_id in self.sample(["K0", "K1", "K2", ""], 3)
        ]

    def warehouse(self, index: int) -> dict:
        return {
            "warehouse_id": f"W{index}",
            "warehouse_name": self.choice(["Depot", "Depot", None]),
            "region": self.choice(["North", "North", "South", None]),
            "is_active": [True, None, True, True, False][index],
        }

    def page(self, page_id: int) -> dict:
        records = [self.record() for _ in range(self.randrange(5))]
        body = json.dumps(
            {"count": len(records), "orders": records}, indent=self.choice([None, 1])
        )
        return {
            "page_id": page_id,
            "fetched_at": datetime(2024, 7, 29, self.randrange(5)),
            "http_status": self.choice([200] * 9 + [503]),
            "body": self.choice(MALFORMED_BODIES) if self.random() < 0.3 else body,
        }

    def record(self) -> dict:
        fields = self.order_event() | {
            "event_timestamp": self.choice([self.time_text(), "2024-07-20T08:00:00Z"]),
            "order_updated_at": self.choice(
                [f"2024-07-{self.randint(1, 28):02}T06:00:00Z"] * 5 + [self.time_text()]
            ),
            "quantity": self.choice([*COUNTS, INT_MAX + 1, 2.0, 2.5, "2", True]),
            "unit_price": self.choice(
                [3, 0.125, -0.125, 2.675, 99999999.995, 1e30, "4.50", [1], None]
            ),
            "promo_code": self.choice(['a "b"\n', 7, False, None]),
            "ingestion_timestamp": self.choice([{"nested": 1}, [], None]),
        }
        return {name: value for name, value in fields.items() if self.random() < 0.96}

    def drop_lines(self) -> list[dict]:
        folders = [(TRACKING.name, self.scan), (MASTER_DATA.name, self.master_row)] * 5
        folders += [
            (f"{TRACKING.name}/archive", self.scan),
            (f"{TRACKING.name}_old", self.scan),
        ]
        return [
            {
                "file_path": f"{folder}/{file_index}.csv",
                "line_no": line_no,
                "line_text": line,
            }
            for file_index, (folder, row_factory) in enumerate(folders)
            # The first file starts at line 2 to simulate a missing header.
            for line_no, line in enumerate(
                self.csv_file(row_factory), start=1 if file_index else 2
            )
        ]

    def csv_file(self, row_factory) -> list[str]:
        columns = list(row_factory())
        header = self.sample(columns, len(columns) - self.randrange(2)) + self.choices(
            [*columns, ""], k=self.randrange(2)
        )
        rows = [row_factory() for _ in range(self.choice([0, 15, 15, 15]))]
        for row in rows[::4]:
            row["unit_price"] = self.choice(
                ["12,99", "TBD", "1.234", "123456789", " 1", "7"]
            )
        data_lines = [self.csv_line(map(row.get, header)) for row in rows]
        return [
            self.csv_line(header),
            *data_lines,
            *data_lines[:1],
            *self.sample(MALFORMED_LINES, 2),
        ]

    def csv_line(self, values) -> str:
        def format_field(text: str) -> str:
            needs_quotes = "," in text or '"' in text or self.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return ",".join(
            format_field("" if value is None else str(value)) for value in values
        )

    def attempt(self, attempt_id: int) -> dict:
        return {
            "attempt_id": attempt_id,
            "run_id": self.choice(["a", "a", "a", "a", "b", "c", "d", "e", ""]),
            "scheduled_at": self.choice(LOAD_TIMES),
            "source_system": self.choice([*SOURCES, "Orders"]),
            "status": self.choice(
                ["Succeeded", "Succeeded", "succeeded", "Failed", "InProgress"]
            ),
            "started_at": self.choice(LOAD_TIMES),
        }

    def schemas(self) -> list[dict]:
        return [
            {
                "source_system": source,
                "observed_at": datetime(2024, 1, 1) + timedelta(weeks=week),
                "column_name": name,
                "data_type": self.choice(["string"] * 19 + ["int"]),
                "column_no": position + 1,
            }
            for source in ("orders", "master_data")
            for week in range(25)
            for position, name in enumerate(["id", "name", "Name", "zone", "phone", ""])
            if self.random() < (0.93 if position <= week // 4 else 0.05)
        ]
