"""Helpers for generating and writing small input tables. All people, addresses and emails are fictional."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from guildmart.tables import (
    CRAFTSMEN,
    CUSTOMER_FEED,
    CUSTOMERS,
    FACTS,
    FOREIGN_MART,
    LOAD_LOG,
    ORDER_FEED,
    PRODUCTS,
    SOURCE_CUSTOMERS,
    SOURCE_ORDERS,
    WAREHOUSE_TABLES,
    Table,
)

ALL_TABLES = (
    SOURCE_ORDERS,
    SOURCE_CUSTOMERS,
    *WAREHOUSE_TABLES,
    LOAD_LOG,
    FOREIGN_MART,
    ORDER_FEED,
    CUSTOMER_FEED,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(10,1)": pa.decimal128(10, 1),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(15,2)": pa.decimal128(15, 2),
    "timestamp_ntz": pa.timestamp("us"),
}

Rows = Iterable[Mapping | tuple]


def write_rows(path: Path, table: Table, rows: Rows) -> None:
    """Write one Parquet file. Each row is a tuple of all columns, or a mapping whose missing columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in table.types.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path, row_group_size=100)


def write_tables(data_dir: Path, rows_by_table: Mapping[Table, Rows]) -> str:
    """Write every input table to ``data_dir``. Tables missing from ``rows_by_table`` are written empty."""
    for table in ALL_TABLES:
        write_rows(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    """Generate low-cardinality tables, so that ties, duplicates, nulls and boundary cases are common."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    MARK = datetime(2025, 7, 1, 2, 30, 0, 5)
    NAMES = (
        "Ana Lind",
        "ana lind ",
        "Anna Lint",
        "Бо Рис",
        "Бо Риск",
        "Zoé",
        "Zoé",
        "Xu",
        "",
        "😀 Max",
    )
    EMAILS = (
        "a@shop.example",
        " A@shop.example",
        "b@shop.example",
        "c@shop.example",
        "d@shop.example",
        "",
        " ",
    )
    ADDRESSES = ("1 Mill Lane", "2 Quay\nflat 3", "Ångström Way", "")
    BIRTHDAYS = tuple(
        map(
            date.fromisoformat,
            (
                "1900-01-01",
                "1916-01-01",
                "1980-02-29",
                "2008-01-01",
                "2008-01-02",
                "2026-01-02",
            ),
        )
    )
    TYPES = ("toys", "Toys", "toys ", "glass", "écrin", "")
    PRICES = tuple(
        map(Decimal, ("5.00", "-5.00", "0.00", "10.01", "25.00", "99999999.99"))
    )
    STATUSES = (
        "created",
        "created",
        "in progress",
        "delivery",
        "done",
        "done",
        "cancelled",
        "Done",
        "",
    )
    DAYS = tuple(
        map(
            date.fromisoformat,
            (
                "2024-02-28",
                "2024-02-29",
                "2024-12-31",
                "2025-01-01",
                "2025-06-30",
                "2025-09-01",
            ),
        )
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.people = [
            (self.pick(self.NAMES), self.pick(self.EMAILS)) for _ in range(14)
        ]
        self.goods = [
            tuple(map(self.pick, (("Mug", "mug"), ('"Blue"\t', ""), self.PRICES)))
            for _ in range(9)
        ]

    def tables(self) -> dict[Table, list[dict]]:
        orders = [self.order() for _ in range(400)]
        accounts = [self.account() for _ in range(30)]
        load_times = [
            self.MARK,
            self.MARK,
            self.MARK - timedelta(days=200),
            self.MARK - timedelta(days=900),
        ]
        return {
            SOURCE_ORDERS: orders + self.random.choices(orders[:10], k=60),
            SOURCE_CUSTOMERS: accounts + accounts[:4],
            CRAFTSMEN: self.stored(
                CRAFTSMEN, [self.person("craftsman", self.people[:4]) for _ in range(9)]
            ),
            CUSTOMERS: self.stored(
                CUSTOMERS, [self.person("customer", self.people[:9]) for _ in range(20)]
            ),
            PRODUCTS: self.stored(
                PRODUCTS, [self.product(self.goods[:6]) for _ in range(12)]
            ),
            FACTS: self.stored(FACTS, [self.fact() for _ in range(400)]),
            LOAD_LOG: [
                {"id": load_id, "load_dttm": load_dttm}
                for load_id, load_dttm in enumerate(load_times)
            ],
            ORDER_FEED: self.feed([self.order() for _ in range(500)]),
            CUSTOMER_FEED: self.feed(
                self.random.choices([self.account() for _ in range(30)], k=90)
            ),
            FOREIGN_MART: [self.report_row(row_id) for row_id in range(-5, 200, 3)],
        }

    def with_gaps(self, **row: object) -> dict:
        return {
            column: value
            for column, value in row.items()
            if self.random.random() > 0.05
        }

    def skewed_id(self, upper_bound: int) -> int:
        return (
            1
            if self.random.random() < 1 / 3
            else self.random.randrange(-1, upper_bound)
        )

    def person(self, entity: str, natural_keys: list[tuple]) -> dict:
        name, email = self.pick(natural_keys)
        address = self.pick(self.ADDRESSES)
        birthday = self.pick(self.BIRTHDAYS)
        values = {
            "name": name,
            "email": email,
            "address": address,
            "birthday": birthday,
        }
        return self.with_gaps(
            **{f"{entity}_{column}": value for column, value in values.items()}
        )

    def account(self) -> dict:
        return self.with_gaps(customer_id=self.skewed_id(20)) | self.person(
            "customer", self.people
        )

    def product(self, natural_keys: list[tuple]) -> dict:
        key = dict(zip(PRODUCTS.natural_key, self.pick(natural_keys), strict=True))
        return self.with_gaps(**key, product_type=self.pick(self.TYPES))

    def fact(self) -> dict:
        created_date = self.pick(self.DAYS)
        return self.with_gaps(
            product_id=self.skewed_id(13),
            craftsman_id=self.skewed_id(10),
            customer_id=self.skewed_id(22),
            order_created_date=created_date,
            order_completion_date=self.pick(
                [None, created_date + timedelta(self.pick((-3, 0, 1, 2, 7, 40)))]
            ),
            order_status=self.pick(self.STATUSES),
        )

    def order(self) -> dict:
        craftsman = self.person("craftsman", self.people[:5])
        return (
            self.with_gaps(order_id=self.skewed_id(12))
            | self.fact()
            | craftsman
            | self.product(self.goods)
        )

    def report_row(self, row_id: int) -> dict:
        grain = {
            "customer_id": self.skewed_id(22),
            "report_period": f"{self.pick(self.DAYS):%Y-%m}",
        }
        return (
            {"id": row_id}
            | grain
            | self.with_gaps(customer_name=self.pick(self.NAMES), count_order=1)
        )

    def stored(self, table: Table, rows: list[dict]) -> list[dict]:
        load_offsets = [
            timedelta(days=days) for days in (0, 0, 1, 30, 30, 200, 200, 400, 400, -9)
        ] + [-timedelta.resolution]
        return [
            row
            | {
                table.columns[0]: row_id,
                "load_dttm": self.MARK - self.pick(load_offsets),
            }
            for row_id, row in enumerate(rows, start=-1)
        ]

    def feed(self, rows: list[dict]) -> list[dict]:
        def generate_event_time() -> datetime:
            days = self.pick((0, 1, 6, 7, 21, 22, 28))
            minutes = self.pick((0, 30, 60, 75, 1439))
            return datetime(2026, 1, 1) + timedelta(
                days=days, minutes=minutes, microseconds=self.pick((0, 0, 1))
            )

        delays = [
            timedelta(0),
            timedelta(days=1),
            timedelta(days=1, microseconds=1),
            timedelta(days=40),
        ]
        changes = [row | {"changed_at": generate_event_time()} for row in rows]
        changes += self.random.choices(changes, k=len(changes) // 5)
        events = [
            change | {"received_at": change["changed_at"] + self.pick(delays)}
            for change in changes
        ]
        events.sort(key=lambda event: event["received_at"])
        return [event | {"feed_seq": feed_seq} for feed_seq, event in enumerate(events)]
