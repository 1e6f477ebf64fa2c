"""A shop dataset small enough to verify by hand. All people, addresses and emails are fictional."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from guildmart.tables import CRAFTSMEN, CUSTOMERS, FACTS, PRODUCTS

# Load timestamps: two on the same day and one on the next.
MORNING = datetime(2024, 3, 1, 2)
NOON = datetime(2024, 3, 1, 12)
NEXT_DAY = datetime(2024, 3, 2, 2)
BIRTHDAY = date(1990, 5, 17)


def person(person_id: int, name: str, address: str | None = "1 Mill Lane") -> tuple:
    """Build a craftsman or customer dimension row."""
    return person_id, name, address, BIRTHDAY, f"{name.lower()}@shop.example", MORNING


def product(product_id: int, name: str, category: str | None, price: str) -> tuple:
    return product_id, name, "handmade", category, Decimal(price), MORNING


def fact(
    order_id: int,
    dimension_ids: tuple[int, int, int],
    created: str,
    completed: str | None,
    status: str | None,
) -> tuple:
    """Build an order fact row. ``dimension_ids`` is ``(product_id, craftsman_id, customer_id)``."""
    return (
        order_id,
        *dimension_ids,
        date.fromisoformat(created),
        completed and date.fromisoformat(completed),
        status,
        MORNING,
    )


def account(source_id: int, name: str, **other: object) -> dict:
    """Build a source customer record."""
    return (
        dict(zip(CUSTOMERS.columns[:-1], person(source_id, name)[:-1], strict=True))
        | other
    )


def order(source_id: int, customer_id: int | None, **other: object) -> dict:
    """Build a source order record, by default for Ivo's kite. Its source IDs differ from the warehouse IDs."""
    return {
        "order_id": source_id,
        "order_created_date": date(2024, 3, 1),
        "order_status": "created",
        **dict(zip(CRAFTSMEN.columns[:-1], person(11, "Ivo")[:-1], strict=True)),
        **dict(
            zip(
                PRODUCTS.columns[:-1],
                product(102, "Kite", "toy", "10.00")[:-1],
                strict=True,
            )
        ),
        "customer_id": customer_id,
        **other,
    }


WAREHOUSE = {
    CRAFTSMEN: [person(10, "Ivo"), person(11, "Jun")],
    CUSTOMERS: [person(1, "Ada"), person(2, "Ben"), person(3, "Cy")],
    PRODUCTS: [
        product(100, "Kite", "toy", "10.00"),
        product(101, "Doll", "toy", "20.05"),
        product(102, "Tote", "bag", "5.50"),
    ],
    FACTS: [
        fact(1, (100, 10, 1), "2024-01-05", "2024-01-08", "done"),
        fact(2, (102, 10, 1), "2024-01-20", None, "created"),
        fact(3, (102, 11, 2), "2024-01-15", "2024-01-16", "done"),
        fact(4, (100, 10, 2), "2024-01-18", "2024-01-22", "done"),
    ],
}
LATER_FACTS = [
    fact(5, (101, 11, 1), "2024-02-02", "2024-02-06", "done"),
    fact(6, (101, 10, 3), "2024-02-10", None, "cancelled"),
    fact(7, (101, 10, 3), "2024-02-11", None, "delivery"),
    fact(8, (102, 10, 3), "2024-02-12", None, None),
]
