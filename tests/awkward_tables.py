"""A small marketplace dataset with frequent data quality issues. All personal data and text are synthetic.

Values are sampled from short lists, so nulls, ties, duplicate keys, conflicting attributes, missing
dimension members, overflowing amounts and timestamps exactly on a watermark all occur many times.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from kilnhouse import schemas
from tests.support import write_tables

NAMES = [
    "Ann Lee",
    "ann lee",
    " Ann Lee ",
    "Ann Le",
    "Bo",
    "",
    "Zoë Ray",
    "Zoë Ray",
    "Юля 😀",
    "Юля ～",
    None,
]
EMAILS = [
    "a@shop.example",
    "A@shop.example",
    "b@shop.example",
    "c@shop.example",
    "",
    None,
]
ADDRESSES = [
    "1 Mill Row",
    '2 "Old" Yard,\r\nback\\door\t|',
    "",
    "null",
    "Ул. 😀",
    "Ул. ～",
    " ",
    None,
]
BIRTHDAYS = [
    date(1900, 1, 1),
    date(1980, 2, 29),
    date(1980, 2, 29),
    date(1991, 7, 4),
    date(1999, 12, 31),
    None,
]
PRODUCT_NAMES = ["Bowl", "bowl", "Scarf", "Scarf", "Ring", None]
DESCRIPTIONS = ["", "Blue, glazed", "Blue, glazed", "long " * 3000, None]
TYPES = ["ceramics", "textile", "textile ", "Jewelry", "", None]
USUAL_PRICES = [
    "0.00",
    "0.05",
    "-0.05",
    "10.01",
    "10.01",
    "50.50",
    "50.50",
    "-38.45",
    "100.00",
]
PRICES = [*map(Decimal, [*USUAL_PRICES, "999999999.99", "9999999999999.99"]), None]
STATUSES = [
    "created",
    "in progress",
    "delivery",
    "done",
    "done",
    "Done",
    "done ",
    "cancelled",
    "",
    None,
]
DAYS = [
    date(2022, 12, 31),
    date(2023, 1, 1),
    *(date(2024, month, 28) for month in (2, 6, 8, 9, 10, 11, 12)),
]
LOAD_TIMES = [
    *[datetime(2022, 6, 1, 3)] * 4,
    *[datetime(2023, 3, 26, 2, 30)] * 4,
    datetime(2024, 1, 1),
    datetime(2024, 12, 1),
    datetime(2024, 12, 1, 0, 0, 0, 1),
    datetime(2024, 12, 15, 3),
]


def write_edge_case_tables(data_dir, seed=7):
    """Write all twelve input tables and return their directory."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_person(entity):
        attributes = {
            "name": NAMES,
            "email": EMAILS,
            "address": ADDRESSES,
            "birthday": BIRTHDAYS,
        }
        return {
            f"{entity}_{attribute}": choice(values)
            for attribute, values in attributes.items()
        }

    def make_product(entity):
        attributes = {
            "name": PRODUCT_NAMES,
            "description": DESCRIPTIONS,
            "type": TYPES,
            "price": PRICES,
        }
        return {
            f"{entity}_{attribute}": choice(values)
            for attribute, values in attributes.items()
        }

    def make_order_state(created_date):
        completion_date = choice(
            [
                None,
                None,
                *(created_date + timedelta(days) for days in (-3, 0, 1, 4, 45)),
            ]
        )
        return {
            "order_created_date": created_date,
            "order_completion_date": completion_date,
            "order_status": choice(STATUSES),
        }

    factories = {
        "craftsman": make_person,
        "product": make_product,
        "customer": make_person,
    }
    sizes = {"craftsman": 14, "product": 40, "customer": 90}
    dimensions = {
        entity: {
            member_id: factories[entity](entity)
            for member_id in [*range(-1, size), 5_000_000_000]
        }
        for entity, size in sizes.items()
    }
    tables = {
        f"d_{entity}": [
            {f"{entity}_id": member_id, **row, "load_dttm": choice(LOAD_TIMES)}
            for member_id, row in rows.items()
            if member_id != 3
        ]
        for entity, rows in dimensions.items()
    }
    facts = []
    for i in range(400):
        fact = {
            f"{entity}_id": choice(list(rows)) for entity, rows in dimensions.items()
        }
        if rng.random() < 1 / 3:
            fact["customer_id"] = 1
        fact |= make_order_state(choice(DAYS))
        if facts and rng.random() < 0.1:
            existing_fact = choice(facts)
            fact = existing_fact | make_order_state(existing_fact["order_created_date"])
        facts.append(fact | {"order_id": i * 3, "load_dttm": choice(LOAD_TIMES)})

    def make_source_row():
        fact = choice(facts)
        row = fact | {"order_id": rng.randrange(80)}
        for entity, rows in dimensions.items():
            changes = {
                name: value
                for name, value in factories[entity](entity).items()
                if rng.random() < 0.12
            }
            row |= rows[fact[f"{entity}_id"]] | changes
        return (
            row
            if rng.random() < 0.5
            else row | make_order_state(fact["order_created_date"])
        )

    shared_rows = [make_source_row() for _ in range(25)]
    for name in schemas.SOURCE_TABLES:
        rows = shared_rows + [make_source_row() for _ in range(70)]
        tables[name] = rows + rng.sample(rows, 15)
    # Two products missing from the dimension, each ordered twice by the same five customers.
    for i in range(20):
        ids = {
            "order_id": i * 3 + 1,
            "customer_id": i % 5,
            "product_id": (-2, 3)[i % 2],
        }
        facts.append(facts[i] | ids)
    return write_tables(data_dir, f_order=facts, **tables)
