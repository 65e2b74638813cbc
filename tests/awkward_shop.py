"""A small synthetic shop dataset for the tests, designed to cover as many edge cases as possible.

Values come from short lists, so ties, duplicates and exact boundary cases are common. The data is
skewed towards one order id, one customer, one city and one row, and every event field has nulls.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Any

from orderloom.schema import EVENT_FIELDS, STATUSES
from tests.support import make_event, make_message, make_raw_row

_AMOUNTS = [
    0.01,
    499.99,
    500,
    1000,
    2000,
    5000,
    5000.01,
    6000,
    10000,
    10000.01,
    99999999.99,
    0,
    -12.5,
]
_CITIES = [
    "Pune",
    " pune ",
    "PUNE",
    "d'ab-CD 2ND_x",
    " Éze\t",
    "Éze",
    "",
    "  ",
    "𝒜b",
    "￮ville",
]
_CATEGORIES = ["Home", "Home ", "home", "Décor", "Music", ""]
_METHODS = [
    "UPI",
    " upi ",
    "COD",
    "cod\t",
    "Credit Card",
    "DEBIT CARD",
    "Net Banking",
    "Wallet",
]

# Deliberately malformed payloads.
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"42",
    b"[]",
    b"timed out",
    b"\x8f\xc0\xfe",
    b'{"order_id": "o1',
    b'{"Amount": 5, "x": {}}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict[str, Any]]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "raw_orders": _random_raw_orders(rng),
        "order_messages": _random_messages(rng),
        "order_outbox": [
            _random_event(rng, datetime(2024, 3, 31, 20)) for _ in range(50)
        ],
        "user_profiles": [
            {
                "user_id": f"u{index}",
                "signed_up_at": rng.choice(
                    [None, datetime(2023, 1, 1, 23, 59), datetime(2024, 6, 1)]
                ),
                "membership": rng.choice([None, "basic", "plus"]),
            }
            for index in range(0, 120, 2)
        ],
        "product_catalog": [
            {
                "product_id": f"P{index}",
                "product_name": "Lamp",
                "category": "Home",
                "list_price": Decimal(625),
            }
            for index in range(36)
        ],
        "city_lookup": [
            {"city": "Pune", "sales_region": "West", "city_tier": 1},
            {"city": "D'Ab-Cd 2nd_X", "sales_region": None, "city_tier": None},
        ],
    }


def _random_event(rng: random.Random, event_ts: datetime) -> dict[str, Any]:
    order_index = rng.randrange(300)
    customer_index = (
        rng.choice([0, 0, 1, 2]) if rng.random() < 0.35 else order_index % 120
    )
    # Customers with adjacent ids buy adjacent products, which links the products in a co-purchase chain.
    product_index = (
        rng.randrange(40)
        if customer_index < 3
        else (customer_index // 3 + rng.randrange(3)) % 40
    )
    event = make_event(
        order_id="" if rng.random() < 0.25 else f"o{order_index}",
        user_id=f"u{customer_index}",
        product_id=f"P{product_index}",
        product_name=rng.choice(["Lamp", " Lamp", 'Lamp "№ 3"']),
        category=rng.choice(_CATEGORIES),
        quantity=rng.choice([1, 1, 2, 4, 0, -1, 2**31 - 1]),
        unit_price=rng.choice([499.99, 500, 625, 625.01]),
        amount=rng.choice(_AMOUNTS),
        status=rng.choice(
            [
                *STATUSES[:4] * 3,
                "placed",
                "placed",
                "cancelled",
                "Placed",
                "placed ",
                "returned",
            ]
        ),
        city="Pune" if rng.random() < 0.35 else rng.choice(_CITIES),
        payment_method=rng.choice(_METHODS),
        event_ts=(
            event_ts
            if rng.random() < 0.97
            else rng.choice([datetime(1970, 1, 1), datetime(2037, 7, 1, 8)])
        ),
    )
    return event | {name: None for name in EVENT_FIELDS if rng.random() < 0.03}


def _random_raw_orders(rng: random.Random) -> list[dict[str, Any]]:
    day_offsets = [
        -3,
        0,
        1,
        4,
        28,
        35,
        42,
        49,
        56,
        59,
        82,
        83,
        84,
        98,
        104,
        105,
        109,
        110,
        111,
    ]
    times_of_day = [timedelta(hours=hours) for hours in (0, 6, 17, 17.9, 18)] + [
        timedelta(days=1, microseconds=-1)
    ]
    delays = [
        timedelta(seconds=seconds)
        for seconds in (-1, 0, 29.999999, 30, 60, 300, 600, 600.000001, 86400)
    ]
    rows = []
    for _ in range(1500):
        event_ts = (
            datetime(2023, 12, 4)
            + timedelta(days=rng.choice(day_offsets))
            + rng.choice(times_of_day)
        )
        ingested_at = (
            event_ts + rng.choice(delays)
            if rng.random() < 0.95
            else datetime(2024, 3, rng.choice([18, 22]))
        )
        rows.append(
            make_raw_row(**_random_event(rng, event_ts), ingested_at=ingested_at)
        )
    resent = [
        row | {"ingested_at": datetime(2024, 3, 23), "is_high_value": None}
        for row in rows[:100]
    ]
    duplicates = [
        make_raw_row(
            event_ts=datetime(2024, 2, 26, 6), ingested_at=datetime(2024, 2, 26, 7)
        )
    ] * 500
    return rng.sample(rows + resent + duplicates, 2100)


def _random_messages(rng: random.Random) -> list[dict[str, Any]]:
    lags = [
        timedelta(seconds=seconds)
        for seconds in (0, 0, 0, 300, 600, -600, 600.000001, -600.000001, 90000)
    ]
    messages = []
    for _ in range(900):
        sent_at = datetime(2024, 3, 27, 21) + timedelta(minutes=5 * rng.randrange(72))
        sent_at += timedelta(milliseconds=rng.choice([0, 0, 0, 1, 29999, 30000]))
        messages.append(
            make_message(
                sent_at,
                rng.choice([0, 0, 1, 5]),
                **_random_event(rng, sent_at - rng.choice(lags)),
            )
        )
    for original in messages[:150]:
        messages.append(
            original
            | {
                "broker_ts": original["broker_ts"]
                + timedelta(minutes=rng.choice([0, 5, 120]))
            }
        )
    messages += [
        original | {"msg_value": payload}
        for original, payload in zip(messages, _MALFORMED_PAYLOADS * 3, strict=False)
    ]
    messages += [make_message(event_ts=datetime(2024, 3, 28), amount=6000)] * 300

    # Offsets are only roughly ordered by broker timestamp, and have gaps.
    messages.sort(
        key=lambda message: message["broker_ts"] + timedelta(minutes=rng.uniform(0, 7))
    )
    offsets = dict.fromkeys([0, 1, 5], 2**32)
    messages_with_offsets = []
    for message in messages:
        offsets[message["msg_partition"]] += rng.choice([1, 1, 1, 1, 2, 9])
        messages_with_offsets.append(
            message | {"msg_offset": offsets[message["msg_partition"]]}
        )
    return rng.sample(messages_with_offsets, len(messages_with_offsets))
