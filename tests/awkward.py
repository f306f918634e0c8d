"""Small synthetic input tables that cover edge cases.

Includes 64-bit IDs, orphaned foreign keys, extreme amounts, ties, duplicates, nulls wherever they
are allowed, and strings that require careful quoting and escaping.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "null",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "crlf\r\nend",
    "lone\rreturn",
    "#hash",
    "pão 🍞",
    "pão 🍞",
    "x" * 40_000,
]

_ID = pa.int64()
_TEXT = pa.string()
_MOMENT = pa.timestamp("us")
_MONEY = pa.decimal128(10, 2)
_ORDER_FIELDS = {
    "order_id": _ID,
    "customer_id": _ID,
    "order_date": pa.date32(),
    "status": _TEXT,
}
_LINE_FIELDS = {
    "order_id": _ID,
    "product_id": _ID,
    "quantity": pa.int32(),
    "unit_price": _MONEY,
}
SCHEMAS = {
    "shop_customers": {
        "customer_id": _ID,
        **dict.fromkeys(["name", "email", "city", "state"], _TEXT),
        "created_at": _MOMENT,
    },
    "shop_products": {
        "product_id": _ID,
        "name": _TEXT,
        "category": _TEXT,
        "price": _MONEY,
    },
    "shop_orders": _ORDER_FIELDS,
    "shop_order_items": {"order_item_id": _ID, **_LINE_FIELDS},
    "new_orders": {"message_id": _ID, "sent_at": _MOMENT, **_ORDER_FIELDS},
    "new_order_items": {"message_id": _ID, "sent_at": _MOMENT, **_LINE_FIELDS},
    "stock_sheet": {"produto": _TEXT, "estoque_atual": _TEXT},
    "stock_feed": {
        "produto": _TEXT,
        "estoque_atual": _ID,
        "depot": _TEXT,
        "counted_at": _MOMENT,
        "arrived_at": _MOMENT,
    },
    "landing_files": {
        "file_name": _TEXT,
        "arrived_at": _MOMENT,
        "content": pa.binary(),
    },
    "shipment_export": {
        "shipment_id": _ID,
        "order_id": _ID,
        "carrier": _TEXT,
        "parcels": pa.int16(),
        "distance_km": pa.int32(),
        "weight_kg": pa.float32(),
        "freight": _MONEY,
        "insured": pa.bool_(),
        "ship_date": _MOMENT,
        "due_date": pa.date32(),
        "delivered_at": _MOMENT,
        "destination": pa.struct({"city": _TEXT, "state": _TEXT}),
        "tags": pa.list_(_TEXT),
        "note": _TEXT,
    },
    "lake_objects": {"object_key": _TEXT, "size_bytes": _ID, "modified_at": _MOMENT},
    "lake_catalog": {
        "table_id": _ID,
        **dict.fromkeys(["schema_name", "table_name", "folder"], _TEXT),
        "managed": pa.bool_(),
    },
}

# Falls in the New York DST gap, when clocks jumped from 02:00 to 03:00.
_DST_TRANSITION = datetime(2024, 3, 10, 2, 30, 0, 123456)
_STATUSES = (
    ["concluido"] * 8 + ["cancelado"] * 2 + ["Concluido", "concluido ", "concluído", ""]
)
_PRICES = [
    Decimal(text) for text in ("0.00", "0.10", "19.99", "1234.57", "-5.25", "64.35")
]
_RAW_STOCK_COUNTS = [
    "7",
    " 7 ",
    "+7",
    "007",
    "-7",
    "0",
    "7 un",
    "7,5",
    "7.5",
    "7\n",
    "٧",
    "NA",
    "",
    None,
]
_FOLDERS = [
    "a/b/",
    "a/b/c/",
    "a/bc/",
    "a/b_/",
    "A/b/",
    "a//",
    "a/%/",
    "é🍞/x\n/",
    "bronze/vendas/",
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    shop = _generate_shop_tables(rng)
    other_tables = {
        **_generate_messages(rng, shop),
        **_generate_stock(rng, shop),
        **_generate_inventory(rng),
    }
    write_tables(
        output_dir,
        {**shop, **other_tables, "shipment_export": _generate_shipments(rng, shop)},
    )


def _ids(rng: random.Random, count: int) -> list[int]:
    return [-(2**62), 0, 2**62, *rng.sample(range(1, 2**40), count - 3)]


def _keys_with_orphan(rows: list[tuple]) -> list[int]:
    """Return the rows' primary keys plus one orphan key that matches no row."""
    return [row[0] for row in rows] + [-1]


def _random_date(rng: random.Random) -> date:
    return date(2023, 12, 20) + timedelta(
        days=rng.choice([*range(20), *range(70, 130, 3)])
    )


def _with_nulls(rng: random.Random, *values) -> tuple:
    return tuple(None if rng.random() < 0.05 else value for value in values)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def _generate_shop_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    customers = [
        (
            key,
            choice(EDGE_CASE_STRINGS),
            choice(
                ["sem email", f"{rng.randrange(25)}@shop.example", " 1@SHOP.example"]
            ),
            choice(["", "Vila Só", "vila  so"]),
            choice(["", "QK", "QL"]),
            _DST_TRANSITION - timedelta(days=choice([0, 40, 400])),
        )
        for key in _ids(rng, 40)
    ]
    products = [
        (
            key,
            choice(EDGE_CASE_STRINGS),
            choice(["", "Casa", "casa", "Casa "]),
            choice(_PRICES),
        )
        for key in _ids(rng, 24)
    ]
    orders = [
        (
            key,
            choice(_keys_with_orphan(customers)),
            _random_date(rng),
            choice(_STATUSES),
        )
        for key in _ids(rng, 150)
    ]
    order_ids = _keys_with_orphan(orders[:-10])
    product_ids = _keys_with_orphan(products[:-2]) + _keys_with_orphan(products[:4]) * 5
    lines = [
        (
            key,
            choice(order_ids),
            choice(product_ids),
            rng.randint(-2, 5),
            choice(_PRICES),
        )
        for key in _ids(rng, 800)
    ]
    orders.append((2**41, customers[0][0], date(2023, 6, 1), "concluido"))
    lines.append((2**41, 2**41, products[-1][0], 2**31 - 1, Decimal("99999999.99")))
    return dict(zip(SCHEMAS, (customers, products, orders, lines)))


def _generate_messages(rng: random.Random, shop: dict) -> dict[str, list[tuple]]:
    choice = rng.choice
    order_ids = _keys_with_orphan(shop["shop_orders"][-40:]) + list(
        range(2**42, 2**42 + 30)
    )
    customer_ids = _keys_with_orphan(shop["shop_customers"][:9])
    product_ids = _keys_with_orphan(shop["shop_products"])

    def generate_sent_at() -> datetime:
        return datetime(2024, 3, 9, 22) + timedelta(
            0, 1800 * rng.randrange(12), choice([0, 0, 1])
        )

    def generate_order() -> tuple:
        return _with_nulls(
            rng,
            choice(order_ids),
            choice(customer_ids),
            _random_date(rng),
            choice(_STATUSES),
        )

    def generate_line() -> tuple:
        foreign_keys = choice(order_ids), choice(product_ids)
        return _with_nulls(rng, *foreign_keys, choice([-1, 0, 3]), choice(_PRICES))

    return {
        name: _with_duplicates(
            rng,
            [(key, generate_sent_at(), *generate_payload()) for key in _ids(rng, 200)],
        )
        for name, generate_payload in (
            ("new_orders", generate_order),
            ("new_order_items", generate_line),
        )
    }


def _generate_stock(rng: random.Random, shop: dict) -> dict[str, list[tuple]]:
    choice = rng.choice
    product_names = [row[1] for row in shop["shop_products"][:8]] + ["unlisted"]
    sheet_rows = [
        (choice([*EDGE_CASE_STRINGS, "unlisted", None]), choice(_RAW_STOCK_COUNTS))
        for _ in range(150)
    ]
    sheet_rows += [
        (None, None),
        *((name, digits) for name in product_names for digits in ("9" * 17, "1" * 19)),
    ]
    feed_rows = []
    for _ in range(500):
        hours = choice([0, 2.5, 23.999])
        counted_at = datetime.combine(
            _random_date(rng), datetime.min.time()
        ) + timedelta(hours=hours)
        stock_record = _with_nulls(
            rng,
            choice(product_names),
            choice([-1, 0, 0, 4]),
            choice(["A", "a"]),
            counted_at,
        )
        feed_rows.append(
            (
                *stock_record,
                counted_at + timedelta(choice([0, 1, 5]), 0, choice([0, 1])),
            )
        )
    return {"stock_sheet": sheet_rows, "stock_feed": _with_duplicates(rng, feed_rows)}


def _generate_shipments(rng: random.Random, shop: dict) -> list[tuple]:
    choice = rng.choice
    rows = []
    for shipment_id in range(60):
        order_id = choice(_keys_with_orphan(shop["shop_orders"]))
        leading_fields = _with_nulls(
            rng, shipment_id, order_id, choice(["Rota", "rota"]), 2, 9
        )
        delivered_at = _DST_TRANSITION + timedelta(hours=choice([0, 21, 22]))
        delivery_fields = _with_nulls(
            rng, choice(_PRICES), True, _DST_TRANSITION, date(2024, 3, 10), delivered_at
        )
        for _ in range(4):
            destination = choice([None, {"city": None, "state": None}])
            rows.append(
                (
                    *leading_fields,
                    choice([None, float("nan")]),
                    *delivery_fields,
                    destination,
                    choice([[], [None]]),
                    None,
                )
            )
    return rows


def _generate_inventory(rng: random.Random) -> dict[str, list[tuple]]:
    prefixes = [
        *_FOLDERS,
        "",
        "/",
        "a/",
        "landing/x/",
        "bronze/vendas_2/",
        "bronze_old/vendas/",
    ]
    object_keys = [
        prefix + name
        for prefix in prefixes
        for name in ("f", "g/h/i", ".keep", "_x/y", "")
    ]
    objects = [
        (key, rng.choice([0, 5, 2**40]), _DST_TRANSITION)
        for key in sorted(set(object_keys))
    ]
    folders = [
        "a/b/",
        "a/b/",
        "a/b/c/",
        "a/b_/g/",
        "a/%",
        "é🍞/x\n/",
        "nothing/here/",
        "A/",
    ]
    catalog = [
        (key, "s", f"t{key}", folder, key % 2 == 0)
        for key, folder in enumerate(folders)
    ]
    return {"lake_objects": objects, "lake_catalog": catalog}
