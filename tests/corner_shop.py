"""A shop dataset small enough to verify by hand. All names and addresses are fictional."""

from datetime import date, datetime
from decimal import Decimal

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 5) for month in (1, 2, 3, 4))
SIGNUP_TIME = datetime(2023, 12, 1, 8, 30)

TABLES = {
    "shop_customers": [
        (1, "Ana", "ana@shop.example", "Vila Alta", "QK", SIGNUP_TIME),
        (2, "Rui", "rui@shop.example", "Vila Baixa", "QL", SIGNUP_TIME),
    ],
    "shop_products": [
        (1, "Caneca", "Cozinha", Decimal("10.10")),
        (2, "Vaso", "Jardim", Decimal("20.20")),
    ],
    "shop_orders": [
        (1, 1, JANUARY, "concluido"),
        (2, 2, JANUARY, "concluido"),
        (3, 1, FEBRUARY, "concluido"),
        (4, 2, MARCH, "cancelado"),
    ],
    "shop_order_items": [
        (1, 1, 1, 3, Decimal("10.10")),
        (2, 1, 2, 1, Decimal("20.20")),
        (3, 2, 1, 1, Decimal("9.90")),
        (4, 3, 2, 2, Decimal("20.20")),
        (5, 4, 2, 5, Decimal("20.20")),
    ],
    "stock_sheet": [("Caneca", "4"), ("Vaso", "esgotado"), ("caneca", "9")],
    # Order 3 moves to April, order 5 is new, and order 6 references an unknown customer.
    "new_orders": [
        (1, datetime(2024, 4, 5, 9), 3, 1, APRIL, "concluido"),
        (2, datetime(2024, 4, 5, 10), 5, 2, APRIL, "concluido"),
        (3, datetime(2024, 4, 5, 11), 6, 99, APRIL, "concluido"),
    ],
    "new_order_items": [
        (1, datetime(2024, 4, 5, 10), 5, 1, 1, Decimal("10.10")),
        (1, datetime(2024, 4, 5, 10), 5, 1, 1, Decimal("10.10")),
        (2, datetime(2024, 4, 5, 11), 6, 1, 1, Decimal("10.10")),
    ],
    "stock_feed": [("Vaso", 0, "D", datetime(2024, 1, 20), datetime(2024, 1, 22))],
}

EXPECTED_DAILY_SALES = [(JANUARY, 2, 60.4), (FEBRUARY, 1, 40.4)]
EXPECTED_CATEGORY_SALES = [("Cozinha", 4, 40.2), ("Jardim", 3, 60.6)]
EXPECTED_DAILY_SALES_AFTER_INSERT = [*EXPECTED_DAILY_SALES, (APRIL, 1, 10.1)]
EXPECTED_DAILY_SALES_AFTER_MERGE = [(JANUARY, 2, 60.4), (APRIL, 2, 50.5)]

DATABASE_TABLES = {
    "customers": (
        "customer_id INT PRIMARY KEY, name VARCHAR(80), email VARCHAR(80), city VARCHAR(80), "
        "state VARCHAR(2), created_at TIMESTAMP"
    ),
    "products": (
        "product_id INT PRIMARY KEY, name VARCHAR(80), category VARCHAR(80), price DECIMAL(10, 2)"
    ),
    "orders": (
        "order_id INT PRIMARY KEY, customer_id INT REFERENCES customers, order_date DATE, "
        "status VARCHAR(20)"
    ),
    "order_items": (
        "order_item_id INT PRIMARY KEY, order_id INT REFERENCES orders, "
        "product_id INT REFERENCES products, quantity INT, unit_price DECIMAL(10, 2)"
    ),
}
