"""Expected job outputs, defined as independent DuckDB SQL queries over the input tables."""

from terrace.functions.cells import MISSING_TOKENS

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

# Common table expressions shared by several queries.

SALES_CTE = """sales AS (
    SELECT o.order_id, o.order_date, o.status, c.customer_id, c.name AS customer_name,
           c.city AS customer_city, c.state AS customer_state, p.product_id,
           p.name AS product_name, p.category AS product_category, i.quantity, i.unit_price,
           i.quantity::DECIMAL(20, 0) * i.unit_price AS item_total
    FROM shop_orders o, shop_customers c, shop_order_items i, shop_products p
    WHERE o.status = 'concluido' AND c.customer_id = o.customer_id
      AND i.order_id = o.order_id AND p.product_id = i.product_id
)"""

STOCK_CTE = f"""stock AS (
    SELECT CASE WHEN produto NOT IN ({_MISSING_TOKENS_SQL}) THEN produto END AS produto,
           CASE WHEN regexp_full_match(estoque_atual, ' *[+-]?[0-9]{{1,18}} *')
                THEN trim(estoque_atual)::BIGINT END AS estoque_atual
    FROM stock_sheet
)"""

VALID_STOCK_COUNTS_CTE = """kept AS (
    SELECT depot, produto, estoque_atual, counted_at, arrived_at
    FROM stock_feed WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY depot, produto, counted_at ORDER BY arrived_at DESC, estoque_atual DESC) = 1
)"""

VALID_ORDERS_CTE = """valid AS (
    SELECT DISTINCT * FROM (FROM new_orders WHERE COLUMNS(*) IS NOT NULL)
    WHERE customer_id IN (SELECT customer_id FROM shop_customers)
), latest AS (
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, message_id DESC) = 1
)"""

COMPLETE_LINES_CTE = (
    "lines AS (SELECT DISTINCT * FROM new_order_items WHERE COLUMNS(*) IS NOT NULL)"
)

# Queries.

CONTROL_TOTALS_SQL = f"""
WITH {SALES_CTE}, total AS (SELECT coalesce(sum(item_total), 0)::DOUBLE FROM sales)
SELECT 'bronze' AS layer, 'customers' AS table_name, count(*) AS row_count, NULL::DOUBLE AS amount
FROM shop_customers
UNION ALL SELECT 'bronze', 'products', count(*), NULL FROM shop_products
UNION ALL SELECT 'bronze', 'orders', count(*), NULL FROM shop_orders
UNION ALL SELECT 'bronze', 'order_items', count(*),
                 coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0)::DOUBLE
          FROM shop_order_items
UNION ALL SELECT 'silver', 'sales', count(*), (FROM total) FROM sales
UNION ALL SELECT 'gold', 'sales_by_day', count(DISTINCT order_date), (FROM total) FROM sales
UNION ALL SELECT 'gold', 'sales_by_category', count(DISTINCT product_category), (FROM total)
          FROM sales
"""

CUSTOMERS_SQL = "SELECT * FROM shop_customers"
PRODUCTS_SQL = "SELECT * REPLACE (price::DOUBLE AS price) FROM shop_products"
ORDERS_SQL = "SELECT * FROM shop_orders"
ORDER_ITEMS_SQL = (
    "SELECT * REPLACE (unit_price::DOUBLE AS unit_price) FROM shop_order_items"
)

SALES_SQL = f"""
WITH {SALES_CTE}
SELECT * REPLACE (unit_price::DOUBLE AS unit_price, item_total::DOUBLE AS item_total) FROM sales
"""

SALES_BY_DAY_SQL = f"""
WITH {SALES_CTE}
SELECT order_date, count(DISTINCT order_id) AS num_pedidos, sum(item_total)::DOUBLE AS receita
FROM sales GROUP BY ALL
"""

SALES_BY_CATEGORY_SQL = f"""
WITH {SALES_CTE}
SELECT product_category, sum(quantity)::BIGINT AS unidades_vendidas,
       sum(item_total)::DOUBLE AS receita
FROM sales GROUP BY ALL
"""

REVENUE_BY_NAME_SQL = f"""
WITH {SALES_CTE}
SELECT customer_name, sum(item_total)::DOUBLE AS receita FROM sales GROUP BY ALL
"""

TOP_CUSTOMERS_SQL = (
    f"{REVENUE_BY_NAME_SQL} ORDER BY receita DESC, customer_name LIMIT 3"
)

REVENUE_BY_ACCOUNT_SQL = f"""
WITH {SALES_CTE}
SELECT customer_id, customer_name, count(DISTINCT order_id) AS num_pedidos,
       max(order_date) AS last_order_date, sum(item_total)::DOUBLE AS receita
FROM sales GROUP BY ALL
"""

EXPORTED_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT order_id, order_date, customer_name, product_name, quantity,
       unit_price::DOUBLE AS unit_price
FROM sales
"""

GOODS_SOLD_SQL = f"""
WITH {SALES_CTE}
SELECT order_id, product_id, quantity::BIGINT AS quantity, item_total::DOUBLE AS item_total
FROM sales WHERE quantity > 0
"""

RANGE_BY_CATEGORY_SQL = f"""
WITH {SALES_CTE}
SELECT product_category,
       (SELECT count(*) FROM shop_products WHERE category = product_category) AS products_listed,
       count(DISTINCT product_id) AS products_sold, sum(item_total)::DOUBLE AS receita,
       receita / products_sold AS receita_per_product
FROM sales GROUP BY product_category
"""

ORDERS_BY_STATUS_SQL = """
SELECT status, count(*) AS order_count, min(order_date) AS first_date,
       max(order_date) AS last_date, false AS in_catalog
FROM shop_orders GROUP BY status
"""

VALUED_STOCK_SQL = f"""
WITH {STOCK_CTE}
SELECT produto, category AS categoria, price::DOUBLE AS preco_unitario, estoque_atual,
       (estoque_atual * price)::DOUBLE AS valor_em_estoque
FROM stock JOIN shop_products ON name = produto
"""

STOCK_BY_CATEGORY_SQL = f"""
WITH {STOCK_CTE}
SELECT category AS categoria, sum(estoque_atual)::BIGINT AS unidades_em_estoque,
       sum(estoque_atual * price)::DOUBLE AS valor_total
FROM stock JOIN shop_products ON name = produto GROUP BY ALL
"""

STOCK_ARTIFACTS_SQL = f"""
WITH {STOCK_CTE}, pairs AS (SELECT category FROM stock JOIN shop_products ON name = produto)
SELECT 'landing/estoque.csv' AS artifact, count(*) AS rows_before, false AS exists_after FROM stock
UNION ALL SELECT 'bronze.estoque', count(*), false FROM stock
UNION ALL SELECT 'bronze.products', count(*), true FROM shop_products
UNION ALL SELECT 'silver.estoque_valorizado', count(*), false FROM pairs
UNION ALL SELECT 'gold.estoque_por_categoria', count(DISTINCT category), false FROM pairs
UNION ALL SELECT 'database.estoque_por_categoria', count(DISTINCT category), false FROM pairs
"""

CURRENT_STOCK_SQL = f"""
WITH {VALID_STOCK_COUNTS_CTE}
SELECT * FROM kept
QUALIFY row_number() OVER (PARTITION BY depot, produto ORDER BY counted_at DESC) = 1
"""

CARRIER_PERFORMANCE_SQL = """
SELECT carrier, date_trunc('month', order_date)::DATE AS order_month, count(*) AS shipments,
       count(delivered_at) AS delivered,
       count(*) FILTER (delivered_at::DATE > due_date) AS late, sum(freight)::DOUBLE AS freight
FROM (SELECT DISTINCT * FROM shipment_export) JOIN shop_orders USING (order_id)
WHERE status = 'concluido' AND carrier IS NOT NULL
GROUP BY ALL
"""

DECLARED_SHIPMENTS_SQL = """
SELECT shipment_id, carrier, parcels::INTEGER AS parcels, freight::DOUBLE AS freight, insured,
       ship_date::DATE AS ship_date, due_date, delivered_at
FROM shipment_export
"""

ORDER_VALIDATION_SQL = """
WITH messages AS (SELECT *, count(*) AS deliveries FROM new_orders GROUP BY ALL),
checked AS (
    SELECT *, CASE
        WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR status IS NULL
            THEN 'missing_value'
        WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers) THEN 'unknown_customer'
        WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'existing_order' END AS refusal
    FROM messages
)
SELECT message_id, order_id, deliveries, coalesce(refusal, CASE
    WHEN row_number() OVER (PARTITION BY order_id, refusal ORDER BY sent_at, message_id) = 1
    THEN 'accepted' ELSE 'repeated_order' END) AS verdict
FROM checked
"""

INSERTED_LINES_SQL = f"""
WITH {VALID_ORDERS_CTE}, {COMPLETE_LINES_CTE}
SELECT (SELECT coalesce(max(order_item_id), 0) FROM shop_order_items)
           + row_number() OVER (ORDER BY sent_at, message_id) AS order_item_id,
       message_id, order_id, product_id, quantity, unit_price
FROM lines
WHERE product_id IN (SELECT product_id FROM shop_products)
  AND order_id IN (SELECT order_id FROM shop_orders UNION SELECT order_id FROM valid)
"""

DAYS_AFTER_INSERT_SQL = f"""
WITH {SALES_CTE}, {VALID_ORDERS_CTE}, {COMPLETE_LINES_CTE}, all_orders AS (
    FROM shop_orders
    UNION ALL
    SELECT order_id, customer_id, order_date, status FROM valid
    WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at, message_id) = 1
), all_lines AS (FROM shop_order_items UNION ALL BY NAME FROM lines)
SELECT o.order_date, count(DISTINCT order_id) AS num_pedidos,
       sum(quantity::DECIMAL(20, 0) * unit_price)::DOUBLE AS receita,
       (SELECT sum(item_total)::DOUBLE FROM sales WHERE order_date = o.order_date) AS receita_before
FROM all_lines JOIN all_orders o USING (order_id)
JOIN shop_products USING (product_id) JOIN shop_customers USING (customer_id)
WHERE status = 'concluido' GROUP BY o.order_date
"""

MERGED_ORDERS_SQL = f"""
WITH {VALID_ORDERS_CTE}
SELECT order_id, coalesce(m.customer_id, o.customer_id) AS customer_id,
       coalesce(m.order_date, o.order_date) AS order_date, coalesce(m.status, o.status) AS status,
       CASE WHEN o.status IS NULL THEN 'inserted'
            WHEN m.customer_id <> o.customer_id OR m.order_date <> o.order_date
                 OR m.status <> o.status THEN 'updated'
            ELSE 'kept' END AS action
FROM shop_orders o FULL JOIN latest m USING (order_id)
"""

CHANGED_DAYS_SQL = f"""
WITH {COMPLETE_LINES_CTE}, earlier AS ({SALES_BY_DAY_SQL}), later AS (
    SELECT order_date, count(DISTINCT order_id) AS num_pedidos,
           sum(quantity::DECIMAL(20, 0) * unit_price)::DOUBLE AS receita
    FROM (FROM shop_order_items UNION ALL BY NAME FROM lines)
    JOIN ({MERGED_ORDERS_SQL}) USING (order_id)
    JOIN shop_products USING (product_id) JOIN shop_customers USING (customer_id)
    WHERE status = 'concluido' GROUP BY ALL
), both_states AS (
    SELECT order_date, coalesce(earlier.num_pedidos, 0) AS num_pedidos_before,
           coalesce(earlier.receita, 0) AS receita_before,
           coalesce(later.num_pedidos, 0) AS num_pedidos, coalesce(later.receita, 0) AS receita
    FROM earlier FULL JOIN later USING (order_date)
)
SELECT * FROM both_states WHERE num_pedidos_before <> num_pedidos OR receita_before <> receita
"""

STATUS_HISTORY_SQL = f"""
WITH {VALID_ORDERS_CTE}, entries AS (
    SELECT order_id, status, sent_at, message_id FROM valid
    UNION ALL
    SELECT order_id, status, NULL, NULL FROM shop_orders SEMI JOIN valid USING (order_id)
), changes AS (
    FROM entries
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY order_id ORDER BY sent_at NULLS FIRST, message_id)
)
SELECT order_id, (row_number() OVER history)::INTEGER AS version, status, sent_at AS valid_from,
       lead(sent_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY order_id ORDER BY sent_at NULLS FIRST, message_id)
"""

LENIENT_DAYS_SQL = """
SELECT order_date, count(DISTINCT order_id) AS num_pedidos, sum(total)::DOUBLE AS receita,
       (sum(total) FILTER (status = 'concluido'))::DOUBLE AS receita_before, count(*) AS silver_rows
FROM (SELECT *, quantity::DECIMAL(20, 0) * unit_price AS total FROM shop_order_items)
JOIN shop_orders USING (order_id)
SEMI JOIN shop_customers USING (customer_id)
SEMI JOIN shop_products USING (product_id)
WHERE status IN ('concluido', 'Concluido', 'concluído', 'concluido ')
GROUP BY order_date
"""
