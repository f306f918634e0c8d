"""Independent DuckDB reference queries that define the expected output of the reports."""

from terrace.plans.expected import VALID_STOCK_COUNTS_CTE, SALES_CTE, STOCK_CTE

_MONTH = "date_trunc('month', order_date)::DATE"
_AS_OF_DATE = "(SELECT max(order_date) FROM shop_orders)"
_BASKETS_CTE = f"""{SALES_CTE}, baskets AS (SELECT DISTINCT order_id, product_id FROM sales),
basket_count AS (SELECT count(DISTINCT order_id) FROM baskets)"""

SALES_BY_LOCATION_SQL = f"""
WITH {SALES_CTE}
SELECT ['city', 'state', '', 'total'][1 + grouping(customer_state, customer_city)] AS level,
       coalesce(customer_state, '') AS state, coalesce(customer_city, '') AS city,
       count(DISTINCT order_id) AS num_pedidos, count(DISTINCT customer_id) AS buyers,
       sum(item_total)::DOUBLE AS receita
FROM sales GROUP BY ROLLUP (customer_state, customer_city) HAVING count(*) > 0
"""

CATEGORY_TREND_SQL = f"""
WITH {SALES_CTE}, daily AS (
    SELECT product_category, order_date, sum(item_total) AS amount FROM sales GROUP BY ALL
)
SELECT product_category, d.order_date, d.amount::DOUBLE AS receita,
       (sum(e.amount) FILTER (e.order_date > d.order_date - 7))::DOUBLE / 7 AS receita_avg_7d,
       coalesce(sum(e.amount) FILTER (e.order_date = d.order_date - 7), 0)::DOUBLE
           AS receita_week_before,
       (sum(e.amount) FILTER (year(e.order_date) = year(d.order_date)))::DOUBLE AS receita_ytd
FROM daily d JOIN daily e USING (product_category)
WHERE e.order_date <= d.order_date GROUP BY product_category, d.order_date, d.amount
"""

CANCELLATIONS_SQL = f"""
WITH amounts AS (
    SELECT order_id, sum(quantity::DECIMAL(20, 0) * unit_price) AS amount
    FROM shop_order_items GROUP BY ALL
)
SELECT state, {_MONTH} AS order_month, count(*) AS order_count,
       count(*) FILTER (status = 'cancelado') AS cancelled, cancelled / order_count AS cancel_rate,
       coalesce(sum(amount) FILTER (status = 'cancelado'), 0)::DOUBLE AS lost_revenue
FROM shop_orders JOIN shop_customers USING (customer_id) LEFT JOIN amounts USING (order_id)
GROUP BY state, order_month
"""

DISCOUNTS_SQL = f"""
WITH {SALES_CTE}
SELECT product_category, {_MONTH} AS order_month, count(*) AS line_count,
       count(*) FILTER (unit_price < price) AS below_list,
       count(*) FILTER (unit_price > price) AS above_list,
       sum(quantity::DECIMAL(20, 0) * price)::DOUBLE AS list_value,
       sum(quantity::DECIMAL(20, 0) * (price - unit_price))::DOUBLE AS discount,
       discount / nullif(list_value, 0) AS discount_rate
FROM sales JOIN shop_products USING (product_id) GROUP BY product_category, order_month
"""

CUSTOMER_PROFILES_SQL = f"""
WITH {SALES_CTE}
SELECT customer_id, ({_AS_OF_DATE} - max(order_date))::INTEGER AS recency_days,
       count(DISTINCT order_id) AS num_pedidos, sum(item_total)::DOUBLE AS receita
FROM sales GROUP BY customer_id
"""

RFM_SCORES_SQL = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER r_score,
    (1 + 5 * (rank() OVER (ORDER BY num_pedidos) - 1) // count(*) OVER ())::INTEGER f_score,
    (1 + 5 * (rank() OVER (ORDER BY receita) - 1) // count(*) OVER ())::INTEGER m_score
FROM ({CUSTOMER_PROFILES_SQL})
"""

RETENTION_SQL = f"""
WITH {SALES_CTE}, members AS (
    SELECT customer_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM shop_customers
)
SELECT cohort_month, date_diff('month', cohort_month, {_MONTH})::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS buyers, buyers / cohort_size AS retention
FROM sales JOIN members USING (customer_id) GROUP BY cohort_month, months_since, cohort_size
"""

TOP_PRODUCTS_SQL = f"""
WITH {SALES_CTE}, totals AS (
    SELECT product_category, {_MONTH} AS order_month, product_id, product_name,
           sum(quantity)::BIGINT AS unidades_vendidas, sum(item_total) AS amount
    FROM sales GROUP BY ALL
)
SELECT product_category, order_month,
       (row_number() OVER (PARTITION BY product_category, order_month
                           ORDER BY amount DESC, product_id))::INTEGER AS position,
       product_id, product_name, unidades_vendidas, amount::DOUBLE AS receita
FROM totals QUALIFY position <= 3
"""

ABC_CLASSES_SQL = f"""
WITH {SALES_CTE}, earned AS (
    SELECT product_id, coalesce(sum(item_total), 0) AS amount
    FROM shop_products LEFT JOIN sales USING (product_id) GROUP BY ALL
), ranked AS (
    SELECT product_id, row_number() OVER best AS position, sum(amount) OVER best AS through,
           sum(amount) OVER () AS total
    FROM earned WHERE amount > 0 WINDOW best AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount::DOUBLE AS receita, position,
       through::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN position IS NULL THEN 'N' WHEN (through - amount) * 100 < total * 80 THEN 'A'
            WHEN (through - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM earned LEFT JOIN ranked USING (product_id)
"""

BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKETS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) n FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.n AS orders_a, b.n AS orders_b, together / a.n AS confidence,
       count(*) * (FROM basket_count) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.n, b.n HAVING count(*) >= 3
"""

FREQUENT_SETS_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE}, grown AS (
    SELECT order_id, [product_id] AS items FROM baskets
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(10, (FROM basket_count) / 10000)
    UNION ALL
    SELECT order_id, list_append(items, product_id)
    FROM grown JOIN baskets USING (order_id) WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id)
        >= greatest(10, (FROM basket_count) / 10000)
)
SELECT array_to_string(items, ',') AS products, len(items)::INTEGER AS set_size,
       count(*) AS order_count, count(*) / (FROM basket_count) AS support
FROM grown WHERE len(items) >= 2 GROUP BY items
"""

CENTRALITY_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE}, edges AS (
    SELECT a.product_id, b.product_id AS neighbour,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS part
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
), nodes AS (SELECT product_id, count(*) AS neighbours FROM edges GROUP BY ALL),
ranks AS (
    SELECT 0 AS step, product_id, 1 / (SELECT count(*) FROM nodes) AS score FROM nodes
    UNION ALL
    SELECT step + 1, neighbour, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * part)
    FROM ranks JOIN edges USING (product_id) WHERE step < 10 GROUP BY step, neighbour
)
SELECT product_id, neighbours, score FROM ranks JOIN nodes USING (product_id) WHERE step = 10
"""

DAYS_OF_COVER_SQL = f"""
WITH {SALES_CTE}, {STOCK_CTE}, held AS (
    SELECT product_id, sum(estoque_atual)::BIGINT AS units_in_stock
    FROM shop_products JOIN stock ON produto = name WHERE estoque_atual IS NOT NULL GROUP BY ALL
), sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units FROM sales
    WHERE order_date >= {_AS_OF_DATE} - 44 GROUP BY ALL
)
SELECT product_id, units_in_stock, coalesce(units, 0) AS units_sold,
       CASE WHEN units > 0 THEN units_in_stock::DOUBLE * 45 / units END AS days_of_cover
FROM held LEFT JOIN sold USING (product_id)
"""

MONTH_END_VALUE_SQL = f"""
WITH {VALID_STOCK_COUNTS_CTE}, counted_months AS (
    SELECT DISTINCT date_trunc('month', counted_at)::DATE AS stock_month FROM kept
), standing AS (
    SELECT stock_month, depot, produto, arg_max(estoque_atual, counted_at) AS units
    FROM counted_months JOIN kept ON counted_at < stock_month + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT stock_month, category AS categoria, sum(units)::BIGINT AS unidades_em_estoque,
       sum(units * price)::DOUBLE AS valor_total
FROM standing JOIN shop_products ON name = produto GROUP BY ALL
"""

STOCKOUT_SALES_SQL = f"""
WITH {SALES_CTE}, {VALID_STOCK_COUNTS_CTE}, shelves AS (
    SELECT product_name, order_date, depot, arg_max(estoque_atual, counted_at) AS units
    FROM (SELECT DISTINCT product_name, order_date FROM sales)
    JOIN kept ON produto = product_name AND counted_at < order_date GROUP BY ALL
), used_up AS (
    SELECT product_name, order_date FROM shelves
    GROUP BY product_name, order_date HAVING sum(units) <= 0
)
SELECT product_id, count(DISTINCT order_date) AS sale_days, count(*) AS line_count,
       sum(quantity)::BIGINT AS units
FROM sales JOIN used_up USING (product_name, order_date) GROUP BY ALL
"""
