"""Independent DuckDB reference queries defining the expected results of the checks and audits."""

from terrace.plans.expected import SALES_CTE, STOCK_CTE

DUPLICATE_KEYS_SQL = """
WITH all_keys(table_name, key_value) AS (
    SELECT 'customers', customer_id FROM shop_customers
    UNION ALL SELECT 'products', product_id FROM shop_products
    UNION ALL SELECT 'orders', order_id FROM shop_orders
    UNION ALL SELECT 'orders', any_value(order_id) FROM new_orders GROUP BY message_id
    UNION ALL SELECT 'order_items', order_item_id FROM shop_order_items
)
SELECT table_name, key_value, count(*) AS occurrences FROM all_keys
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
           count(*) FILTER (orphan) AS orphan_rows,
           count(DISTINCT id) FILTER (orphan) AS orphan_keys
    FROM (SELECT {column} AS id,
                 NOT EXISTS (FROM ({parents}) parent WHERE parent.{column} = child.{column}) orphan
          FROM {table} child WHERE {column} IS NOT NULL)
    """
    for table, column, parents in [
        ("shop_orders", "customer_id", "FROM shop_customers"),
        ("shop_order_items", "order_id", "FROM shop_orders"),
        ("shop_order_items", "product_id", "FROM shop_products"),
        ("new_orders", "customer_id", "FROM shop_customers"),
        (
            "new_order_items",
            "order_id",
            "FROM shop_orders UNION ALL BY NAME FROM new_orders",
        ),
        ("new_order_items", "product_id", "FROM shop_products"),
    ]
)

MISSING_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table}) - count(cell) AS null_count,
           count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count
    FROM (SELECT column_name FROM (DESCRIBE {table}))
    LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table})
               ON COLUMNS(*) INTO NAME column_name VALUE cell) USING (column_name)
    GROUP BY column_name
    """
    for table in [
        "shop_customers",
        "shop_products",
        "shop_orders",
        "shop_order_items",
        "new_orders",
        "new_order_items",
    ]
)

RECONCILIATION_SQL = f"""
WITH {SALES_CTE}
SELECT o.status, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (order_item_id IS NULL) AS empty_orders,
       count(order_item_id) AS bronze_lines,
       coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0)::DOUBLE AS bronze_amount,
       (SELECT count(*) FROM sales WHERE status = o.status) AS silver_lines,
       (SELECT coalesce(sum(item_total), 0)::DOUBLE FROM sales WHERE status = o.status)
           AS silver_amount
FROM shop_orders o LEFT JOIN shop_order_items USING (order_id) GROUP BY o.status
"""

OBJECTS_WITH_PREFIX_SQL = (
    "FROM lake_objects WHERE starts_with(object_key, 'bronze/vendas')"
)

LAYER_SIZES_SQL = """
WITH split AS (SELECT string_split(object_key, '/') AS parts, size_bytes FROM lake_objects),
objects AS (SELECT *, left(parts[-1], 1) IN ('.', '_') AS marker FROM split),
layers AS (
    SELECT CASE WHEN len(parts) > 1 THEN parts[1] ELSE '' END AS layer,
           count(*) FILTER (NOT marker) AS file_count, count(*) FILTER (marker) AS marker_count,
           coalesce(sum(size_bytes) FILTER (NOT marker), 0)::BIGINT AS total_bytes,
           count(DISTINCT parts[2]) FILTER (NOT marker AND len(parts) > 2) AS table_count
    FROM objects GROUP BY ALL
)
SELECT *, total_bytes / nullif(sum(total_bytes) OVER (), 0) AS byte_share FROM layers
"""

ORPHAN_FOLDERS_SQL = """
SELECT regexp_extract(object_key, '^[^/]*/[^/]*/') AS folder, count(*) AS file_count,
       sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM lake_objects
WHERE object_key LIKE '%/%/%' AND NOT starts_with(object_key, 'landing/')
  AND NOT EXISTS (FROM lake_catalog c WHERE starts_with(object_key, c.folder))
GROUP BY ALL
"""

DROP_IMPACT_SQL = """
WITH covered AS (
    SELECT table_id, size_bytes, count(*) OVER (PARTITION BY object_key) > 1 AS is_shared
    FROM lake_catalog JOIN lake_objects ON starts_with(object_key, folder)
)
SELECT table_id, schema_name, table_name, count(size_bytes) AS file_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (is_shared) AS shared_files,
       CASE WHEN managed THEN 0 ELSE total_bytes END AS bytes_left
FROM lake_catalog LEFT JOIN covered USING (table_id)
GROUP BY table_id, schema_name, table_name, managed
"""

NAME_AUDIT_SQL = f"""
WITH {STOCK_CTE}, listed AS (
    SELECT produto, (SELECT count(*) FROM shop_products WHERE name = produto) AS product_matches,
           count(*) AS sheet_rows, sum(estoque_atual)::BIGINT AS units
    FROM stock WHERE produto IS NOT NULL GROUP BY produto
)
SELECT produto, CASE product_matches WHEN 0 THEN 'unmatched' ELSE 'ambiguous' END AS problem,
       product_matches, sheet_rows, units
FROM listed WHERE product_matches <> 1
"""

SMALL_FILES_SQL = """
WITH files AS (
    SELECT string_split(object_key, '/') AS parts, size_bytes FROM lake_objects
    WHERE len(parts) >= 3 AND parts[1] <> 'landing' AND left(parts[-1], 1) NOT IN ('.', '_')
), subfolders AS (
    SELECT parts[:-2] AS parts, count(*) AS n, sum(size_bytes) AS bytes FROM files GROUP BY 1
)
SELECT parts[1] || '/' || parts[2] || '/' AS folder, sum(n)::BIGINT AS file_count,
       sum(bytes)::BIGINT AS total_bytes,
       sum(least(n, greatest(1, ceil(bytes / 134217728))))::BIGINT AS files_needed
FROM subfolders GROUP BY 1 HAVING files_needed < file_count
"""

MISSPELLED_STATUSES_SQL = """
SELECT status, date_trunc('month', order_date)::DATE AS order_month,
       count(DISTINCT order_id) AS order_count, count(order_item_id) AS line_count,
       coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0)::DOUBLE AS amount
FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
WHERE status <> 'concluido' AND trim(lower(strip_accents(status))) = 'concluido'
GROUP BY 1, 2
"""
