-- load_reconciliation: DuckDB statement of the result, after the published-tables steps.
SELECT r.table_name, r.raw_rows, r.loaded_rows, r.published_rows, CAST(coalesce(q.n, 0) AS BIGINT) AS set_aside_rows FROM (
  SELECT 'city' AS table_name, (SELECT count(*) FROM lc WHERE zip IS NOT NULL) AS raw_rows,
    (SELECT count(*) FROM lcity) AS loaded_rows, (SELECT count(*) FROM city) AS published_rows
  UNION ALL SELECT 'customer', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM lc), (SELECT count(*) FROM customer)
  UNION ALL SELECT 'product', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM lp), (SELECT count(*) FROM product)
  UNION ALL SELECT 'order', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM lo), (SELECT count(*) FROM p_order)
  UNION ALL SELECT 'orderline', (SELECT count(*) FROM raw_orderlines), (SELECT count(*) FROM ll), (SELECT count(*) FROM orderline)
) r LEFT JOIN (SELECT table_name, sum(rows) AS n FROM quarantine GROUP BY table_name) q ON q.table_name = r.table_name
