-- open_orders: DuckDB statement of the result, after the published-tables steps.
SELECT order_id, customer_id, datePlaced, CAST(DATE '2025-01-01' - datePlaced AS INTEGER) AS age_days,
  units, CAST(revenue AS DECIMAL(28,2)) AS order_total FROM order_figs WHERE datePlaced IS NOT NULL AND dateShipped IS NULL
