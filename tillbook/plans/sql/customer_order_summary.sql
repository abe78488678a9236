-- customer_order_summary: DuckDB statement of the result, after the published-tables steps.
SELECT c.id AS customer_id, count(f.order_id) AS orders, min(f.datePlaced) AS first_order,
  max(f.datePlaced) AS last_order, CAST(coalesce(sum(f.units), 0) AS BIGINT) AS units,
  CAST(sum(f.revenue) AS DECIMAL(38,2)) AS total
FROM customer c LEFT JOIN order_figs f ON f.customer_id = c.id GROUP BY c.id
