-- top_customers_by_spend: DuckDB statement of the result, after the published-tables steps.
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank, customer_id, total, orders FROM (
  SELECT c.id AS customer_id, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS total, count(f.order_id) AS orders
  FROM customer c JOIN order_figs f ON f.customer_id = c.id GROUP BY c.id) WHERE total IS NOT NULL
ORDER BY total DESC, customer_id LIMIT 100
