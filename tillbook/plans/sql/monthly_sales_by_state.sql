-- monthly_sales_by_state: DuckDB statement of the result, after the published-tables steps.
SELECT CAST(date_trunc('month', f.datePlaced) AS DATE) AS month, ci.state, count(*) AS orders,
  CAST(sum(f.units) AS BIGINT) AS units, CAST(sum(f.revenue) AS DECIMAL(38,2)) AS revenue
FROM order_figs f JOIN customer c ON c.id = f.customer_id JOIN city ci ON ci.zip = c.zip
WHERE f.datePlaced IS NOT NULL GROUP BY ALL
