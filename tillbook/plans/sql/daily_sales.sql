-- daily_sales: DuckDB statement of the result, after the published-tables steps.
SELECT datePlaced AS day, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units,
  CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM order_figs WHERE datePlaced IS NOT NULL GROUP BY datePlaced
