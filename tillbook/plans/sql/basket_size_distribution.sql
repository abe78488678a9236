-- basket_size_distribution: DuckDB statement of the result, after the published-tables steps.
SELECT lines, count(*) AS orders, CAST(sum(units) AS BIGINT) AS units,
  CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM order_figs GROUP BY lines
