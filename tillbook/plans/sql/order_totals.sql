-- order_totals: DuckDB statement of the result, after the published-tables steps.
SELECT order_id, CAST(revenue AS DECIMAL(28,2)) AS order_total FROM order_figs
