-- load_orderline: DuckDB statement of the result, after the published-tables steps.
SELECT order_id, product_id, quantity FROM ll
