-- load_order: DuckDB statement of the result, after the published-tables steps.
SELECT id, datePlaced, dateShipped, customer_id FROM lo
