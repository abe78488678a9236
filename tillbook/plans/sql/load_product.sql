-- load_product: DuckDB statement of the result, after the published-tables steps.
SELECT id, name, currentPrice, availableQuantity FROM lp
