-- unsold_products: DuckDB statement of the result, after the published-tables steps.
SELECT id AS product_id, name, currentPrice, availableQuantity FROM product
WHERE id NOT IN (SELECT product_id FROM orderline)
