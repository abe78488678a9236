-- apply_price_updates: DuckDB statement of the result, after the published-tables steps.
WITH up AS (SELECT DISTINCT ON (seq) * FROM price_updates WHERE product_id IN (SELECT id FROM product)),
last AS (SELECT DISTINCT ON (product_id) product_id, newPrice FROM up ORDER BY product_id, seq DESC)
SELECT p.id, p.name, CASE WHEN l.product_id IS NOT NULL THEN l.newPrice ELSE p.currentPrice END AS currentPrice, p.availableQuantity
FROM product p LEFT JOIN last l ON l.product_id = p.id
