-- price_as_of: DuckDB statement of the result, after the published-tables steps.
WITH up AS (SELECT DISTINCT ON (seq) * FROM price_updates WHERE product_id IN (SELECT id FROM product)
  AND ts <= TIMESTAMPTZ '2025-04-01 00:00:00+00'),
last AS (SELECT DISTINCT ON (product_id) product_id, newPrice FROM up ORDER BY product_id, ts DESC, seq DESC)
SELECT p.id AS product_id, CASE WHEN l.product_id IS NOT NULL THEN l.newPrice ELSE p.currentPrice END AS price,
  CASE WHEN l.product_id IS NOT NULL THEN 'update' ELSE 'load' END AS source FROM product p LEFT JOIN last l ON l.product_id = p.id
