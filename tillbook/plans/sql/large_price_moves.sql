-- large_price_moves: DuckDB statement of the result, after the published-tables steps.
WITH h AS (WITH up AS (SELECT DISTINCT ON (seq) * FROM price_updates WHERE product_id IN (SELECT id FROM product)),
prev AS (SELECT u.*, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS rn,
  lag(newPrice) OVER (PARTITION BY product_id ORDER BY seq) AS lag_price FROM up u),
old AS (SELECT prev.*, CASE WHEN rn = 1 THEN p.currentPrice ELSE lag_price END AS oldPrice FROM prev JOIN product p ON p.id = prev.product_id)
SELECT row_number() OVER (ORDER BY seq) AS id, oldPrice, newPrice, ts, product_id FROM old
WHERE oldPrice IS NOT NULL AND newPrice IS NOT NULL AND oldPrice <> newPrice)
SELECT id, product_id, oldPrice, newPrice, ts, CAST(newPrice - oldPrice AS DOUBLE) / CAST(oldPrice AS DOUBLE) AS change_ratio
FROM h WHERE oldPrice > 0 AND abs(newPrice - oldPrice) >= oldPrice * 0.5
