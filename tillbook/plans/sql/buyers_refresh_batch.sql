-- buyers_refresh_batch: DuckDB statement of the result, after the published-tables steps.
WITH ol2 AS (WITH ch AS (SELECT DISTINCT ON (seq) * FROM orderline_changes
  WHERE order_id IN (SELECT id FROM p_order) AND product_id IN (SELECT id FROM product)),
last AS (SELECT DISTINCT ON (order_id, product_id) order_id, product_id, op, quantity FROM ch ORDER BY order_id, product_id, seq DESC)
SELECT order_id, product_id, quantity FROM orderline WHERE (order_id, product_id) NOT IN (SELECT (order_id, product_id) FROM last)
UNION ALL SELECT order_id, product_id, quantity FROM last WHERE op = 'insert')
SELECT p.id AS productID, p.name AS productName, coalesce(b.customers, '') AS customers
FROM product p LEFT JOIN (
  SELECT product_id, string_agg(label, ', ' ORDER BY customer_id) AS customers FROM (
    SELECT DISTINCT l.product_id, c.id AS customer_id,
      CAST(c.id AS VARCHAR) || ' ' || c.firstName || ' ' || c.lastName AS label
    FROM ol2 l JOIN p_order o ON o.id = l.order_id JOIN customer c ON c.id = o.customer_id) d
  WHERE label IS NOT NULL GROUP BY product_id) b ON b.product_id = p.id
