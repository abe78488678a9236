-- apply_orderline_changes: DuckDB statement of the result, after the published-tables steps.
WITH ch AS (SELECT DISTINCT ON (seq) * FROM orderline_changes
  WHERE order_id IN (SELECT id FROM p_order) AND product_id IN (SELECT id FROM product)),
last AS (SELECT DISTINCT ON (order_id, product_id) order_id, product_id, op, quantity FROM ch ORDER BY order_id, product_id, seq DESC)
SELECT order_id, product_id, quantity FROM orderline WHERE (order_id, product_id) NOT IN (SELECT (order_id, product_id) FROM last)
UNION ALL SELECT order_id, product_id, quantity FROM last WHERE op = 'insert'
