-- revenue_at_sale_price: DuckDB statement of the result, after the published-tables steps.
WITH ch AS (SELECT DISTINCT ON (seq) * FROM orderline_changes
  WHERE order_id IN (SELECT id FROM p_order) AND product_id IN (SELECT id FROM product)),
added AS (SELECT * FROM (SELECT DISTINCT ON (order_id, product_id) * FROM ch ORDER BY order_id, product_id, seq DESC) d WHERE op = 'insert'),
up AS (SELECT DISTINCT ON (seq) * FROM price_updates WHERE product_id IN (SELECT id FROM product)),
then_set AS (SELECT a.order_id, a.product_id, arg_max(struct_pack(price := u.newPrice), struct_pack(ts := u.ts, seq := u.seq)) AS s
  FROM added a JOIN up u ON u.product_id = a.product_id AND u.ts <= a.ts GROUP BY ALL),
now_set AS (SELECT DISTINCT ON (product_id) product_id, newPrice, TRUE AS hit FROM up ORDER BY product_id, seq DESC)
SELECT a.product_id, count(*) AS lines, CAST(coalesce(sum(a.quantity), 0) AS BIGINT) AS units,
  sum(a.quantity * CASE WHEN t.s IS NOT NULL THEN t.s.price ELSE p.currentPrice END) AS revenue_then,
  sum(a.quantity * CASE WHEN n.hit THEN n.newPrice ELSE p.currentPrice END) AS revenue_now
FROM added a JOIN product p ON p.id = a.product_id
LEFT JOIN then_set t ON t.order_id = a.order_id AND t.product_id = a.product_id
LEFT JOIN now_set n ON n.product_id = a.product_id GROUP BY a.product_id
