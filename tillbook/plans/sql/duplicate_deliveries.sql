-- duplicate_deliveries: DuckDB statement of the result, after the published-tables steps.
SELECT 'orderline_changes' AS feed, seq, count(*) AS copies,
  count(DISTINCT (op, order_id, product_id, quantity, ts)) = 1 AS identical FROM orderline_changes GROUP BY seq HAVING count(*) > 1
UNION ALL SELECT 'price_updates', seq, count(*), count(DISTINCT (product_id, newPrice, ts)) = 1
  FROM price_updates GROUP BY seq HAVING count(*) > 1
