-- data_quality_summary: DuckDB statement of the result, after the published-tables steps.
SELECT 'domain' AS "check", table_name, rule, sum(rows) AS violations, count(*) AS distinct_keys
FROM (SELECT table_name, rule, raw_key, count(*) AS rows FROM dom GROUP BY ALL) d GROUP BY ALL
UNION ALL SELECT 'primary_key', table_name, 'duplicate_key', sum(rows), count(*) FROM (SELECT 'city' AS table_name, CAST(zip AS VARCHAR) AS key_text, count(*) AS rows FROM lcity GROUP BY zip HAVING count(*) > 1
UNION ALL SELECT 'customer', CAST(id AS VARCHAR), count(*) FROM lc WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'product', CAST(id AS VARCHAR), count(*) FROM lp WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'order', CAST(id AS VARCHAR), count(*) FROM lo WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) p GROUP BY ALL
UNION ALL SELECT 'foreign_key', split_part(relation, '.', 1), relation, sum(child_rows), count(*) FROM (SELECT 'customer.zip' AS relation, CAST(zip AS BIGINT) AS missing_key, count(*) AS child_rows FROM lc
  WHERE zip IS NOT NULL AND zip NOT IN (SELECT zip FROM lcity) GROUP BY zip
UNION ALL SELECT 'order.customer_id', customer_id, count(*) FROM lo
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM lc WHERE id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'orderline.order_id', order_id, count(*) FROM ll
  WHERE order_id NOT IN (SELECT id FROM lo WHERE id IS NOT NULL) GROUP BY order_id
UNION ALL SELECT 'orderline.product_id', product_id, count(*) FROM ll
  WHERE product_id NOT IN (SELECT id FROM lp WHERE id IS NOT NULL) GROUP BY product_id) f GROUP BY ALL
