-- check_foreign_key: DuckDB statement of the result, after the published-tables steps.
SELECT 'customer.zip' AS relation, CAST(zip AS BIGINT) AS missing_key, count(*) AS child_rows FROM lc
  WHERE zip IS NOT NULL AND zip NOT IN (SELECT zip FROM lcity) GROUP BY zip
UNION ALL SELECT 'order.customer_id', customer_id, count(*) FROM lo
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM lc WHERE id IS NOT NULL) GROUP BY customer_id
UNION ALL SELECT 'orderline.order_id', order_id, count(*) FROM ll
  WHERE order_id NOT IN (SELECT id FROM lo WHERE id IS NOT NULL) GROUP BY order_id
UNION ALL SELECT 'orderline.product_id', product_id, count(*) FROM ll
  WHERE product_id NOT IN (SELECT id FROM lp WHERE id IS NOT NULL) GROUP BY product_id
