-- repeat_purchase_rate: DuckDB statement of the result, after the published-tables steps.
SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
  CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate FROM (
  SELECT l.product_id, o.customer_id, count(*) AS n FROM orderline l JOIN p_order o ON o.id = l.order_id
  WHERE o.customer_id IS NOT NULL GROUP BY ALL) GROUP BY product_id
