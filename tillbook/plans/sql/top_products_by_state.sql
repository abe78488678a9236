-- top_products_by_state: DuckDB statement of the result, after the published-tables steps.
SELECT state, CAST(rank AS INTEGER) AS rank, product_id, units FROM (
  SELECT ci.state, l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units,
    row_number() OVER (PARTITION BY ci.state ORDER BY sum(l.quantity) DESC, l.product_id) AS rank
  FROM orderline l JOIN p_order o ON o.id = l.order_id JOIN customer c ON c.id = o.customer_id
  JOIN city ci ON ci.zip = c.zip GROUP BY ci.state, l.product_id) WHERE rank <= 10
