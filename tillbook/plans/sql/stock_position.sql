-- stock_position: DuckDB statement of the result, after the published-tables steps.
SELECT p.id AS product_id, p.availableQuantity AS available, CAST(coalesce(w.open_units, 0) AS BIGINT) AS open_units,
  CAST(CASE WHEN p.availableQuantity IS NULL THEN NULL
       WHEN p.availableQuantity < coalesce(w.open_units, 0) THEN coalesce(w.open_units, 0) - p.availableQuantity ELSE 0 END AS BIGINT) AS shortfall
FROM product p LEFT JOIN (SELECT l.product_id, sum(l.quantity) AS open_units FROM orderline l
  JOIN p_order o ON o.id = l.order_id WHERE o.dateShipped IS NULL GROUP BY l.product_id) w ON w.product_id = p.id
