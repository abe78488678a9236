-- product_sales_summary: DuckDB statement of the result, after the published-tables steps.
SELECT p.id AS product_id, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units,
  count(l.order_id) AS orders, count(DISTINCT o.customer_id) AS buyers,
  CAST(p.currentPrice * coalesce(sum(l.quantity), 0) AS DECIMAL(38,2)) AS revenue
FROM product p LEFT JOIN orderline l ON l.product_id = p.id LEFT JOIN p_order o ON o.id = l.order_id
GROUP BY p.id, p.currentPrice
