-- materialize_product_buyers: DuckDB statement of the result, after the published-tables steps.
SELECT p.id AS productID, p.name AS productName, coalesce(b.customers, '') AS customers
FROM product p LEFT JOIN (
  SELECT product_id, string_agg(label, ', ' ORDER BY customer_id) AS customers FROM (
    SELECT DISTINCT l.product_id, c.id AS customer_id,
      CAST(c.id AS VARCHAR) || ' ' || c.firstName || ' ' || c.lastName AS label
    FROM orderline l JOIN p_order o ON o.id = l.order_id JOIN customer c ON c.id = o.customer_id) d
  WHERE label IS NOT NULL GROUP BY product_id) b ON b.product_id = p.id
