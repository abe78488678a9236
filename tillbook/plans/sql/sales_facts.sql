-- sales_facts: DuckDB statement of the result, after the published-tables steps.
SELECT l.order_id, l.product_id, l.quantity, o.datePlaced, o.dateShipped, o.customer_id, c.zip, z.city, z.state,
  p.name AS productName, p.currentPrice, p.currentPrice * l.quantity AS amount
FROM orderline l JOIN p_order o ON o.id = l.order_id JOIN product p ON p.id = l.product_id
LEFT JOIN customer c ON c.id = o.customer_id LEFT JOIN city z ON z.zip = c.zip
